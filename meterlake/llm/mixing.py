"""Weighted mixing of sources in blocks of words, using only DataFrame functions.

Each source's documents are shuffled, concatenated and split into fixed-length blocks. The number
of slots per source is sampled for each output shard. A source's slots, numbered across all shards,
map to its blocks in a new pseudorandom order each epoch, and are joined to them on the block index.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.columns import ColumnOrName, as_column
from meterlake.llm.copies import dedup_by_id
from meterlake.llm.offsets import hash_range_bucket, with_offsets
from meterlake.operators.joins import (
    broadcast_if_small,
    enrich_with_dimension,
    null_safe_lookup,
)
from meterlake.session import shuffle_partitions
from meterlake.sources.workspace import materialize

_WORD = r"[^\x20\x09-\x0D]+"
_SPACE = r"[\x20\x09-\x0D]*"

_SHUFFLE_ROUNDS = 32
_DRAWS_PER_TASK = 2**16


@dataclass(frozen=True)
class MixPlan:
    """Assignment of document word spans to output shards and slots.

    ``documents`` has one row per document: ``doc_id``, ``source``, ``size``, and its source's
    ``source_size`` and ``target``. ``spans`` has one row per document span in a slot:
    ``shard``, ``slot``, ``slot_offset``, ``epoch``, ``doc_id``, ``first_word`` and ``n_words``.
    """

    documents: DataFrame
    spans: DataFrame

    def taken(self) -> DataFrame:
        """Return ``documents`` with ``taken``, the number of words sampled, including repeats."""
        word_counts = self.spans.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
        return self.documents.join(word_counts, "doc_id", "left").fillna(0, ["taken"])

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Build the mixed blocks from ``docs``, returning ``shard``, ``slot`` and ``words``."""
        doc_spans = self.spans.groupBy("doc_id").agg(
            F.collect_list(F.struct("*")).alias("cuts")
        )
        texts = dedup_by_id(docs.select("doc_id", "text")).join(doc_spans, "doc_id")
        segments = F.arrays_zip(
            F.col("cuts").alias("cut"), _slice_words(_WORD).alias("words")
        )
        sorted_segments = F.sort_array(
            F.collect_list(F.struct("cut.slot_offset", "words"))
        )
        slots = texts.select(F.inline(segments)).groupBy("cut.shard", "cut.slot")
        return slots.agg(F.flatten(sorted_segments["words"]).alias("words"))

    def resampled(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs`` once for every epoch that samples words from it.

        If a block boundary splits a document, ``text`` is trimmed to the sampled words. The column
        names ``cuts`` and ``epochs`` are reserved and are dropped from the input.
        """
        sorted_spans = F.sort_array(F.collect_list(F.struct("first_word", "n_words")))
        spans_if_partial = F.when(F.sum("n_words") < F.col("size"), sorted_spans)
        doc_epochs = (
            self.spans.join(self.documents.select("doc_id", "size"), "doc_id")
            .groupBy("doc_id", "size", "epoch")
            .agg(spans_if_partial.alias("cuts"))
            .groupBy("doc_id")
            .agg(F.collect_list(F.struct("cuts")).alias("epochs"))
        )
        doc_epochs = broadcast_if_small(materialize(doc_epochs, "uses"))
        rows = dedup_by_id(docs.drop("cuts", "epochs")).join(doc_epochs, "doc_id")
        trimmed_text = F.array_join(F.flatten(_slice_words(_WORD + _SPACE)), "")
        text = F.when(F.col("cuts").isNull(), F.col("text")).otherwise(trimmed_text)
        return (
            rows.select("*", F.inline("epochs"))
            .withColumn("text", text)
            .drop("cuts", "epochs")
        )


def mix_sources(
    docs: DataFrame,
    weight: Column,
    total_share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1_024,
    shard_blocks: int = 1_024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``total_share`` of all words, allocated to sources in proportion to weight.

    ``weight`` is an expression over ``source`` and ``source_no``, the zero-based source index in
    code point order. A source is capped at ``max_epochs`` times its word count, and any shortfall
    is redistributed to the others. Each source meets its target, rounded to a whole word, and no
    word repeats until its source is exhausted. The plan depends only on the rows and ``seed``.

    Words are split on ASCII whitespace, and null or empty texts have none. The null source
    sorts last. A null or negative weight counts as 0. Ids are handled as in `dedup_by_id`,
    other columns are ignored, and empty input returns an empty mix.
    """
    size = (
        F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0))
        .cast("long")
        .alias("size")
    )
    docs = dedup_by_id(docs.select("doc_id", "source", "text"))
    doc_sizes = materialize(docs.select("doc_id", "source", size), "sizes")
    sources = materialize(
        _compute_source_targets(doc_sizes, weight, total_share, max_epochs), "sources"
    )
    documents = null_safe_lookup(doc_sizes, sources, ["source"])

    counts = _draw_counts(sources, block_words, shard_blocks, seed)
    slots = _fill_slots(
        materialize(counts, "counts"), sources, block_words, shard_blocks, seed
    )
    # Force a sort-merge join: Spark estimates size from before the explode and would broadcast all slots.
    spans = slots.hint("merge").join(
        _blocks(documents, block_words, seed), ["source_no", "block"]
    )
    capped_length = F.least("n_words", F.col("still_due") - F.col("slot_offset")).alias(
        "n_words"
    )
    spans = spans.select(
        "shard", "slot", "slot_offset", "epoch", "doc_id", "first_word", capped_length
    )
    return MixPlan(documents.drop("source_no"), spans.filter("n_words > 0"))


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of 0 to ``size - 1``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no lookup table or
    sort and works for any size.
    """

    def swap_or_not(position: Column, round_key: Column) -> Column:
        partner = F.pmod(F.shiftrightunsigned(round_key, 1) - position, size)
        should_swap = F.xxhash64(round_key, F.greatest(position, partner)) < 0
        return F.when(should_swap, partner).otherwise(position)

    round_keys = F.transform(
        F.array_repeat(key, _SHUFFLE_ROUNDS),
        lambda base_key, i: F.xxhash64(base_key, i),
    )
    return F.aggregate(round_keys, index.cast("long"), swap_or_not)


def _compute_source_targets(
    doc_sizes: DataFrame, weight: Column, total_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target word count. Windows run over source rows, never documents.

    Uses water-filling: in the order sources reach their cap, each capped source raises the words
    per unit of weight left for the rest, and each uncapped one would lower it, so the maximum
    level is the solution.
    """
    name_window = Window.orderBy(F.asc_nulls_last("source"))
    sources = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(name_window) - 1)
        .withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))
    )
    cap = F.col("source_size") * max_epochs
    global_window = Window.partitionBy()
    cap_window = Window.orderBy(
        F.try_divide(cap, "weight").asc_nulls_last(), "source_no"
    )
    reverse_window = Window.orderBy(
        F.try_divide(cap, "weight").desc_nulls_first(), F.desc("source_no")
    )
    remaining_words = total_share * F.sum("source_size").over(global_window) - (
        F.sum(cap).over(cap_window) - cap
    )
    levels = sources.withColumn(
        "level", F.try_divide(remaining_words, F.sum("weight").over(reverse_window))
    )
    level = F.coalesce(F.max("level").over(global_window), F.lit(0.0))
    target = F.least(cap.cast("double"), level * F.col("weight")).alias("target")
    return levels.select("source", "source_no", "source_size", target)


def _draw_counts(
    sources: DataFrame, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Sample ``nb_draws`` per ``shard`` and ``source_no``: multinomial, given each source's total.

    Unconstrained multinomial draws could exceed a source's cap. Creating one ``ticket`` per required
    block and permuting all of them across shards has the same distribution under fixed totals.
    """
    target = _rounded_target_words()
    size = F.col("source_size")
    num_draws = _div(target, size) * _ceil_div(size, block_words) + _ceil_div(
        target % size, block_words
    )
    active_sources = sources.filter(target > 0).select(
        "source_no",
        num_draws.alias("nb_tickets"),
        F.sum(num_draws).over(Window.orderBy("source_no")).alias("end"),
        F.sum(num_draws).over(Window.partitionBy()).alias("nb_slots"),
    )
    end = F.col("end")
    batch_starts = F.sequence(
        end - F.col("nb_tickets"), end - 1, F.lit(_DRAWS_PER_TASK)
    )
    draw_indices = F.sequence(
        "first", F.least(F.col("first") + _DRAWS_PER_TASK, end) - 1
    )
    shard = _div(
        permute_index(F.col("ticket"), F.col("nb_slots"), F.lit(seed)), shard_blocks
    )
    return (
        active_sources.withColumn("first", F.explode(batch_starts))
        .repartition(shuffle_partitions(sources.sparkSession), "first")
        .withColumn("ticket", F.explode(draw_indices))
        .groupBy(shard.alias("shard"), "source_no")
        .agg(F.count("*").alias("nb_draws"))
    )


def _fill_slots(
    counts: DataFrame,
    sources: DataFrame,
    block_words: int,
    shard_blocks: int,
    seed: int,
) -> DataFrame:
    """Assign each slot an ``epoch``, a ``block`` and its source's remaining words (``still_due``).

    A source's partial block comes last in each epoch, so the word count before any draw is known.
    """
    bucket = _div("shard", max(_DRAWS_PER_TASK // shard_blocks, 1))
    draw_offsets = with_offsets(
        counts, "source_no", F.col("nb_draws"), ["shard"], bucket
    )
    draw_offsets = enrich_with_dimension(
        draw_offsets, sources, "source_no", key_source=counts
    )
    draw_indices = F.sequence("offset", F.col("offset") + F.col("nb_draws") - 1)
    by_shard = draw_offsets.repartition(
        shuffle_partitions(counts.sparkSession), "shard"
    )
    draws = by_shard.withColumn("draw", F.explode(draw_indices))

    size = F.col("source_size")
    num_blocks = _ceil_div(size, block_words)
    num_full_blocks = _div(size, block_words)
    epoch = _div("draw", num_blocks)
    position = F.col("draw") % num_blocks
    shuffled = permute_index(
        position, num_full_blocks, F.xxhash64(F.lit(seed), "source", epoch)
    )
    sort_keys = F.xxhash64(F.lit(seed), "source_no", "draw"), "source_no", "draw"
    slot = F.row_number().over(Window.partitionBy("shard").orderBy(*sort_keys)) - 1
    return draws.select(
        "shard",
        slot.alias("slot"),
        "source_no",
        epoch.alias("epoch"),
        F.when(position < num_full_blocks, shuffled).otherwise(position).alias("block"),
        (_rounded_target_words() - epoch * size - position * block_words).alias(
            "still_due"
        ),
    )


def _blocks(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Pack each source's documents into blocks, returning one row per document span in a block."""
    shuffled = documents.filter("size > 0").withColumn(
        "place", F.xxhash64("doc_id", F.lit(seed))
    )
    bucket = hash_range_bucket(documents.sparkSession, "place")
    doc_offsets = with_offsets(
        shuffled, "source_no", F.col("size"), ["place", "doc_id"], bucket
    )
    doc_start = F.col("offset")
    doc_end = F.col("offset") + F.col("size")
    block_indices = F.sequence(
        _div(doc_start, block_words), _div(doc_end - 1, block_words)
    )
    block_start = F.col("block") * block_words
    span_start = F.greatest(doc_start, block_start)
    span_end = F.least(doc_end, block_start + block_words)
    return doc_offsets.withColumn("block", F.explode(block_indices)).select(
        "source_no",
        "block",
        "doc_id",
        (span_start - block_start).alias("slot_offset"),
        (span_start - doc_start).alias("first_word"),
        (span_end - span_start).alias("n_words"),
    )


def _slice_words(pattern: str) -> Column:
    """Slice the ``pattern`` matches in ``text`` by each span in ``cuts``, running the regex once."""

    def slice_spans(words: Column) -> Column:
        return F.transform(
            "cuts", lambda span: F.slice(words, span.first_word + 1, span.n_words)
        )

    return F.transform(
        F.array(F.regexp_extract_all("text", F.lit(pattern), 0)), slice_spans
    )[0]


def _rounded_target_words() -> Column:
    return F.floor(F.col("target") + 0.5)


def _div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def _ceil_div(dividend: Column, divisor: int) -> Column:
    return _div(dividend + (divisor - 1), divisor)
