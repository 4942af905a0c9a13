"""Queries that run the corpus operators with production settings on a directory of input tables."""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm.chat import (
    SEGMENT_TURNS,
    format_conversations,
    parse_conversations,
    text_parts,
)
from meterlake.llm.embedding_dedup import link_embeddings
from meterlake.llm.jaccard_join import jaccard_join
from meterlake.llm.language_id import fit_language_filters, identify_languages
from meterlake.llm.mixing import MixPlan, mix_sources
from meterlake.llm.packing import pack_documents
from meterlake.llm.sharding import assign_shards, rendezvous_shard
from meterlake.llm.substring_dedup import remove_duplicate_substrings
from meterlake.llm.tables import DOCUMENTS, EMBEDDINGS, LABELS
from meterlake.llm.top_k import top_k_products
from meterlake.llm.toxicity import fit_toxicity, score_toxicity
from meterlake.llm.vectors import is_finite
from meterlake.operators.joins import null_safe_lookup
from meterlake.sources.workspace import materialize


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with cosine similarity of at least 0.95 and keep one per cluster."""
    return link_embeddings(EMBEDDINGS.read(spark, data_dir), threshold=0.95)


def document_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 8
) -> DataFrame:
    """Assign each document a shard and slot by id, and report its shard if one more were added."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    docs = DOCUMENTS.read(spark, data_dir).select(
        "doc_id",
        (F.octet_length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded = assign_shards(materialize(docs, "sizes"), "doc_id", num_shards)
    return sharded.withColumn("grown_shard", rendezvous_shard("doc_id", num_shards + 1))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format and re-parse plain-text turns, then hash each conversation and its training text.

    A digest covers all segments of a conversation, so conversations that may span several segments
    are repartitioned by ``conv_id`` and hashed incrementally in segment order.
    """
    in_first_segment = F.coalesce(
        F.col("turn").between(0, SEGMENT_TURNS - 1), F.lit(False)
    )
    is_long = ~F.bool_and(in_first_segment) | (F.count("*") > SEGMENT_TURNS)
    long_convs = (
        turns.groupBy("conv_id").agg(is_long.alias("is_long")).filter("is_long")
    )
    turns = turns.select("conv_id", "turn", "role", text_parts("text").alias("parts"))
    flagged = null_safe_lookup(
        turns, materialize(long_convs, "long-conversations"), ["conv_id"]
    )
    segments = _round_trip_transcripts(flagged.filter("is_long")).repartition("conv_id")
    sorted_segments = segments.sortWithinPartitions(
        "conv_id", F.asc_nulls_last("segment")
    )
    single_segment_convs = _round_trip_transcripts(flagged.filter(F.isnull("is_long")))
    return _compute_digests(single_segment_convs).union(
        _compute_digests(sorted_segments)
    )


def nearest_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize embeddings to 1/256 and find every 50th one's top 5 neighbours by inner product."""
    quantized = F.transform(
        "embedding", lambda value: F.floor(value.cast("double") * 256)
    )
    embeddings = EMBEDDINGS.read(spark, data_dir).filter(is_finite("embedding"))
    vectors = embeddings.withColumn("embedding", quantized)
    return top_k_products(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; a third of them are held out from training."""
    docs = DOCUMENTS.read(spark, data_dir).withColumn("held_out", _assign_fold(3) == 1)
    predictions = identify_languages(
        docs, fit_language_filters(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 50+ bytes seen in earlier documents and return per-document stats."""
    return remove_duplicate_substrings(
        DOCUMENTS.read(spark, data_dir), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix with the corpus's word count, source weights 1, 2, 3, 1, ... and up to 3 epochs."""
    return mix_sources(
        docs, weight=F.col("source_no") % 3 + 1, total_share=1.0, max_epochs=3
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document."""
    sampled = standard_mix(DOCUMENTS.read(spark, data_dir)).taken()
    return sampled.select("doc_id", "size", "source_size", "target", "taken", "source")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document and locate its toxic sentences; a quarter of labels are held out."""
    docs = DOCUMENTS.read(spark, data_dir)
    held_out = _assign_fold(4) == 2
    model = fit_toxicity(docs, LABELS.read(spark, data_dir).filter(~held_out))
    scored = score_toxicity(docs, model, threshold=0.3)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "offending"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return jaccard_join(
        DOCUMENTS.read(spark, data_dir), threshold=0.75, shingle_words=5
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into mixed-source 1,024-token sequences and return each piece's position."""
    pieces = pack_documents(DOCUMENTS.read(spark, data_dir), sequence_tokens=1_024)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def _round_trip_transcripts(turns: DataFrame) -> DataFrame:
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return parse_conversations(format_conversations(turns)).select(
        "conv_id",
        "segment",
        F.size("turns").alias("n_turns"),
        F.array_join(lines, "").alias("transcript"),
        "trained_text",
        F.length("formatted").alias("formatted_chars"),
    )


def _compute_digests(sorted_segments: DataFrame) -> DataFrame:
    return sorted_segments.mapInArrow(
        _digest_conversations,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long",
    )


def _digest_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    segments = (segment for batch in batches for segment in batch.to_pylist())
    digests = (
        _digest_segments(*group)
        for group in groupby(segments, lambda row: row["conv_id"])
    )
    while rows := list(islice(digests, 4_096)):
        batch = pa.RecordBatch.from_pylist(rows)
        yield batch.set_column(0, "conv_id", batch["conv_id"].cast(pa.int64()))


def _digest_segments(conv_id: int | None, segments: Iterator[dict]) -> dict:
    transcript_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for segment in segments:
        transcript_hash.update(segment["transcript"].encode())
        loss_hash.update(segment["trained_text"].encode())
        n_turns += segment["n_turns"]
        loss_chars += len(segment["trained_text"])
        formatted_chars += segment["formatted_chars"]
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": transcript_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
