"""Jaccard similarity self-join of documents on word shingles, with no false negatives.

1. Exact duplicates are excluded, and shingle frequencies are counted over the remaining documents.
2. Documents with too many unshared shingles to reach the threshold are pruned.
3. Prefix filtering: similar documents share one of their rarest shingles and are grouped together.
4. In each group, DivideSkip searches inverted lists for documents with the required overlap.

Tasks emit a link count and a component root per document, never pairs. Shingles are compared by
a 64-bit hash.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm import arrays
from meterlake.llm.blocks import BLOCK_BYTES, DocumentBlocks, FrequencyLookup
from meterlake.llm.cells import group_by_cell, split_groups_into_parts
from meterlake.llm.components import (
    LINK_STATS_SCHEMA,
    compute_local_link_stats,
    aggregate_link_stats,
)
from meterlake.llm.copies import dedup_by_id
from meterlake.llm.divide_skip import InvertedLists
from meterlake.llm.words import is_space, hash_spans, find_word_spans
from meterlake.operators.joins import (
    broadcast_if_small,
    enrich_with_dimension,
    salted_join,
)
from meterlake.operators.skew import find_hot_keys
from meterlake.sources.workspace import materialize

_PART_SHINGLES = 2**18


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    block_bytes: int = BLOCK_BYTES,
    part_documents: int = 512,
) -> DataFrame:
    """Link the documents whose shingle sets have a Jaccard similarity of ``threshold`` or more.

    Returns per document ``doc_id``, ``n_shingles``, ``n_links`` (the number of direct
    links) and ``component_id`` (the smallest id in its connected component).

    Words are split on ASCII whitespace, and A to Z are lowercased. A text shorter than a shingle
    yields one shingle. A text that is null or has no words yields none and is never linked, even
    to its duplicates. Texts are never truncated. Ids are handled as in `dedup_by_id`, other columns
    are ignored, and empty input returns an empty result. ``block_bytes`` and ``part_documents``
    only affect task size.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    corpus = DocumentBlocks(
        dedup_by_id(docs.select(F.col("doc_id").cast("long"), "text")), block_bytes
    )
    shingle_sets = corpus.map_with_frequencies(
        lambda block: compute_shingle_sets(block["text"], shingle_words)[0],
        lambda block, get_frequency: _prefix_filter_shingles(
            block, get_frequency, shingle_words, min_similarity
        ),
        "doc_id long, n_shingles long, shared binary, rarest array<long>",
    )
    duplicate_counts = (
        corpus.copies.groupBy("original_id").count().toDF("doc_id", "nb_copies")
    )
    shingle_sets = materialize(shingle_sets, "shingle-sets")

    members = materialize(
        _assign_candidate_groups(shingle_sets)
        .join(duplicate_counts, "doc_id", "left")
        .fillna(0),
        "members",
    )
    parts_needed = F.greatest(
        F.count("*") / part_documents, F.sum("n_shingles") / _PART_SHINGLES
    )
    members = members.withColumn("group", F.explode("groups"))
    members = split_groups_into_parts(
        members, "group", "doc_id", F.least(F.ceil(parts_needed), F.count("*"))
    )
    shared_shingles = shingle_sets.filter(F.size("rarest") > 0).select(
        "doc_id", "shared"
    )
    cell_stats = group_by_cell(
        members.join(shared_shingles, "doc_id"), "group"
    ).applyInArrow(lambda cell: _search_cell(cell, min_similarity), LINK_STATS_SCHEMA)
    links = aggregate_link_stats(cell_stats, "doc_id")
    originals = shingle_sets.select("doc_id", "n_shingles").join(
        duplicate_counts, "doc_id", "left"
    )
    return _propagate_to_duplicates(
        originals.join(links, "doc_id", "left"), corpus.copies
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the document with the smallest id in each connected component from `jaccard_join`."""
    docs = dedup_by_id(docs)
    duplicate_ids = (
        jaccard_join(docs, **options).filter("doc_id != component_id").select("doc_id")
    )
    return docs.join(
        broadcast_if_small(materialize(duplicate_ids, "near-copies")),
        "doc_id",
        "left_anti",
    )


def compute_shingle_sets(
    texts: pa.ChunkedArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, concatenated, and the text index of each hash."""
    data, offsets = arrays.unpack_binary(pc.ascii_lower(texts))
    starts, lengths = find_word_spans(~is_space(data), offsets)
    num_words = np.diff(np.searchsorted(starts, offsets))

    # Zero-pad each text so that a short text forms one shingle without running into the next.
    word_offsets = arrays.lengths_to_offsets(num_words + shingle_words)
    word_hashes = np.zeros(word_offsets[-1] + shingle_words, np.uint64)
    word_hashes[arrays.concat_ranges(word_offsets[:-1], num_words)] = hash_spans(
        data, starts, lengths
    )
    rolling_hashes = np.zeros(word_offsets[-1], np.uint64)
    for position in range(shingle_words):
        rolling_hashes *= arrays.GOLDEN_RATIO_64
        rolling_hashes += word_hashes[position : position + word_offsets[-1]]

    num_shingles = np.maximum(num_words - shingle_words + 1, num_words > 0)
    hashes = arrays.mix64(
        rolling_hashes[arrays.concat_ranges(word_offsets[:-1], num_shingles)]
    )
    return arrays.unique_per_segment(
        hashes, arrays.lengths_to_segment_ids(num_shingles)
    )


def _prefix_filter_shingles(
    block: pa.Table,
    get_frequency: FrequencyLookup,
    shingle_words: int,
    min_similarity: Fraction,
) -> pa.Table:
    """Return each document's set size and, unless it is pruned, its shared and prefix shingles.

    A link requires an overlap of at least ``k = ceil(min_similarity * size)``. With all sets in one
    global order, rarest first, the first common shingle precedes the last ``k - 1`` of each set.
    """
    hashes, text_indices = compute_shingle_sets(block["text"], shingle_words)
    counts = get_frequency(hashes)
    sizes = np.bincount(text_indices, minlength=len(block))
    num_shared = np.bincount(text_indices[counts > 1], minlength=len(block))
    prefix_lengths = np.maximum(
        num_shared - np.maximum(_ceil_multiply(sizes, min_similarity), 1) + 1, 0
    )

    shared_idx = np.flatnonzero((counts > 1) & (prefix_lengths > 0)[text_indices])
    shared = hashes[shared_idx][
        np.lexsort((hashes[shared_idx], counts[shared_idx], text_indices[shared_idx]))
    ]
    offsets = arrays.lengths_to_offsets(num_shared * (prefix_lengths > 0))
    prefixes = shared[arrays.concat_ranges(offsets[:-1], prefix_lengths)].view(np.int64)
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_shingles": sizes,
            "shared": arrays.pack_binary(shared, offsets),
            "rarest": arrays.to_list_array(
                prefixes, arrays.lengths_to_offsets(prefix_lengths)
            ),
        }
    )


def _assign_candidate_groups(shingle_sets: DataFrame) -> DataFrame:
    """Assign ``groups`` so that documents with a common prefix shingle share a group.

    Each shingle maps to its leader, the smallest document id with it in its prefix, and then to
    that document's smallest leader. A cluster of near-duplicates therefore forms about one group
    rather than one per shingle, and unrelated clusters cannot merge transitively.
    """
    postings = shingle_sets.select(
        "doc_id", "n_shingles", F.explode("rarest").alias("shingle")
    )
    id_bounds = F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    leaders = postings.groupBy("shingle").agg(*id_bounds).filter("leader < last")
    leaders = materialize(leaders.drop("last"), "leaders")
    doc_leaders = salted_join(
        postings, leaders, "shingle", find_hot_keys(postings, "shingle")
    )
    doc_leaders = materialize(doc_leaders.drop("shingle").dropna().distinct(), "led")
    leader_groups = materialize(
        doc_leaders.groupBy("doc_id").agg(F.min("leader")).toDF("leader", "group"),
        "homes",
    )
    groups = F.collect_set("group").alias("groups")
    return (
        enrich_with_dimension(doc_leaders, leader_groups, "leader")
        .groupBy("doc_id", "n_shingles")
        .agg(groups)
    )


def _search_cell(cell: pa.Table, min_similarity: Fraction) -> pa.Table:
    """Compute link stats for one cell, skipping pairs that share a lower-numbered group."""
    cell = cell.sort_by("doc_id")
    ids, sizes, parts = (
        cell[name].to_numpy() for name in ("doc_id", "n_shingles", "part")
    )
    shingles, offsets = arrays.unpack_binary(cell["shared"], np.uint64)
    groups, num_groups = arrays.flatten_list_array(cell["groups"])
    shingle_index = InvertedLists(shingles, np.diff(offsets))
    group_index = InvertedLists(groups, num_groups)
    group = cell["group"][0].as_py()
    within_part = cell["low"][0] == cell["high"][0]
    min_sizes = _ceil_multiply(sizes, min_similarity)

    linked = np.zeros((len(ids), len(ids)), bool)
    for query, query_groups in enumerate(np.split(groups, np.cumsum(num_groups)[:-1])):
        eligible = ids < ids[query] if within_part else parts < parts[query]
        eligible &= (sizes >= min_sizes[query]) & (sizes[query] >= min_sizes)
        eligible[
            group_index.members(
                group_index.lists_of(query_groups[query_groups < group])
            )
        ] = False
        if eligible.any():
            min_overlaps = _ceil_multiply(
                sizes + sizes[query], min_similarity / (1 + min_similarity)
            )
            query_shingles = shingles[offsets[query] : offsets[query + 1]]
            candidates, overlaps = shingle_index.divide_skip(
                query_shingles, int(min_overlaps[eligible].min()), eligible
            )
            linked[query, candidates[overlaps >= min_overlaps[candidates]]] = True
    return compute_local_link_stats(cell, "doc_id", *np.nonzero(linked))


def _propagate_to_duplicates(originals: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Propagate each original's result to its exact duplicates, counting them as links."""
    originals = materialize(originals.fillna(0, ["nb_copies", "n_links"]), "originals")
    duplicated_originals = originals.filter("nb_copies > 0").withColumnRenamed(
        "doc_id", "original_id"
    )
    all_docs = enrich_with_dimension(
        duplicates.drop("n_bytes"), duplicated_originals, "original_id"
    ).unionByName(originals.withColumn("original_id", F.col("doc_id")))
    has_words = F.col("n_shingles") > 0
    n_links = F.when(has_words, F.col("n_links") + F.col("nb_copies")).otherwise(0)
    component_id = F.when(
        has_words, F.coalesce("component_id", "original_id")
    ).otherwise(F.col("doc_id"))
    return all_docs.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        n_links.alias("n_links"),
    )


def _ceil_multiply(counts: np.ndarray, factor: Fraction) -> np.ndarray:
    return -(-counts * factor.numerator // factor.denominator)
