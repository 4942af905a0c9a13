import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from meterlake.llm.queries import document_shards
from meterlake.llm.sharding import (
    assign_shards,
    find_moved_records,
    rendezvous_shard,
    write_shards,
)
from meterlake.llm.tables import DOCUMENTS
from tests.llm.corpus import collect_by_id, documents, with_conflicting_columns


def assert_contiguous(rows) -> None:
    sizes = Counter(row.shard for row in rows)
    expected = [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def test_shard_sizes_are_proportional_to_weights(spark):
    shard = rendezvous_shard("id", {3: 1, 7: 2.5, 40: 0.5})
    sizes = dict(spark.range(40_000).groupBy(shard).count().collect())
    assert sizes == pytest.approx({3: 10_000, 7: 25_000, 40: 5_000}, rel=0.04)


@pytest.mark.parametrize(
    "after, end, shard, share",
    [
        (5, "new_shard", 4, 1 / 5),
        ({0: 1, 2: 1, 3: 1}, "old_shard", 1, 1 / 4),
        ({0: 1, 1: 1, 2: 3, 3: 1}, "new_shard", 2, 1 / 4),
    ],
)
def test_resharding_moves_records_only_to_or_from_changed_shard(
    spark, after, end, shard, share
):
    moved_counts_df = (
        find_moved_records(spark.range(20_000), "id", 4, after).groupBy(end).count()
    )
    assert dict(moved_counts_df.collect()) == pytest.approx(
        {shard: 20_000 * share}, rel=0.05
    )


def test_assigns_slots_to_all_edge_case_rows(spark):
    rows = [(None, "a"), (None, None), (1, ""), (1, ""), (2, "x" * 10**6)]
    docs = with_conflicting_columns(
        documents(spark, rows + [(doc_id, "b") for doc_id in range(3, 90)])
    )
    sharded_df = assign_shards(docs, "doc_id", 3)
    assert sharded_df.columns == docs.columns
    assert (
        sharded_df.drop("shard", "slot").exceptAll(docs.drop("shard", "slot")).isEmpty()
    )
    assert len(assignments := sharded_df.select("shard", "slot").collect()) == 92
    assert_contiguous(assignments)
    assert assign_shards(docs.limit(0), "doc_id", 3).collect() == []


def test_assignments_are_independent_of_partitioning_and_integer_key_type(spark):
    long_df = spark.range(500)
    int_df = spark.range(0, 500, 1, 3).select(F.col("id").cast("int"))
    assignments = [
        collect_by_id(assign_shards(df, "id", 4), "id", "shard", "slot")
        for df in (long_df, int_df)
    ]
    assert assignments[0] == assignments[1]


def test_output_files_contain_consecutive_slots_of_one_shard(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(900), "id", 2), f"{tmp_path}/shards", file_rows=100
    )
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert (
        written_df.filter(F.col("slot") % 100 == F.col("_metadata.row_index")).count()
        == 900
    )


@pytest.mark.parametrize("shards", [0, {}, {0: 1, 1: 0}, {0: float("nan")}])
def test_rejects_invalid_shard_count_or_weights(spark, shards):
    with pytest.raises(ValueError, match="positive"):
        rendezvous_shard("id", shards)


def test_document_shards_reports_sizes_and_moves_records_only_to_new_shard(
    spark, medium_dir
):
    texts = dict(DOCUMENTS.read(spark, medium_dir).select("doc_id", "text").collect())
    rows = document_shards(spark, medium_dir).collect()
    assert_contiguous(rows)
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == {
        doc_id: (len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    assert {row.shard for row in rows} == set(range(8))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {8}
