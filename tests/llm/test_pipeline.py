"""The test corpus is synthetic and uses a nonsense word as a placeholder for toxic content."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from meterlake.llm.tables import DOCUMENTS, LABELS
from meterlake.llm.tokenizing import default_tokenizer_file
from meterlake.sources.workspace import materialize
from tests.llm.corpus import documents, make_df, with_conflicting_columns, words

PASSAGE = " ".join(words(random.Random(0), 60))
CLEAN = {doc_id: " ".join(words(random.Random(doc_id), 200)) for doc_id in range(1, 41)}
TOXIC = {doc_id: f"{CLEAN[doc_id - 100][:40]}. You zorx." for doc_id in range(101, 113)}
TEXTS = (
    CLEAN
    | TOXIC
    | {
        50: CLEAN[1],
        51: CLEAN[2].upper() + " indeed",
        52: f"{CLEAN[3][::-1]}|{PASSAGE}",
        53: f"{PASSAGE}/{CLEAN[4][::-1]}",
        54: None,
        55: "",
    }
)


def collect_stage_results(spark, docs, data_dir) -> list[list]:
    results = []
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, with_conflicting_columns(docs), data_dir), name)
        assert name == "packing" or docs.schema == DOCUMENTS.schema
        results.append(docs.collect())
    return results


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    rows = [
        (doc_id, text, ("a", "a", "b", None)[doc_id % 4], None)
        for doc_id, text in TEXTS.items()
    ]
    documents(spark, [*rows, rows[5], (None, "no id")]).write.parquet(
        DOCUMENTS.path(corpus_dir)
    )
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in [*CLEAN, *TOXIC][:-2]]
    make_df(spark, labels, doc_id=pa.int64(), toxic=pa.int32()).write.parquet(
        LABELS.path(corpus_dir)
    )
    return corpus_dir


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_each_stage_processes_previous_stage_output(
    spark, data_dir, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    docs = DOCUMENTS.read(spark, data_dir)
    non_toxic, deduped, substring_deduped, mixed, pieces = collect_stage_results(
        spark, docs, data_dir
    )
    assert {row.doc_id for row in non_toxic} == {None, *TEXTS} - {*TOXIC}

    expected = {
        doc_id: text for doc_id, text in TEXTS.items() if doc_id not in (*TOXIC, 50, 51)
    }
    assert sorted((row.doc_id, row.text) for row in deduped) == sorted(expected.items())
    expected[53] = expected[53].removeprefix(PASSAGE)
    assert {row.doc_id: row.text for row in substring_deduped} == expected

    words_by_source = Counter()
    total = sum(len((row.text or "").split()) for row in substring_deduped)
    for row in mixed:
        words_by_source[row.source] += len(row.text.split())
        assert row.n_chars == len(row.text)
    assert words_by_source == pytest.approx(
        {"a": total / 6, "b": total / 3, None: total / 2}, abs=0.5
    )

    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    num_tokens = sum(len(tokenizer.encode(row.text).ids) + 1 for row in mixed)
    assert sum(piece.length for piece in pieces) == num_tokens


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    for table in (DOCUMENTS, LABELS):
        spark.createDataFrame([], table.schema).write.parquet(table.path(tmp_path))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
