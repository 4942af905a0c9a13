"""Toxicity tests on synthetic text, with nonsense words as placeholders for abusive terms."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meterlake.llm.queries import toxicity_scores
from meterlake.llm.tables import LABELS
from meterlake.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import documents, make_df, with_conflicting_columns, words

INSULTS = ["zorx", "éwurz", "quuzzles", "quuzzling", "quuzzled"]
VOCABULARY = words(random.Random(0), 300)


def make_non_toxic_sentences(rng: random.Random, num_sentences: int) -> list[str]:
    return [" ".join(rng.choices(VOCABULARY, k=8)) + "." for _ in range(num_sentences)]


def make_labels_df(spark, rows):
    return make_df(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


@pytest.fixture(scope="module")
def examples(spark):
    rng, texts = random.Random(1), []
    for doc_id in range(400):
        sentences = make_non_toxic_sentences(rng, rng.randint(1, 12))
        if doc_id % 5 == 0:
            sentences.insert(
                rng.randrange(len(sentences)), f"{rng.choice(INSULTS)} ab."
            )
        texts.append((doc_id, " ".join(sentences) + " ab"))
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(402)]
    docs = documents(
        spark, [*texts, texts[0], (401, None), (None, "zorx"), (500, "zorx")]
    )
    return with_conflicting_columns(docs), with_conflicting_columns(
        make_labels_df(spark, [*labels, (0, 0), (None, 0), (500, None)])
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_toxicity(*examples)


def test_model_trained_on_document_labels_locates_toxic_sentences(spark, model):
    non_toxic = make_non_toxic_sentences(random.Random(2), 3)
    text = f"İİ {non_toxic[0]} “ZORX” ab! {non_toxic[1]}\nÉwurz\n{non_toxic[2]} Such quuzzlers"
    (row,) = score_toxicity(documents(spark, [(1, text)]), model).collect()
    flagged_sentences = [
        text.encode()[start:end].decode() for start, end, _ in row.offending
    ]
    assert flagged_sentences == ["“ZORX” ab! ", "Éwurz\n", "Such quuzzlers"]
    assert row.predicted == 1 and row.score >= max(
        sentence.score for sentence in row.offending
    )


def test_scoring_handles_edge_case_rows(spark, model):
    long_text = " ".join(make_non_toxic_sentences(random.Random(3), 40_000))
    texts = [None, "", "?! \n", long_text, f"{long_text} zorx", "zorx", "zorx"]
    docs = with_conflicting_columns(
        documents(spark, [(min(i, 5), text) for i, text in enumerate(texts)])
    )
    rows = score_toxicity(docs, model).drop("text").orderBy("doc_id").collect()
    assert [row.predicted for row in rows] == [0, 0, 0, 0, 1, 1, 1]
    assert 0 < rows[0].score == rows[1].score == rows[2].score < 0.01
    assert score_toxicity(docs.limit(0), model).collect() == []


def test_model_learns_toxic_terms_from_capped_sample(examples):
    sampled_model = fit_toxicity(*examples, max_examples=300, max_occurrences=100)
    scores = (
        sampled_model.assess(pa.array(["ab quuzzles", "ab"]), 0.3)
        .field("score")
        .to_pylist()
    )
    assert scores[0] > 0.9 and scores[1] < 0.1


def test_model_trained_without_labels_predicts_non_toxic(spark):
    docs = documents(spark, [(1, "zorx"), (2, None)])
    rows = score_toxicity(docs, fit_toxicity(docs, make_labels_df(spark, []))).collect()
    assert [row.predicted for row in rows] == [0, 0]


@pytest.fixture(scope="module")
def rejected(spark):
    """Return the fraction of held-out documents predicted toxic in each label category."""
    large_dir = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
    scored = toxicity_scores(spark, large_dir).join(
        LABELS.read(spark, large_dir), "doc_id"
    )
    filters = {
        "clean": "toxic = 0",
        "toxic": "toxic = 1",
        "toxic_prose": "toxic = 1 AND quality = 1",
    }
    rates = [
        F.expr(f"avg(predicted) FILTER (WHERE {filters[name]}) AS {name}")
        for name in filters
    ]
    return scored.filter("held_out").agg(*rates).first()


def test_query_is_accurate_on_held_out_documents(rejected):
    assert rejected.toxic_prose > 0.95 and rejected.clean < 0.01


@pytest.mark.xfail(
    strict=True, reason="junk is often labelled toxic with no abusive word in it"
)
def test_query_has_high_recall_including_low_quality_documents(rejected):
    assert rejected.toxic > 0.95
