import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meterlake.llm.language_id import fit_language_filters, identify_languages
from meterlake.llm.queries import document_languages
from meterlake.llm.tables import DOCUMENTS
from tests.llm.corpus import documents, with_conflicting_columns, words

# Ten synthetic languages, so the filters need two bit planes. Adjacent alphabets share most letters.
ALPHABETS = {
    f"l{index}": "abcdefghijklmnopqrstuvжщ語"[2 * index :][:7] for index in range(10)
}


def make_text(lang: str, num_words: int, seed: int = 0) -> str:
    return " ".join(words(random.Random(f"{lang}{seed}"), num_words, ALPHABETS[lang]))


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (1, f"{make_text(lang, 3_000)} {make_text('l0', 60)}", None, lang)
        for lang in ALPHABETS
    ]
    rows += [
        (2, make_text("l4", 900), None, "l4"),
        (3, None, None, "xx"),
        (4, "zzz", None, None),
    ]
    return fit_language_filters(with_conflicting_columns(documents(spark, rows)))


def test_predicts_language_of_unseen_texts_despite_shared_boilerplate(filters):
    texts = pa.array([make_text(lang, 40, seed=1).upper() for lang in ALPHABETS])
    assert filters.predict(texts).field("lang_pred").to_pylist() == list(ALPHABETS)
    assert set(filters.languages) == set(ALPHABETS)


def test_scores_are_corrected_for_false_positives_in_saturated_filter(filters):
    noise = (np.random.default_rng(1).random(filters.cells.shape) < 0.8).astype(
        np.uint8
    )
    rates = filters.false_positive_rates.copy()
    rates[::8] = ((filters.cells | noise) & 1).mean(axis=1) ** 3
    saturated_filters = replace(
        filters, cells=filters.cells | noise, false_positive_rates=rates
    )
    unknown_lang_text = " ".join(words(random.Random(2), 3_000, "αβγδεζηθικλμ"))
    assert rates[0] > 0.5
    assert np.abs(saturated_filters.shares(pa.array([unknown_lang_text]))).max() < 0.05


def test_handles_edge_case_rows(spark, filters):
    mixed_lang_text = make_text("l1", 15_000) + " " + make_text("l8", 40_000)
    texts = [
        None,
        "",
        "12 ... 😀",
        "ω",
        mixed_lang_text,
        make_text("l2", 30),
        make_text("l2", 30),
    ]
    docs = with_conflicting_columns(
        documents(spark, [(min(index, 5), text) for index, text in enumerate(texts)])
    )
    rows = identify_languages(docs, filters).orderBy("doc_id").collect()
    assert [row.lang_pred for row in rows] == [
        "und",
        "und",
        "und",
        "l4",
        "l8",
        "l2",
        "l2",
    ]
    assert [row.score for row in rows[:4]] == [0] * 4
    assert all(0.5 < row.score <= 1 for row in rows[4:])
    assert identify_languages(docs.limit(0), filters).collect() == []


def test_predicts_undetermined_without_training_data(spark):
    empty_filters = fit_language_filters(documents(spark, []))
    (row,) = identify_languages(
        documents(spark, [(None, "some text")]), empty_filters
    ).collect()
    assert (row.lang_pred, row.score) == ("und", 0)


def test_document_languages_is_accurate_on_held_out_documents(spark, medium_dir):
    docs = DOCUMENTS.read(spark, medium_dir)
    predictions_df = document_languages(spark, medium_dir).join(docs, "doc_id")
    is_correct = (F.col("lang_pred") == F.col("lang")).cast("int")
    num_held_out, accuracy = (
        predictions_df.filter("held_out").agg(F.count("*"), F.avg(is_correct)).first()
    )
    assert num_held_out > 250 and accuracy > 0.95
