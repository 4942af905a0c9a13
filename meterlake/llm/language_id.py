"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters share their size and hash
functions and are stored interleaved, one bit per language in each cell, so the AND of an n-gram's
cells is a bitmask of the languages that contain it. The predicted language is the one with the
most hits, after correcting for its filter's false positive rate.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm import arrays
from meterlake.operators.joins import enrich_with_dimension
from meterlake.sources.workspace import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 1_024

# Odd multipliers: one for the rolling n-gram hash, and one per Bloom filter hash function.
_ROLLING_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BLOOM_HASH_MULTIPLIERS = np.uint32([0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F])

_CELLS_PER_GRAM = 8
_CHARS_PER_BATCH = 2**16

# Unicode has letters in its first four planes only.
_LETTER_LIMIT = 0x40000


@dataclass(frozen=True)
class Grams:
    """Splits texts into lowercase character n-grams, mapping every non-letter to the same blank."""

    length: int
    letters: np.ndarray

    @classmethod
    def of_length(cls, length: int) -> "Grams":
        """Build the letter lookup table once, so that all tasks use the same mapping."""
        characters = map(chr, range(_LETTER_LIMIT))
        return cls(
            length, np.uint32([c.isalpha() and ord(c.lower()[0]) for c in characters])
        )

    def hashed(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of text indices and hashes for all n-grams that contain a letter."""
        padding = " " * (self.length - 1)
        padded = [padding + (text or "") for text in texts.to_pylist()]
        offsets = arrays.lengths_to_offsets([len(text) for text in padded])
        joined = "".join(padded) + padding
        for start in range(0, offsets[-1], _CHARS_PER_BATCH):
            end = min(start + _CHARS_PER_BATCH, offsets[-1])
            code_points = np.frombuffer(
                joined[start : end + len(padding)].encode("utf-32-le"), np.uint32
            )
            letters = self.letters.take(code_points, mode="clip")
            hashes, letter_bits = np.zeros((2, end - start), np.uint32)
            for position in range(self.length):
                hashes += letters[position : position + len(hashes)]
                hashes *= _ROLLING_HASH_MULTIPLIER
                letter_bits |= letters[position : position + len(hashes)]
            hashes ^= hashes >> 15
            text_indices = arrays.lengths_to_segment_ids(
                np.diff(offsets.clip(start, end))
            )
            has_letter = letter_bits > 0
            if has_letter.any():
                yield text_indices[has_letter], hashes[has_letter]


@dataclass(frozen=True)
class LanguageFilters:
    """Languages, in descending order of training text size, and their interleaved Bloom filters.

    Bit ``i % 8`` of ``cells[i // 8]`` is the filter of language ``i``.
    """

    languages: tuple[str, ...]
    cells: np.ndarray
    false_positive_rates: np.ndarray
    grams: Grams

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Return false-positive-corrected hit rates per text and language; NaN without letters."""
        hits = np.zeros((len(texts), len(self.cells), 8))
        totals = np.zeros((len(texts), 1))
        byte_to_bits = np.unpackbits(
            np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
        )
        for text_indices, hashes in self.grams.hashed(texts):
            cell_indices = _bloom_cell_indices(hashes, self.cells.shape[1])
            start = text_indices[0]
            num_texts = text_indices[-1] + 1 - text_indices[0]
            row_offsets = (text_indices - start) * 256
            for plane, cells in enumerate(self.cells):
                masks = np.bitwise_and.reduce(cells.take(cell_indices))
                mask_counts = np.bincount(
                    row_offsets + masks, minlength=num_texts * 256
                ).reshape(-1, 256)
                hits[start : start + num_texts, plane] += mask_counts @ byte_to_bits
            totals[start : start + num_texts, 0] += mask_counts.sum(axis=1)
        hits = hits.reshape(len(texts), -1)[:, : len(self.languages)]
        hit_rates = hits / np.where(totals > 0, totals, np.nan)
        return (hit_rates - self.false_positive_rates) / (1 - self.false_positive_rates)

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return a struct of ``lang_pred`` and ``score`` for each text."""
        best_idx = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        for rows in arrays.row_slices(texts, 2**18) if self.languages else ():
            hit_rates = self.shares(texts[rows]).clip(0, 1)
            best_idx[rows] = np.where(
                np.isnan(hit_rates[:, 0]), best_idx[rows], hit_rates.argmax(axis=1)
            )
            scores[rows] = np.nan_to_num(hit_rates.max(axis=1))
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_idx)
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])


def fit_language_filters(
    examples: DataFrame,
    gram_length: int = 4,
    min_frequency: float = 1e-6,
    max_ratio: float = 2.0,
) -> LanguageFilters:
    """Fit Bloom filters on ``text`` and ``lang``, using every row where neither is null.

    An n-gram is added to a language's filter if its relative frequency is at least
    ``min_frequency`` and is at most ``max_ratio`` times as high in any other language. The first
    rule caps a filter at ``1 / min_frequency`` entries. The second keeps quotations and boilerplate
    from adding every n-gram to every filter as the corpus grows. Raises ``ValueError`` for more
    than `MAX_LANGUAGES` labels.
    """
    tokenizer = Grams.of_length(gram_length)
    partial_counts = (
        examples.select("lang", "text")
        .dropna()
        .mapInArrow(
            lambda batches: _count_ngrams(batches, tokenizer),
            "lang string, gram long, n long",
        )
    )
    counts = materialize(
        partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")), "grams"
    )
    totals = materialize(
        counts.groupBy("lang").agg(F.sum("n").alias("total")), "languages"
    )
    ranked = totals.orderBy(F.desc("total"), "lang").limit(MAX_LANGUAGES + 1)
    languages = tuple(row.lang for row in ranked.collect())
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values; is it a column of languages?"
        )

    frequency = F.col("n") / F.col("total")
    frequent = enrich_with_dimension(counts, totals, "lang").filter(
        frequency >= min_frequency
    )
    with_max = frequent.withColumn(
        "highest", F.max(frequency).over(Window.partitionBy("gram"))
    )
    profiles = with_max.filter(frequency * max_ratio >= F.col("highest")).select(
        "lang", "gram"
    )
    return _build_interleaved_filters(
        materialize(profiles, "profiles"), languages, tokenizer
    )


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the fraction of the text's n-grams typical of that language.

    Only ``text`` is read, in full, with no shuffle. A text that is null or has no letters gets
    ``und`` with score 0, as does every text if no language was fitted. Ties go to the language with
    more training text. All rows are kept, including duplicates; existing output columns are replaced.
    """

    def predict(texts: pa.Array) -> pa.Array:
        return filters.predict(texts)

    prediction = F.arrow_udf(predict, "lang_pred string, score double")("text")
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], tokenizer: Grams
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for rows in arrays.row_slices(texts, 8 * 2**20):
                if hash_batches := [
                    hashes for _, hashes in tokenizer.hashed(texts[rows])
                ]:
                    hashes, counts = np.unique(
                        np.concatenate(hash_batches), return_counts=True
                    )
                    columns = (
                        pa.repeat(lang, len(hashes)),
                        hashes.astype(np.int64),
                        counts,
                    )
                    yield pa.record_batch(list(columns), ["lang", "gram", "n"])


def _build_interleaved_filters(
    profiles: DataFrame, languages: tuple[str, ...], tokenizer: Grams
) -> LanguageFilters:
    """Build each language's Bloom filter in a task and interleave the filters on the driver."""
    max_profile_size = (
        profiles.groupBy("lang").count().agg(F.max("count")).first()[0] or 0
    )
    num_cells = 2 ** max(max_profile_size * _CELLS_PER_GRAM, 2**15).bit_length()

    def build_filter(profile: pa.Table) -> pa.Table:
        is_set = np.zeros(num_cells, bool)
        is_set[
            _bloom_cell_indices(profile["gram"].to_numpy().astype(np.uint32), num_cells)
        ] = True
        return pa.table(
            {"lang": profile["lang"][:1], "bits": [np.packbits(is_set).tobytes()]}
        )

    cells = np.zeros((-(-len(languages) // 8), num_cells), np.uint8)
    false_positive_rates = np.zeros(len(languages))
    for row in (
        profiles.groupBy("lang")
        .applyInArrow(build_filter, "lang string, bits binary")
        .collect()
    ):
        lang_idx = languages.index(row.lang)
        bits = np.unpackbits(np.frombuffer(row.bits, np.uint8))
        cells[lang_idx // 8] |= bits << lang_idx % 8
        false_positive_rates[lang_idx] = bits.mean() ** len(_BLOOM_HASH_MULTIPLIERS)
    return LanguageFilters(languages, cells, false_positive_rates, tokenizer)


def _bloom_cell_indices(hashes: np.ndarray, num_cells: int) -> np.ndarray:
    """Return one row of cell indices per hash function. ``num_cells`` must be a power of two."""
    return (_BLOOM_HASH_MULTIPLIERS[:, None] * hashes) >> np.uint32(
        33 - num_cells.bit_length()
    )
