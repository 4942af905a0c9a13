"""Sentence-level toxicity scoring with a model trained on document-level labels.

Features are lowercase words and word stems. Spark counts them in the labelled documents and selects
those associated with toxicity as cues; `noisy_or` then learns which cues make a sentence toxic.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm import arrays
from meterlake.llm.jaccard_join import compute_shingle_sets
from meterlake.llm.noisy_or import SentenceBags, NoisyOr, fit_noisy_or, probability
from meterlake.llm.words import is_space, hash_spans, find_word_spans
from meterlake.sources.workspace import materialize

_STEM_BYTES = 5, 8

# Number of MinHash LSH bands, of two hashes each. Examples that share a band are near-duplicates.
_SKETCH_PAIRS = 8

# Minimum log-likelihood ratio and odds ratio for a feature to be a candidate cue.
_MIN_EVIDENCE, _MIN_ODDS_RATIO = 4.0, 2.0

_IS_WORD_BYTE = np.array([chr(byte).isalnum() or byte >= 0x80 for byte in range(256)])

# UTF-8 sequence length by lead byte, for Latin-1 signs (C2) and punctuation and symbols (E2).
_UTF8_SYMBOL_LENGTHS = {0xC2: 2, 0xE2: 3}

_SCORE_SCHEMA = (
    "score double, offending array<struct<start: long, end: long, score: double>>"
)


class _Sentences:
    """A batch of texts split into sentences, with each sentence's hashed words and stems.

    A sentence ends at the end of the text, at a newline, or at ``.``, ``!`` or ``?`` followed by
    whitespace.
    """

    def __init__(self, texts: pa.Array):
        data, self.text_ends = arrays.unpack_binary(texts)
        self.ends = _find_sentence_boundaries(data, self.text_ends)
        self.text_nos = arrays.lengths_to_segment_ids(
            np.diff(np.searchsorted(self.ends, self.text_ends))
        )

        # Lowercasing can change a letter's byte length, but never the number of sentences.
        data, text_offsets = arrays.unpack_binary(pc.utf8_lower(texts))
        starts, lengths = find_word_spans(_word_byte_mask(data), text_offsets)
        num_words = np.diff(
            np.searchsorted(starts, _find_sentence_boundaries(data, text_offsets))
        )
        self.sentence_nos = arrays.lengths_to_segment_ids(num_words)
        prefixes = arrays.sliding_uint64_view(data)[starts]
        self.features = [(hash_spans(data, starts, lengths), np.arange(len(starts)))]
        for size in _STEM_BYTES:
            word_idx = np.flatnonzero(lengths >= size)
            self.features.append(
                (prefixes[word_idx] & np.uint64(2 ** (8 * size) - 1), word_idx)
            )

    def bags(self, cues: np.ndarray) -> tuple[SentenceBags, np.ndarray]:
        """Return each text's bag of sentences containing ``cues``, and those sentences' indices.

        Each word is counted once, as the first cue it matches.
        """
        cue_idx = np.full(len(self.sentence_nos), len(cues))
        for hashes, word_idx in self.features:
            positions = arrays.lookup_indices(cues, hashes)
            np.minimum.at(cue_idx, word_idx[positions >= 0], positions[positions >= 0])
        matched_words = np.flatnonzero(cue_idx < len(cues))
        pairs = np.unique(
            self.sentence_nos[matched_words] << 32 | cue_idx[matched_words]
        )
        sentence_idx, inverse = np.unique(pairs >> 32, return_inverse=True)
        sizes = np.bincount(self.text_nos, minlength=len(self.text_ends) - 1)
        return (
            SentenceBags(
                pairs & 0xFFFFFFFF, inverse, self.text_nos[sentence_idx], sizes
            ),
            sentence_idx,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Hashed cues and the sentence-level noisy-OR model trained on them."""

    cues: np.ndarray
    noisy_or: NoisyOr

    def assess(self, texts: pa.Array, threshold: float) -> pa.Array:
        """Return each text's ``score`` and ``offending`` sentences (at or above ``threshold``)."""
        sentences = _Sentences(texts)
        bags, sentence_idx = sentences.bags(self.cues)
        sentence_scores, text_scores = map(probability, self.noisy_or.hazards(bags))
        is_toxic = sentence_scores >= threshold
        toxic_idx = sentence_idx[is_toxic]
        text_idx = bags.bag_nos[is_toxic]
        spans = [
            sentences.ends[toxic_idx + side] - sentences.text_ends[text_idx]
            for side in (0, 1)
        ]
        scores = sentence_scores[is_toxic]
        scored_spans = pa.StructArray.from_arrays(
            [*spans, scores], ["start", "end", "score"]
        )
        offending = arrays.to_list_array(
            scored_spans, np.searchsorted(text_idx, np.arange(len(texts) + 1))
        )
        return pa.StructArray.from_arrays(
            [text_scores, offending], ["score", "offending"]
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    max_cues: int = 8_192,
    max_occurrences: int = 2_000_000,
) -> ToxicityModel:
    """Train a model on the documents that have a ``toxic`` label of 0 or 1 in ``labels``.

    Samples the ``max_examples`` labelled ids with the lowest hashes, then drops near-duplicates
    among the toxic ones. The final step runs in driver memory, on the longest prefix of the sample
    with at most ``max_occurrences`` cue occurrences.

    Null ids and labels are skipped, an id with conflicting labels is treated as toxic, and
    duplicate document rows each count. Unless both classes are present, no cues are learned and
    all texts get the same score.
    """
    labels_by_doc = labels.select("doc_id", "toxic").dropna().groupBy("doc_id")
    sample = labels_by_doc.agg(
        (F.max("toxic") > 0).alias("toxic"), F.xxhash64("doc_id").alias("place")
    )
    sample = materialize(
        sample.orderBy("place", "doc_id").limit(max_examples), "examples"
    )
    examples = (
        docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").drop("doc_id")
    )
    near_duplicates = materialize(
        _find_near_duplicates(examples.filter("toxic")), "copied-examples"
    )
    examples = examples.join(F.broadcast(near_duplicates), "place", "left_anti")

    cues, priors = _select_cues(examples, max_cues)
    model = fit_noisy_or(*_build_training_bags(examples, cues, max_occurrences), priors)
    is_active = model.weights > 0
    return ToxicityModel(
        cues[is_active], replace(model, weights=model.weights[is_active])
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 at or above ``threshold``, else 0) and ``offending``.

    ``offending`` lists the sentences that individually reach the threshold, with their ``start``
    and ``end`` in UTF-8 bytes and their ``score``. Only ``text`` is read, without truncation, and
    no shuffle is needed. Null, empty and cue-free texts of any length get the same low score. All
    rows are preserved, including duplicates, and existing columns with these names are replaced.
    """

    def score_texts(texts: pa.Array) -> pa.Array:
        slices = arrays.row_slices(texts)
        return pa.concat_arrays(
            [model.assess(texts[rows], threshold) for rows in slices]
        )

    result = F.arrow_udf(score_texts, _SCORE_SCHEMA)("text")
    predicted = (result["score"] >= threshold).cast("int")
    return docs.withColumns(
        {
            "score": result["score"],
            "predicted": predicted,
            "offending": result["offending"],
        }
    )


def _find_near_duplicates(examples: DataFrame) -> DataFrame:
    """Return the ``place`` (id hash) of each example that is a near-duplicate of an earlier one.

    Without deduplication, ten copies of one toxic text would make all its rare words look toxic.
    """
    multipliers = arrays.mix64(np.arange(1, 2 * _SKETCH_PAIRS + 1, dtype=np.uint64)) | 1

    def compute_band_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in arrays.row_slices(batch["text"]):
                shingles, text_idx = compute_shingle_sets(batch["text"][rows], 3)
                run_starts, _ = arrays.find_runs(arrays.mark_run_starts(text_idx))
                id_hashes = batch["place"][rows].take(text_idx[run_starts])
                minhashes = [
                    np.minimum.reduceat(shingles * factor, run_starts)
                    for factor in multipliers
                ]
                for left, right in zip(minhashes[::2], minhashes[1::2]):
                    yield pa.record_batch(
                        {"place": id_hashes, "key": (left ^ right).view(np.int64)}
                    )

    band_keys = examples.mapInArrow(compute_band_keys, "place long, key long")
    with_first = band_keys.withColumn(
        "first", F.min("place").over(Window.partitionBy("key"))
    )
    return with_first.filter("place > first").select("place").distinct()


def _select_cues(examples: DataFrame, max_cues: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the features most associated with toxicity and their priors, highest prior first.

    The prior is the fraction of a cue's documents that are toxic. To correct for multiple
    comparisons, it is discounted unless the cue's log-likelihood ratio exceeds the maximum expected
    by chance across all features.
    """
    partial_counts = examples.mapInArrow(
        _count_features, "feature long, in_toxic long, in_all long"
    )
    sums = [F.sum(name).alias(name) for name in ("in_toxic", "in_all")]
    counts = materialize(partial_counts.groupBy("feature").agg(*sums), "features")
    toxic_total, total, num_features = counts.agg(*sums, F.count("*")).first()
    if not toxic_total or toxic_total == total:
        return np.zeros(0, np.uint64), np.zeros(0)

    def llr_term(observed: Column, rate: float) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed / (F.col("in_all") * rate))
        ).otherwise(0.0)

    base_rate = toxic_total / total
    toxic_count = F.col("in_toxic")
    llr = llr_term(toxic_count, base_rate) + llr_term(
        F.col("in_all") - toxic_count, 1 - base_rate
    )
    meets_odds_ratio = (
        toxic_count * (1 - base_rate)
        >= _MIN_ODDS_RATIO * (F.col("in_all") - toxic_count) * base_rate
    )
    candidates = counts.filter(meets_odds_ratio & (llr >= _MIN_EVIDENCE))
    prior = toxic_count / (F.col("in_all") + 0.5) / (1 + num_features * F.exp(-llr))
    top_cues = candidates.orderBy(llr.desc(), "feature").limit(max_cues)
    top_cues = (
        top_cues.select("feature", prior.alias("prior"))
        .toArrow()
        .sort_by([("prior", "descending")])
    )
    return top_cues["feature"].to_numpy().view(np.uint64), top_cues["prior"].to_numpy()


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each feature's document frequency per batch, overall and among toxic documents."""
    for batch in batches:
        all_hashes, toxic_hashes = [], []
        for rows in arrays.row_slices(batch["text"]):
            sentences = _Sentences(batch["text"][rows])
            is_toxic = np.asarray(batch["toxic"][rows])
            for hashes, word_idx in sentences.features:
                text_idx = sentences.text_nos[sentences.sentence_nos[word_idx]]
                hashes, text_idx = arrays.unique_per_segment(hashes, text_idx)
                all_hashes.append(hashes)
                toxic_hashes.append(hashes[is_toxic[text_idx]])
        features, totals = np.unique(np.concatenate(all_hashes), return_counts=True)
        feature_idx = np.searchsorted(features, np.sort(np.concatenate(toxic_hashes)))
        columns = [
            features.view(np.int64),
            np.bincount(feature_idx, minlength=len(features)),
            totals,
        ]
        yield pa.record_batch(columns, ["feature", "in_toxic", "in_all"])


def _build_training_bags(
    examples: DataFrame, cues: np.ndarray, max_occurrences: int
) -> tuple[SentenceBags, np.ndarray]:
    """Return the examples' bags and labels, collecting only cue and sentence indices, not text."""

    def extract_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in arrays.row_slices(batch["text"]):
                bags, _ = _Sentences(batch["text"][rows]).bags(cues)
                num_occurrences = np.bincount(
                    bags.bag_nos[bags.sentence_nos], minlength=len(bags.sizes)
                )
                occurrences = arrays.to_list_array(
                    bags.sentence_nos << 32 | bags.cues,
                    arrays.lengths_to_offsets(num_occurrences),
                )
                labels = {name: batch[name][rows] for name in ("place", "toxic")}
                yield pa.record_batch(
                    labels | {"found": occurrences, "nb_sentences": bags.sizes}
                )

    schema = "place long, toxic boolean, found array<long>, nb_sentences long"
    bags_df = materialize(examples.mapInArrow(extract_occurrences, schema), "bags")
    sizes = bags_df.groupBy("place").agg(F.sum(F.size("found")).alias("size")).toArrow()
    id_hashes, counts = (column.to_numpy() for column in sizes.sort_by("place").columns)
    if len(over_limit := id_hashes[np.cumsum(counts) > max_occurrences]):
        bags_df = bags_df.filter(F.col("place") < int(over_limit[0]))
    sample = bags_df.toArrow().sort_by("place")

    occurrences, num_occurrences = arrays.flatten_list_array(sample["found"])
    bag_idx = arrays.lengths_to_segment_ids(num_occurrences)
    is_sentence_start = arrays.mark_run_starts(bag_idx, occurrences >> 32)
    num_sentences = sample["nb_sentences"].to_numpy()
    bags = SentenceBags(
        occurrences & 0xFFFFFFFF,
        np.cumsum(is_sentence_start) - 1,
        bag_idx[is_sentence_start],
        num_sentences,
    )
    return bags, sample["toxic"].to_numpy()


def _find_sentence_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:] = data == ord("\n")
    is_terminator = (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
    is_boundary[2:] |= is_terminator[:-1] & is_space(data[1:])
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _word_byte_mask(data: np.ndarray) -> np.ndarray:
    in_word = _IS_WORD_BYTE.take(data)
    for lead_byte, length in _UTF8_SYMBOL_LENGTHS.items():
        starts = np.flatnonzero(data == lead_byte)
        in_word.put(starts[:, None] + np.arange(length), False, mode="clip")
    return in_word
