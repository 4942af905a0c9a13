"""Encode text as token ids using a `tokenizers` vocabulary file."""

import json
import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from meterlake.llm import arrays

_SLICE_BYTES = 8 * 2**20
_MAX_CACHE_BYTES = 16 * 2**20
_WORDS_PER_BATCH = 64


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE vocabulary under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Encoder:
    """Batch encoder that produces the same ids as ``encode(text, add_special_tokens=False)``.

    Byte-level BPE never merges across the start of a word, or between a word and the period or
    comma after it. For these vocabularies, texts are split at those boundaries and each distinct
    word is encoded once, which is several times faster. Other vocabularies encode whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.dtype = np.dtype(
            "<u2" if self._tokenizer.get_vocab_size() <= 2**16 else "<u4"
        )
        self._token_bytes = _token_bytes(json.loads(tokenizer_json))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null is treated as empty."""
        if self._token_bytes is None:
            return self._ids(texts.fill_null("").to_pylist())
        data, text_offsets = arrays.unpack_binary(texts)
        boundaries = _find_word_boundaries(data, text_offsets)
        words = arrays.pack_binary(data, boundaries).dictionary_encode()
        encoded = self._encoded(words.dictionary).take(words.indices)
        ids, word_offsets = arrays.unpack_binary(encoded, self.dtype)
        return ids, word_offsets[np.searchsorted(boundaries, text_offsets)]

    def _encoded(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of distinct words, encoding only cache misses."""
        if self._words.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        cache_idx = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        misses = np.flatnonzero(cache_idx < 0)
        data, offsets = arrays.unpack_binary(words.take(misses))
        can_concat = _is_word_start(data)[offsets[:-1]] & (np.diff(offsets) > 1)
        order = np.argsort(can_concat, kind="stable")
        new_words = words.take(misses[order])
        cache_idx[misses[order]] = len(self._words) + np.arange(len(new_words))

        # Concatenate words that start with a word boundary, which halves the cost of encoding them.
        is_text_start = ~can_concat[order] | (
            np.arange(len(new_words)) % _WORDS_PER_BATCH == 0
        )
        data, offsets = arrays.unpack_binary(new_words)
        texts = (
            arrays.pack_binary(data, offsets[np.append(is_text_start, True)])
            .cast(pa.string())
            .to_pylist()
        )
        batches = [
            texts[i : i + _WORDS_PER_BATCH]
            for i in range(0, len(texts), _WORDS_PER_BATCH)
        ]
        ids, _ = self._ids(batches, is_pretokenized=True)
        offsets = np.searchsorted(
            arrays.lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._word_ids = pa.concat_arrays(
            [self._word_ids, arrays.pack_binary(ids, offsets)]
        )
        return self._word_ids.take(cache_idx)

    def _ids(self, inputs: list, **options) -> tuple[np.ndarray, np.ndarray]:
        encode = partial(
            self._tokenizer.encode_batch_fast, add_special_tokens=False, **options
        )
        sequences = [np.array(encode([item])[0].ids, self.dtype) for item in inputs]
        ids = np.concatenate([np.zeros(0, self.dtype), *sequences])
        return ids, arrays.lengths_to_offsets([len(sequence) for sequence in sequences])

    def _forget(self) -> None:
        self._words = self._word_ids = pa.array([], pa.binary())


def tokenize(docs: DataFrame, tokenizer_file: str, separator: int) -> DataFrame:
    """Replace ``text`` with packed token ``ids`` and their count, ``doc_tokens``.

    ``separator`` is appended to each document. Ids are little-endian and take two bytes if the whole
    vocabulary fits, otherwise four. The file is read on the driver and sent to the executors.
    """
    encoder = Encoder(Path(tokenizer_file).read_text("utf-8"))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in arrays.row_slices(batch["text"], _SLICE_BYTES):
                ids, offsets = encoder.encode(batch["text"][rows])
                ids = np.insert(ids, offsets[1:], separator)
                offsets = offsets + np.arange(len(offsets))
                with_counts = batch[rows].append_column(
                    "doc_tokens", pa.array(np.diff(offsets))
                )
                yield with_counts.drop_columns("text").append_column(
                    "ids", arrays.pack_binary(ids, offsets)
                )

    schema = f"{docs.drop('text').schema.toDDL()}, doc_tokens long, ids binary"
    return docs.mapInArrow(encode_batches, schema)


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries, word starts, and any ``.`` or ``,`` after a letter."""
    is_boundary = np.append(_is_word_start(data), False)
    is_boundary[1:-1] |= _is_letter(data[:-1]) & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _is_word_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of spaces followed by an ASCII letter or a two-byte character from U+00C0 up."""
    # No character with a UTF-8 lead byte from C3 to DF is whitespace.
    is_word_char = _is_letter(data) | (data - np.uint8(0xC3) <= 0xDF - 0xC3)
    return (data == ord(" ")) & np.append(is_word_char, False)[1:]


def _is_letter(data: np.ndarray) -> np.ndarray:
    return (data | 0x20) - np.uint8(ord("a")) < 26


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return token byte lengths, or None if splitting at `_find_word_boundaries` may change ids."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    is_splittable = (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(map(_is_plain_tag, added_tokens))
    )
    if not is_splittable:
        return None
    sizes = {token_id: len(token) for token, token_id in model["vocab"].items()}
    sizes |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.bincount(list(sizes), list(sizes.values())).astype(np.int64)


def _is_plain_tag(token: dict) -> bool:
    """Return whether an added token is a context-independent tag with no word boundary in it."""
    is_context_sensitive = token["lstrip"] or token["rstrip"] or token["single_word"]
    text = token["content"]
    return (
        text.startswith("<") and not is_context_sensitive and not set(text) & set(" .,")
    )
