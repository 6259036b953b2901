"""Byte-pair encoding (BPE) and decoding of text, driven by a ``tokenizers`` definition file.

The file's normaliser and pre-tokeniser split text into words, which :mod:`bpe_merges` encodes.
Each task caches token ids per distinct whitespace-delimited segment. No shuffle is required.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col
from tokenizers import Tokenizer

from tallyhouse.llm import corpus
from tallyhouse.llm.batches import (
    Batches,
    to_list_array,
    map_arrow_batches,
    map_text_column,
)
from tallyhouse.llm.bpe_merges import MergeTable, Words
from tallyhouse.sources.storage import Location

# A task clears its cache of encoded segments once it exceeds this size.
CACHE_BYTES = 16 * 1024 * 1024
ENCODE_CHUNK_SIZE = 16_384

UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


class Codec:
    """A serialisable tokenizer that can be sent to executors. It does not truncate or pad."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        tokenizer = Tokenizer.from_str(definition)
        model = config["model"]
        added = config["added_tokens"]
        unsupported = [name for name in UNSUPPORTED_OPTIONS if model.get(name)]
        unsupported += [
            key for token in added for key in UNSUPPORTED_TOKEN_OPTIONS if token[key]
        ]
        if tokenizer.pre_tokenizer is None:
            unsupported.append("a missing pre-tokeniser")
        if model["type"] != "BPE" or unsupported:
            raise ValueError(
                f"Only plain BPE is supported, not {unsupported or model['type']}"
            )
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._decoder = tokenizer.decoder

        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self._added = {token["content"]: token["id"] for token in added}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        id_to_token = {
            token_id: token for token, token_id in (vocab | self._added).items()
        }
        self._names = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.string()
        )
        self._inner = _build_char_id_lookup(vocab, "")
        self._final = _build_char_id_lookup(vocab, suffix)
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self.merges = MergeTable(np.array(merges, int), len(self._names))

        self._drops_white_space = self._words("a b\tc\n d\r\x0b\x0ce") == list("abcde")
        self._cache = self._encode_stretches(pa.array([], pa.string()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        texts = texts.cast(pa.string())
        unsplit = to_list_array(texts, np.ones(len(texts), int))
        split = pc.ascii_split_whitespace(texts) if self._drops_white_space else unsplit
        segments = split.flatten().dictionary_encode()
        ids = self._ids_of(segments.dictionary).take(segments.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(split.offsets), ids.values)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode to text, skipping null and unknown ids. Without a decoder, join on spaces."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._names))
        )
        flat_tokens = self._names.take(pc.if_else(in_range, flat_ids, None))
        text_idx = pc.list_parent_indices(ids).filter(flat_tokens.is_valid())
        tokens = to_list_array(
            flat_tokens.drop_null(), np.bincount(text_idx, minlength=len(ids))
        )
        if self._decoder is None:
            return pc.binary_join(tokens, " ")
        return pa.array(map(self._decoder.decode, tokens.to_pylist()), pa.string())

    def _ids_of(self, segments: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct segments, encoding and caching any cache misses."""
        cache = self._cache if self._cache.nbytes <= CACHE_BYTES else self._cache[:0]
        cache_idx = (
            pc.index_in(segments, cache["stretch"]).fill_null(-1).to_numpy().copy()
        )
        misses = segments.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(cache) + np.arange(len(misses))
        chunks = (
            misses[i : i + ENCODE_CHUNK_SIZE]
            for i in range(0, len(misses), ENCODE_CHUNK_SIZE)
        )
        self._cache = pa.concat_batches([cache, *map(self._encode_stretches, chunks)])
        return self._cache["ids"].take(cache_idx)

    def _encode_stretches(self, segments: pa.Array) -> pa.RecordBatch:
        words, word_offsets, added_ids = [], [0], {}
        for segment in segments.to_numpy(zero_copy_only=False):
            for part in self._around_added.split(segment):
                if part in self._added:
                    added_ids[len(words)] = self._added[part]
                    words.append(" ")
                else:
                    words += self._words(part)
            word_offsets.append(len(words))
        tokens, word_idx = self.merges.encode(*self._letters(words, added_ids))
        ids = to_list_array(
            tokens.astype(np.int32), np.diff(word_idx.searchsorted(word_offsets))
        )
        return pa.record_batch({"stretch": segments, "ids": ids})

    def _words(self, text: str) -> list[str]:
        normalized = (
            text if self._normalizer is None else self._normalizer.normalize_str(text)
        )
        return [word for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized)]

    def _letters(self, words: list[str], added_ids: dict[int, int]) -> Words:
        """Convert words to character ids, dropping out-of-vocabulary characters.

        A word whose index is in ``added_ids`` is replaced by that added token's id.
        """
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        lengths = np.fromiter(map(len, words), int, len(words))
        char_ids = self._inner.take(code_points, mode="clip")
        last_idx = lengths.cumsum() - 1
        char_ids[last_idx] = self._final.take(code_points[last_idx], mode="clip")
        char_ids[last_idx[list(added_ids)]] = list(added_ids.values())
        return (
            char_ids[char_ids >= 0],
            np.arange(len(words)).repeat(lengths)[char_ids >= 0],
        )


def _build_char_id_lookup(vocab: dict[str, int], suffix: str) -> np.ndarray:
    """Build an array mapping each code point to the token id of that character plus ``suffix``.

    Unknown characters map to -1, and a trailing -1 catches clipped out-of-range lookups.
    """
    char_ids = {
        ord(token[0]): token_id
        for token, token_id in vocab.items()
        if token[1:] == suffix
    }
    lookup = np.full(max(char_ids) + 2, -1)
    lookup[list(char_ids)] = list(char_ids.values())
    return lookup


def read_codec(spark: SparkSession, path: object) -> Codec:
    """Load a tokenizer from any Spark-supported file system. Only the driver needs access."""
    return Codec(Location(spark, path).read_text())


def encode(docs: DataFrame, codec: Codec, decoded: bool = False) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each row. Null or empty text yields no ids.

    Special tokens are never inserted, but are recognised if they appear in the text. If ``decoded``
    is set, the output of :func:`decode` is added as a ``decoded`` column in the same pass.

    Long texts and words are not truncated. Duplicate rows and null ids are preserved, empty input
    gives empty output, and other columns are ignored regardless of their names.
    """

    def encode_batch(texts: pa.Array) -> dict:
        ids = codec.encode(texts)
        return {"token_ids": ids, "decoded": codec.decode(ids) if decoded else None}

    schema = (
        "token_ids array<int>, decoded string" if decoded else "token_ids array<int>"
    )
    return map_text_column(
        docs.select(corpus.doc_id(), corpus.text_or_empty()), encode_batch, schema
    )


def decode(encoded: DataFrame, codec: Codec) -> DataFrame:
    """Return ``doc_id`` and ``decoded`` text per row. Null ``token_ids`` give an empty string."""

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.select(["doc_id"]).append_column(
                "decoded", codec.decode(batch["ids"])
            )

    ids = coalesce(col("token_ids").cast("array<int>"), array()).alias("ids")
    return map_arrow_batches(
        encoded.select(corpus.doc_id(), ids),
        decode_batches,
        "doc_id long, decoded string",
    )
