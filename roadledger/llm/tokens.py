"""Tokenize texts inside Spark tasks with the ``tokenizers`` library.

Most words in a corpus repeat. If a tokenizer is known never to merge across words, texts are split into words
and only uncached words are tokenized. This produces the same ids as encoding whole texts, at a fraction of the cost.
"""

from __future__ import annotations

import json
import os
import re
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from roadledger.llm.batches import (
    binaries,
    sizes_to_offsets,
    flatten_bytes,
    to_list_array,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# A worker clears its word cache when it exceeds this size, then re-encodes words on demand.
_CACHE_MAX_BYTES = 32 << 20
_WORDS_PER_CALL = 256


def default_tokenizer_path() -> str:
    """Return the path of the default byte-level tokenizer in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


class SharedTokenizer:
    """A tokenizer file, read once and broadcast to the executors. Its size depends on the vocabulary size."""

    def __init__(self, spark: SparkSession, path: str, end_id: int) -> None:
        if not 0 <= end_id < 1 << 32:
            raise ValueError("end_id must be an unsigned 32-bit number")
        definition = Path(path).read_text(encoding="utf-8")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        self.end_id = end_id
        self.narrowest_dtype = "<u2" if max_id < 1 << 16 else "<u4"
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the token count per text."""
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(worker_state["definition"])
        ids, counts = worker_state["encoder"].encode(texts.fill_null(""))
        return np.insert(ids, np.cumsum(counts), self.end_id), counts + 1


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding."""

    def __init__(
        self, definition: str, remembered_bytes: int = _CACHE_MAX_BYTES
    ) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _never_merges_words(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        # Byte-level tokens use one character per byte, so string length equals byte length.
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)
        self._remembered_bytes = remembered_bytes
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text. Texts must be non-null."""
        if not self._by_word:
            encoded = [
                self._tokenizer.encode(text.as_py(), add_special_tokens=False).ids
                for text in texts
            ]
            return np.fromiter(chain.from_iterable(encoded), np.uint32), np.fromiter(
                map(len, encoded), np.int64
            )
        content, text_bounds = flatten_bytes(texts)
        word_bounds = _word_bounds(content, text_bounds)
        words = binaries(content, word_bounds).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        token_offsets = ids.offsets.to_numpy()[
            np.searchsorted(word_bounds, text_bounds)
        ]
        return ids.flatten().to_numpy(), np.diff(token_offsets).astype(np.int64)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > self._remembered_bytes:
            self._forget()
        # Look up the cached words in the input, which is smaller and therefore cheaper to index.
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        if len(new_words := distinct_words.filter(cache_indices < 0)):
            cache_indices[cache_indices < 0] = len(self._words) + np.arange(
                len(new_words)
            )
            self._ids = pa.concat_arrays([self._ids, self._tokenize(new_words)])
            self._words = pa.concat_arrays([self._words, new_words])
        return self._ids.take(cache_indices)

    def _tokenize(self, words: pa.Array) -> pa.Array:
        strings = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        encode = partial(
            self._tokenizer.encode_batch_fast,
            is_pretokenized=True,
            add_special_tokens=False,
        )
        encoded = (
            encode([strings[i : i + _WORDS_PER_CALL]])[0].ids
            for i in range(0, len(strings), _WORDS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        return to_list_array(
            ids,
            np.diff(
                np.searchsorted(
                    sizes_to_offsets(self._token_bytes[ids]), flatten_bytes(words)[1]
                )
            ),
        )


def _never_merges_words(definition: dict) -> bool:
    """Check for plain byte-level BPE with the default split pattern, for which ``_word_bounds`` is safe."""
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not definition.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and all(
            re.fullmatch(r"<\|[a-z_]+\|>", added_token["content"])
            and not (added_token["lstrip"] or added_token["rstrip"])
            for added_token in definition.get("added_tokens", ())
        )
    )


def _word_bounds(content: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return the byte offsets where the pre-tokenizer pattern is guaranteed to split.

    It splits after an ASCII letter followed by a space, comma or period, and before a space followed by such a letter.
    """
    is_letter = (content | 0x20) - ord("a") < 26
    is_space = content == ord(" ")
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = (
        is_letter[:-1] & (is_space | (content == ord(",")) | (content == ord(".")))[1:]
    )
    is_boundary[:-2] |= is_space[:-1] & is_letter[1:]
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)
