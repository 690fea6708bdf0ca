"""Text tokenization with a per-worker cache, so each distinct word is tokenized only once."""

import itertools
import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wickline.llm.arrays import lengths_to_offsets
from wickline.llm.words import to_binary_array, flatten_to_bytes

_WORD_CACHE_SIZE = 1_000_000
_ENCODE_BATCH_SIZE = 256


class Encoder:
    """Produces the same ids as the tokenizer in a JSON definition, without special tokens.

    A plain byte-level tokenizer never merges across the start of a word, so texts are split there
    and words are looked up in a cache. Any other tokenizer receives whole texts.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._cuts_words = _is_plain_byte_level(json.loads(definition))
        self._tokenizer: Tokenizer | None = None
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        data, offsets = flatten_to_bytes(texts)
        is_boundary = (
            _find_word_boundaries(data, offsets)
            if self._cuts_words
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        # Frequent words tend to appear first, so keep the oldest entries when the cache is full.
        cache_size = _WORD_CACHE_SIZE if self._cuts_words else 0
        cached_words = self._words[:cache_size]
        cached_ids = self._ids[:cache_size]
        input_idx = pc.index_in(cached_words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[input_idx[input_idx >= 0]] = np.flatnonzero(input_idx >= 0)

        new_words = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(cached_words) + np.arange(len(new_words))
        self._ids = pa.concat_arrays([cached_ids, self._tokenize(new_words)])
        self._words = pa.concat_arrays([cached_words, new_words])
        return self._ids.take(cache_idx)

    def _tokenize(self, words: pa.Array) -> pa.ListArray:
        if self._tokenizer is None:
            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        ids, lengths = [], []
        for start in range(0, len(words), _ENCODE_BATCH_SIZE):
            batch = words[start : start + _ENCODE_BATCH_SIZE].to_pylist()
            texts = [word.decode(errors="replace") for word in batch]
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            batch_ids = [encoding.ids for encoding in encodings]
            ids.extend(itertools.chain.from_iterable(batch_ids))
            lengths.extend(map(len, batch_ids))
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.array(lengths, int)), np.array(ids, np.uint32)
        )


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and all(
            token["content"][0] in "<["
            and not (
                set(token["content"]) & set(" \n.,")
                or token["lstrip"]
                or token["rstrip"]
            )
            for token in definition.get("added_tokens", [])
        )
    )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of positions no token can cross: before a space or newline that precedes a
    letter, after that newline, and between an ASCII letter and a period or comma."""
    is_letter = (data | 32) - np.uint8(97) < 26
    # No whitespace character starts with one of these bytes.
    can_start_word = is_letter | (data - np.uint8(0xC3) < 0xE1 - 0xC3) | (data >= 0xE4)
    # Don't treat one text's trailing whitespace as preceding the next text's first letter.
    can_start_word[offsets[offsets < len(data)]] = False
    is_line_break = (data[:-1] == 10) & can_start_word[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = is_line_break | (data[:-1] == 32) & can_start_word[1:]
    is_boundary[1:-1] |= is_line_break | is_letter[:-1] & (
        (data[1:] == 46) | (data[1:] == 44)
    )
    return is_boundary
