"""Token ids for many texts at once, from a tokenizer file of the `tokenizers` library."""

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shoptrail.llm.batches import to_binary_array, flatten_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")
# A worker forgets the words it has encoded once they and their ids take this much memory.
MAX_CACHE_BYTES = 48 << 20
WORDS_PER_CALL = 2048

_PUNCTUATION = ".,;:!?"
# The next-to-last byte in UTF-8 of every white space character beyond ASCII.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)
_ID_LIST_TYPE = pa.list_(pa.uint32())


class BatchEncoder:
    """Gives exactly the tokenizer's ids, without special tokens, truncation or padding.

    A plain byte-level BPE never merges a word with the white space or punctuation after it. Texts
    are therefore cut there, and each distinct word is encoded once. Other tokenizers get whole
    texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _preserves_word_boundaries(json.loads(definition))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the offsets of the texts in it."""
        data, text_offsets = flatten_bytes(texts)
        is_border = np.zeros(len(data) + 1, bool)
        is_border[text_offsets] = True
        if self._by_word:
            is_border[_find_whitespace_after_words(data)] = True
            is_border[_find_punctuation_after_letters(data)] = True
        borders = np.flatnonzero(is_border)

        words = to_binary_array(data, borders).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        offsets = ids.offsets.to_numpy()[np.searchsorted(borders, text_offsets)]
        return ids.values.to_numpy().astype(TOKEN_ID_DTYPE, copy=False), offsets.astype(
            np.int64
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > MAX_CACHE_BYTES:
            self._forget()
        places = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        new = words.filter(places < 0)
        places[places < 0] = len(self._words) + np.arange(len(new))

        learned = []
        for start in range(0, len(new), WORDS_PER_CALL):
            some = new.slice(start, WORDS_PER_CALL).to_numpy(zero_copy_only=False)
            encodings = self._tokenizer.encode_batch_fast(
                [word.decode(errors="replace") for word in some],
                add_special_tokens=False,
            )
            learned.append(
                pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)
            )
        self._words = pa.concat_arrays([self._words, new])
        self._ids = pa.concat_arrays([self._ids, *learned])
        return self._ids.take(places)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array([], _ID_LIST_TYPE)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> BatchEncoder:
    """The worker's encoder for the content of a tokenizer file, kept from task to task."""
    # A task has one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return BatchEncoder(definition)


def _preserves_word_boundaries(definition: dict) -> bool:
    def spans_a_border(token: dict) -> bool:
        inside = any(
            mark.isspace() or mark in _PUNCTUATION for mark in token["content"]
        )
        return inside or token["lstrip"] or token["rstrip"]

    splitter = definition.get("pre_tokenizer") or {}
    return (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
        and not definition.get("normalizer")
        and not definition["model"].get("dropout")
        and not any(map(spans_a_border, definition.get("added_tokens", ())))
    )


def _find_whitespace_after_words(data: np.ndarray) -> np.ndarray:
    """The places of spaces and line breaks that certainly follow something but white space."""
    blank = (data == ord(" ")) | (data == ord("\n"))
    places = np.flatnonzero(blank[1:] & (data[:-1] > ord(" "))) + 1
    doubtful = (data[places - 1] >= 0x80) & np.isin(
        data[places - 2], _UNICODE_SPACE_BYTES
    )
    return places[~doubtful]


def _find_punctuation_after_letters(data: np.ndarray) -> np.ndarray:
    places = np.flatnonzero(
        np.logical_or.reduce([data[1:] == ord(mark) for mark in _PUNCTUATION])
    )
    lowered = data[places] | 0x20
    return places[(lowered >= ord("a")) & (lowered <= ord("z"))] + 1
