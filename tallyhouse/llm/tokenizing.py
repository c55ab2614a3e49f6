"""Encode batches of text with the `tokenizers` library."""

import os
import re
import string
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyhouse.llm.batches import (
    END_OF_TEXT,
    to_binary_array,
    flatten_bytes,
    split_words,
)

# Each worker caches token IDs for the first pieces it sees (about 50 MB, no eviction).
_REMEMBERED_PIECES = 1_500_000
_MAX_CACHED_BYTES = 32
# Pieces never contain whitespace, so a space is a safe end-of-text sentinel.
_END_PIECE = " "
# Limited to these letters because some others decompose into a letter and a combining mark,
# and the mark then merges with any punctuation that follows.
_PLAIN_WORD_PATTERN = re.compile("^[A-Za-zÀ-ÖØ-öø-ÿА-я]+$")
_PLAIN_LETTERS = "".join(
    filter(_PLAIN_WORD_PATTERN.match, map(chr, range(ord("я") + 1)))
)
_PROBE_TEXT = " ".join(
    [
        "  It's 42 km,\tdon't\n\nSAY «no» .\x0b\x0c É ́x  of the of the\r\n",
        _PLAIN_LETTERS,
    ]
    + [f"Word{mark} été{mark}{mark}" for mark in string.punctuation]
)


class TextEncoder:
    """Encodes texts to token IDs without special tokens, appending `end_id` to each text.

    If the tokenizer ignores whitespace and case and splits words from trailing punctuation, those
    pieces encode the same in any context. Their IDs are then cached and only cache misses are
    tokenized, which is several times faster. Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, definition: str, end_id: int) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenize_word = self._tokenizer.model.tokenize
        self._type = (
            "H" if max(self._tokenizer.get_vocab_size() - 1, end_id) < 1 << 16 else "I"
        )
        self._end = array(self._type, [end_id]).tobytes()
        self._spellings = {
            ord(letter): self._spell(letter) for letter in _PLAIN_LETTERS
        }
        self._remembered = pa.record_batch({"piece": [_END_PIECE], "ids": [self._end]})
        probe = pa.array([_PROBE_TEXT])
        self.by_word = np.array_equal(self._by_words(probe)[0], self._whole(probe)[0])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the token count of each text."""
        data, offsets = self._by_words(texts) if self.by_word else self._whole(texts)
        ids = data.view(self._type)
        return ids, np.diff(offsets) // ids.itemsize

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return flatten_bytes(
            pa.array([self._ask(text) + self._end for text in texts.to_pylist()])
        )

    def _by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, text_offsets = split_words(texts)
        words = words.dictionary_encode()
        pieces = _split_trailing_punctuation(words.dictionary).dictionary_encode()
        data, piece_offsets = flatten_bytes(
            self._recall(pieces.dictionary).take(pieces.indices)
        )
        data, word_offsets = flatten_bytes(
            to_binary_array(data, piece_offsets[::2]).take(words.indices)
        )
        return data, word_offsets[text_offsets]

    def _recall(self, pieces: pa.Array) -> pa.Array:
        """Return packed token IDs for distinct `pieces`, tokenizing only cache misses."""
        cache = self._remembered
        matches = pc.index_in(cache["piece"], pieces)
        indices = np.full(len(pieces), -1)
        indices[matches.drop_null().to_numpy()] = np.flatnonzero(matches.is_valid())

        is_miss = indices < 0
        misses = pieces.filter(is_miss)
        ids = pa.array(
            list(map(self._ask_about_piece, misses.to_numpy(False))), pa.binary()
        )
        indices[is_miss] = len(cache) + np.arange(len(misses))
        if free_slots := _REMEMBERED_PIECES - len(cache):
            is_cacheable = pc.less_equal(pc.binary_length(misses), _MAX_CACHED_BYTES)
            new_entries = pa.record_batch({"piece": misses, "ids": ids}).filter(
                is_cacheable
            )
            self._remembered = pa.concat_batches([cache, new_entries[:free_slots]])
        return pa.concat_arrays([cache["ids"], ids]).take(indices)

    def _ask_about_piece(self, piece: str) -> bytes:
        if _PLAIN_WORD_PATTERN.match(piece):
            # Plain words need no splitting, so pass them directly to the tokenizer's model.
            normalized = piece if piece.isascii() else piece.translate(self._spellings)
            return array(
                self._type, [token.id for token in self._tokenize_word(normalized)]
            ).tobytes()
        return self._ask(piece)

    def _spell(self, letter: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to a letter."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is not None:
            letter = normalizer.normalize_str(letter)
        if pre_tokenizer is not None:
            letter = "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(letter))
        return letter

    def _ask(self, text: str) -> bytes:
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return array(self._type, encoding.ids).tobytes()


@lru_cache(maxsize=1)
def worker_encoder(definition: str, end_id: int) -> TextEncoder:
    """Return the encoder shared by all tasks in a Python worker.

    Tokenizer parallelism is disabled by default because each task has a single core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(definition, end_id)


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into two pieces: its ASCII-lowercased letters and its trailing punctuation.

    Words that do not match this pattern are left unchanged and followed by an empty piece.
    """
    stems = pc.ascii_rtrim(words, string.punctuation)
    is_plain = pc.match_substring_regex(stems, _PLAIN_WORD_PATTERN.pattern)
    fallback = pc.if_else(pc.equal(words, END_OF_TEXT), _END_PIECE, words)
    data, offsets = flatten_bytes(pc.if_else(is_plain, pc.ascii_lower(words), fallback))
    piece_offsets = np.repeat(offsets, 2)[1:]
    piece_offsets[1::2] = np.where(
        is_plain, offsets[:-1] + pc.binary_length(stems), offsets[1:]
    )
    return to_binary_array(data, piece_offsets).view(pa.string())
