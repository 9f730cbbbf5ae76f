"""Vectorized tokenization of text batches, without allocating a Python object per word."""

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.arrays import (
    binary_array,
    binary_buffers,
    expand_groups,
    sizes_to_offsets,
    mix64,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"

# An alphabet is a 256-entry lookup table marking which bytes are word characters. Non-ASCII bytes always are.
NOT_SPACE = bytes(chr(byte) not in WHITE_SPACE for byte in range(256))
LETTERS_AND_DIGITS = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

# Entry n is the bitmask that keeps the first n bytes (0 to 8) of a little-endian integer.
_PREFIX_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)

# Words up to this length are hashed in vectorized 8-byte steps; longer words are hashed individually.
_MAX_SHORT_WORD_BYTES = 32


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters (A-Z), leaving all other characters unchanged."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def concatenate_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the texts as one newline-terminated UTF-8 buffer, with their offsets. Nulls are treated as empty."""
    empty, line_feed = (pa.scalar(value, pa.large_binary()) for value in (b"", b"\n"))
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()).fill_null(empty), empty, line_feed
    )
    data, offsets = binary_buffers(terminated)
    return data.tobytes(), offsets


def to_code_point_offsets(source: bytes, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert byte offsets in UTF-8 text to code point offsets."""
    continuation_offsets = np.flatnonzero(np.frombuffer(source, np.uint8) >> 6 == 0b10)
    return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with words indexed consecutively across the batch.

    source, source_offsets: the buffer and offsets returned by :func:`concatenate_texts`
    source_starts: the byte offset of each word in ``source``
    spaced, spaced_offsets: a buffer of all words, each followed by one space, and their offsets in it
    offsets: the index of each text's first word, followed by the total word count
    """

    source: bytes
    source_offsets: np.ndarray
    source_starts: np.ndarray
    spaced: bytes
    spaced_offsets: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.source_starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return binary_array(self.spaced, self.spaced_offsets).dictionary_encode()

    @property
    def vocabulary(self) -> pa.LargeStringArray:
        """The distinct words, each with its trailing space."""
        return self._encoded.dictionary.view(pa.large_string())

    @property
    def codes(self) -> np.ndarray:
        """The vocabulary index of each word."""
        return self._encoded.indices.to_numpy()

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, deterministic across processes."""
        distinct_words = self._encoded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
        )

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return self.vocabulary_hashes()[self.codes]

    def windows(
        self, width: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every sliding window of ``width`` words within a text.

        With ``keep_short``, a non-empty text with fewer than ``width`` words yields one window.
        """
        text_indices, positions = expand_groups(
            np.maximum(self.counts - width + 1, (self.counts > 0) & keep_short)
        )
        return text_indices, self.offsets[text_indices] + positions

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the words of each non-empty span, joined by single spaces."""
        spaced = self.spaced
        byte_starts = self.spaced_offsets[starts]
        byte_ends = self.spaced_offsets[ends] - 1
        return [
            spaced[start:end]
            for start, end in zip(byte_starts.tolist(), byte_ends.tolist())
        ]


def _hash_spans(source: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    uint64_view = np.ndarray(len(source), "<u8", source + bytes(8), strides=1)
    hashes = mix64(np.arange(_MAX_SHORT_WORD_BYTES + 1)).take(sizes, mode="clip")
    pending = slice(None)
    for offset in range(0, _MAX_SHORT_WORD_BYTES, 8):
        chunk = uint64_view[starts[pending] + offset] & _PREFIX_MASKS.take(
            sizes[pending] - offset, mode="clip"
        )
        hashes[pending] = mix64(hashes[pending] ^ chunk)
        pending = np.flatnonzero(sizes > offset + 8)
    for index, start, size in zip(
        pending.tolist(), starts[pending].tolist(), sizes[pending].tolist()
    ):
        hashes[index] = xxh3_64_intdigest(source[start : start + size])
    return hashes


def hash_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every whitespace-delimited word, and each text's offset into the hash array.

    Much faster than :func:`split_words` when only hashes are needed. The two functions produce different hashes.
    """
    source, source_offsets = concatenate_texts(texts)
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(source.translate(NOT_SPACE), bool), prepend=False)
    )
    starts = boundaries[0::2].copy()
    hashes = _hash_spans(
        source.lower() if lower else source, starts, boundaries[1::2] - starts
    )
    return hashes, np.searchsorted(starts, source_offsets)


def split_words(
    texts: pa.Array, alphabet: bytes = NOT_SPACE, lower: bool = False
) -> Words:
    """Tokenize texts into maximal runs of ``alphabet`` bytes. ``lower`` only affects ASCII letters."""
    source, source_offsets = concatenate_texts(texts)
    in_word = np.frombuffer(source.translate(alphabet), bool).copy()
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2]

    in_word[ends] = True
    spaced = np.frombuffer(source.lower() if lower else source, np.uint8)[in_word]
    spaced_offsets = sizes_to_offsets(ends - starts + 1)
    spaced[spaced_offsets[1:] - 1] = ord(" ")
    offsets = np.searchsorted(starts, source_offsets)
    return Words(
        source, source_offsets, starts, spaced.tobytes(), spaced_offsets, offsets
    )
