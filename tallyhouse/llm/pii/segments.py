"""Tokenization, bounded-length candidate segments, and segment feature extraction."""

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    binary_array,
    combine,
    expand_groups,
    sizes_to_offsets,
    mix64,
)
from tallyhouse.llm.pii.patterns import LUHN_DOUBLED
from tallyhouse.llm.words import LETTERS_AND_DIGITS, concatenate_texts

MAX_TOKENS = 16
CONTEXT_TOKENS = 3

# Words that signal PII or are part of it, grouped by role.
CUE_WORDS = {
    "title": (
        "mr",
        "mrs",
        "ms",
        "dr",
        "prof",
        "herr",
        "frau",
        "monsieur",
        "madame",
        "señor",
        "señora",
    ),
    "naming": (
        "name",
        "named",
        "dear",
        "regards",
        "sincerely",
        "signed",
        "patient",
        "author",
    ),
    "secret": (
        "password",
        "passwd",
        "pwd",
        "passphrase",
        "token",
        "secret",
        "key",
        "apikey",
        "bearer",
    ),
    "birth": ("born", "birth", "birthday", "dob"),
    "street": ("street", "avenue", "ave", "road", "lane", "drive", "boulevard", "blvd"),
    "phone": ("phone", "tel", "telephone", "mobile", "fax", "call"),
    "identity": ("ssn", "passport"),
    "dot": ("dot",),
}
# Words that are informative next to a cue, but too common to be cues themselves.
LINK_WORDS = {"at": ("at",), "is": ("is", "was"), "on": ("on",)}
MONTHS = tuple(
    "january february march april may june july august september october november december".split()
)

# Word shapes for tokens that are not plain words. The first matching pattern takes precedence.
_SHAPE_PATTERNS = (
    "[0-9]",
    "[0-9]{2}",
    "[01][0-9]{2}|2[0-4][0-9]|25[0-5]",
    "[0-9]{3}",
    "(19|20)[0-9]{2}",
    "[0-9]{4}",
    "[0-9]{5}",
    "[0-9]{6,8}",
    "[0-9]{9}",
    "[0-9]{10,11}",
    "[0-9]+",
    "[A-Z]{2}[0-9]{2}",
    "[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}",
    "A[KS]IA[A-Z0-9]{16}",
    "[0-9a-fA-F]{2,4}",
    "[0-9a-fA-F]{12,}",
    ".{2,5}",
    ".{6,19}",
    ".+",
)
_SHAPE_PREFILTER = "[0-9]|^A[KS]IA[A-Z]{16}$"

# A token's class encodes its role and case if it is a plain word, otherwise its shape or punctuation character.
_WORD_ROLES = ((), *CUE_WORDS.values(), *LINK_WORDS.values(), MONTHS)
_NUM_CASES = 4
_PUNCTUATION = "\n" + string.punctuation
_FIRST_SHAPE_CLASS = _NUM_CASES * len(_WORD_ROLES)
_LINE_FEED_CLASS = _FIRST_SHAPE_CLASS + len(_SHAPE_PATTERNS)
_KNOWN_TOKEN_CLASSES = {
    word: _NUM_CASES * role for role, words in enumerate(_WORD_ROLES) for word in words
} | {char: _LINE_FEED_CLASS + i for i, char in enumerate(_PUNCTUATION)}
_BYTE_CLASSES = bytes(
    1 if LETTERS_AND_DIGITS[byte] else 2 if chr(byte) in _PUNCTUATION else 0
    for byte in range(256)
)

# Feature templates are ordered: two for inner tokens, then those for the segment start, segment end and whole span.
_FIRST_OPENING = 2
_FIRST_CLOSING = 6 + CONTEXT_TOKENS
_FIRST_WHOLE = 10 + CONTEXT_TOKENS
_TEMPLATES = 16 + CONTEXT_TOKENS
_SLOT_BITS = 13
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

NUM_FEATURES = _TEMPLATES << _SLOT_BITS
_FEATURE_HASHES = mix64(np.arange(NUM_FEATURES)).astype(np.int32)

# All possible feature indices for each whole-span template.
WHOLE_SPAN_FEATURES = np.arange(NUM_FEATURES).reshape(_TEMPLATES, -1)[_FIRST_WHOLE:]


def _classify_tokens(tokens: pa.Array) -> np.ndarray:
    known_indices = pc.index_in(
        pc.ascii_lower(tokens), pa.array(list(_KNOWN_TOKEN_CLASSES), tokens.type)
    ).fill_null(len(_KNOWN_TOKEN_CLASSES))
    classes = np.array([*_KNOWN_TOKEN_CLASSES.values(), 0])[known_indices.to_numpy()]
    for case_offset, has_case in ((1, pc.utf8_is_title), (2, pc.utf8_is_upper)):
        classes += case_offset * has_case(tokens).to_numpy(zero_copy_only=False)
    shape_candidates = pc.indices_nonzero(
        pc.match_substring_regex(tokens, _SHAPE_PREFILTER)
    ).to_numpy()
    tokens = tokens.take(shape_candidates)
    for i, pattern in reversed(list(enumerate(_SHAPE_PATTERNS))):
        has_shape = pc.match_substring_regex(tokens, f"^({pattern})$").to_numpy(
            zero_copy_only=False
        )
        classes[shape_candidates[has_shape]] = _FIRST_SHAPE_CLASS + i
    return classes


def _hash_feature(template: int, *values: np.ndarray) -> np.ndarray:
    """Hash a feature template's values into that template's slice of the model's weight table."""
    packed = values[0]
    for value in values[1:]:
        packed = packed * 1024 + value
    slots = packed.astype(np.uint64)
    slots *= _HASH_MULTIPLIER
    slots >>= np.uint64(64 - _SLOT_BITS)
    return slots.astype(np.int32) + (template << _SLOT_BITS)


def _hash_features(
    first_template: int, templates: list[tuple[np.ndarray, ...]]
) -> np.ndarray:
    return np.stack(
        [
            _hash_feature(template, *values)
            for template, values in enumerate(templates, first_template)
        ]
    )


@dataclass(frozen=True)
class Tokens:
    """Tokens as byte ranges in ``source``. Each is an alphanumeric run, a punctuation character or a line feed."""

    source: bytes
    source_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    kinds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Tokenize a batch of texts, appending a line feed to each."""
        source, source_offsets = concatenate_texts(texts)
        byte_classes = np.frombuffer(source.translate(_BYTE_CLASSES), np.uint8)
        is_boundary = np.append(
            (np.diff(byte_classes, prepend=np.uint8(0)) != 0) | (byte_classes == 2),
            True,
        )
        starts = np.flatnonzero(is_boundary[:-1] & (byte_classes > 0)).astype(np.int32)
        ends = np.flatnonzero(is_boundary[1:] & (byte_classes > 0)).astype(np.int32) + 1

        token_bytes = np.frombuffer(source, np.uint8)[byte_classes > 0]
        encoded = binary_array(
            token_bytes, sizes_to_offsets(ends - starts)
        ).dictionary_encode()
        kinds = _classify_tokens(encoded.dictionary.view(pa.large_string())).astype(
            np.int32
        )[encoded.indices.to_numpy()]
        return cls(source, source_offsets, starts, ends, kinds)

    def __len__(self) -> int:
        return len(self.kinds)

    @cached_property
    def _looks(self) -> np.ndarray:
        """Per-token codes that combine the token's class with whether it directly adjoins the previous token.

        Trailing line feeds pad both ends, because negative indices wrap around.
        """
        in_line = self.kinds != _LINE_FEED_CLASS
        adjoins_prev = np.append(
            False, (self.starts[1:] == self.ends[:-1]) & in_line[1:] & in_line[:-1]
        )
        return np.pad(
            2 * self.kinds + adjoins_prev,
            (0, CONTEXT_TOKENS),
            constant_values=2 * _LINE_FEED_CLASS,
        )

    @cached_property
    def _line_ends(self) -> np.ndarray:
        return np.flatnonzero(self.kinds == _LINE_FEED_CLASS)

    def candidates(
        self, positions: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end of every bounded segment within a line, or only those starting at ``positions``."""
        positions = np.arange(len(self)) if positions is None else positions
        rest_of_line = (
            self._line_ends[np.searchsorted(self._line_ends, positions)] - positions
        )
        indices, offsets = expand_groups(np.minimum(rest_of_line, MAX_TOKENS))
        return positions[indices], positions[indices] + offsets + 1

    @cached_property
    def inner_features(self) -> np.ndarray:
        """Two rows of features that a token adds to any segment it continues: its class unigram and bigram."""
        codes = self._looks[: len(self)]
        prev_codes = np.roll(self._looks, 1)[: len(self)]
        return _hash_features(0, [(codes,), (prev_codes // 2, codes)])

    @cached_property
    def _digits(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Digit counts before each token's start and end, and Luhn prefix sums for either parity of the last digit."""
        values = np.frombuffer(self.source, np.uint8) - np.uint8(ord("0"))
        digits = values[values < 10]
        is_odd = np.arange(len(digits)) % 2 == 1
        doubled = np.array(LUHN_DOUBLED, np.uint8)[digits]
        luhn_sums = [
            (sizes_to_offsets(np.where(is_odd == parity, digits, doubled)) % 10).astype(
                np.int8
            )
            for parity in (0, 1)
        ]
        digits_before = np.cumsum(np.append(False, values < 10), dtype=np.int32)
        return digits_before[self.starts], digits_before[self.ends], np.stack(luhn_sums)

    @cached_property
    def _outlines(self) -> np.ndarray:
        """Prefix sums of class bigram hashes. The difference of two entries fingerprints a segment's overall shape."""
        return np.cumsum(_FEATURE_HASHES[self.inner_features[1]], dtype=np.int32)

    def surroundings(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate positions by context window. Return one position per distinct context and the inverse indices."""
        context_hashes = combine(
            self._looks[positions + shift].astype(np.uint64)
            for shift in range(-CONTEXT_TOKENS, 3)
        )
        encoded = pa.array(context_hashes).dictionary_encode()
        representatives = np.empty(len(encoded.dictionary), np.int64)
        inverse = encoded.indices.to_numpy().astype(np.int64)
        representatives[inverse] = positions
        return representatives, inverse

    def opening_features(self, starts: np.ndarray) -> np.ndarray:
        """Return the feature rows that depend on a segment's start position."""
        first, *left_context = (
            self._looks[starts - distance] for distance in range(CONTEXT_TOKENS + 1)
        )
        bigrams = [
            (left_context[0], first),
            (left_context[1] // 2, left_context[0] // 2),
        ]
        return _hash_features(
            _FIRST_OPENING,
            [
                (0 * first,),
                (first,),
                *bigrams,
                *((codes // 2,) for codes in left_context),
            ],
        )

    def closing_features(self, ends: np.ndarray) -> np.ndarray:
        """Return the feature rows that depend on a segment's end position."""
        last_class = self.kinds[ends - 1]
        next_code = self._looks[ends]
        second_next_code = self._looks[ends + 1]
        return _hash_features(
            _FIRST_CLOSING,
            [
                (last_class,),
                (next_code,),
                (last_class, next_code),
                (next_code, second_next_code),
            ],
        )

    def segment_features(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the boundary, context and whole-span feature rows for each segment."""
        last_pos = ends - 1
        first_class = self.kinds[starts]
        last_class = self.kinds[last_pos]
        num_tokens = ends - starts
        digits_before, digits_through, luhn_sums = self._digits
        digit_start = digits_before[starts]
        digit_end = digits_through[last_pos]
        parity = (digit_end - 1) % 2
        num_digits = (digit_end - digit_start).clip(max=35)
        is_card_sized = (num_digits >= 12) & (num_digits <= 19)
        is_luhn_valid = (
            luhn_sums[parity, digit_end] - luhn_sums[parity, digit_start]
        ) % 10 == 0
        log_length = np.log2(self.ends[last_pos] - self.starts[starts]) * 3
        templates = [
            (num_tokens,),
            (num_digits,),
            (log_length.astype(np.int64),),
            (is_card_sized * (1 + is_luhn_valid),),
            (first_class, last_class),
            (first_class, self._outlines[last_pos] - self._outlines[starts]),
        ]
        span_features = _hash_features(_FIRST_WHOLE, templates)
        return np.concatenate(
            [self.opening_features(starts), self.closing_features(ends), span_features]
        )
