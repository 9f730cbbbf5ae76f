"""Word-level token caching for tokenizers that never merge across word boundaries."""

import os
import string
from collections.abc import Callable
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from tallyhouse.llm.arrays import binary_buffers, sizes_to_offsets
from tallyhouse.llm.storage import open_file

TOKEN_DTYPE = np.dtype("<u4")
TOKEN_ID_LIST_TYPE = pa.large_list(pa.uint32())
CACHE_BYTES = 48 * 2**20

# Each chunk scans the whole cache once, so use larger chunks than the default to amortize the cost.
CHUNK_BYTES = 2**21

IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
IS_CLOSING_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))

# Byte-level vocabularies map printable bytes to their Latin-1 characters, and the rest to code points from U+0100 up.
_IS_PRINTABLE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
)
BYTE_TO_UNICODE = np.where(
    _IS_PRINTABLE, np.arange(256), 0xFF + np.cumsum(~_IS_PRINTABLE)
).astype("<u2")

_WORDS_PER_CALL = 200


def load_tokenizer(location: str) -> Tokenizer:
    """Load a ``tokenizers`` file without truncation or padding. Parallelism defaults to off, as a task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    with open_file(location) as file:
        tokenizer = Tokenizer.from_buffer(file.read())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_each(tokenizer: Tokenizer, texts: pa.Array) -> pa.LargeListArray:
    """Return the token IDs of each text, without adding special tokens."""
    batches = map(
        list, batched(texts.cast(pa.large_string()).to_pylist(), _WORDS_PER_CALL)
    )
    encodings = (
        enc
        for batch in batches
        for enc in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
    )
    return pa.array([encoding.ids for encoding in encodings], TOKEN_ID_LIST_TYPE)


class WordEncoder:
    """Byte-level tokenizer wrapper that passes plain words directly to the model, which is three times as fast.

    ``plain_pattern`` is a regex for words that the tokenizer neither normalizes nor splits before merging bytes.
    """

    def __init__(self, tokenizer: Tokenizer, plain_pattern: str):
        self._tokenizer = tokenizer
        self._plain = f"^(?:{plain_pattern})$"
        self._model = Tokenizer(tokenizer.model)
        self._model.pre_tokenizer = WhitespaceSplit()
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        self._sizes = np.array(
            [
                len(token.removesuffix(tokenizer.model.end_of_word_suffix or ""))
                for token in tokens
            ]
        )

    def _merge(self, words: pa.LargeBinaryArray) -> pa.LargeListArray:
        data, offsets = binary_buffers(words)
        joined_text = (
            np.insert(BYTE_TO_UNICODE[data], offsets[1:], ord(" "))
            .tobytes()
            .decode("utf-16-le")
        )
        batch_starts = (offsets + np.arange(len(offsets)))[::_WORDS_PER_CALL].tolist()
        texts = pa.array(
            [
                joined_text[start:end]
                for start, end in zip(batch_starts, [*batch_starts[1:], None])
            ]
        )
        ids = encode_each(self._model, texts).flatten().to_numpy()
        return pa.LargeListArray.from_arrays(
            np.searchsorted(sizes_to_offsets(self._sizes[ids]), offsets), ids
        )

    def encode(self, words: pa.LargeBinaryArray) -> pa.LargeListArray:
        """Return the token IDs of each UTF-8 encoded word."""
        is_plain = pc.match_substring_regex(
            words.view(pa.large_string()), self._plain
        ).to_numpy(zero_copy_only=False)
        parts = self._merge(words.filter(is_plain)), encode_each(
            self._tokenizer, words.filter(~is_plain)
        )
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays(parts).take(indices)


class WordCache:
    """Least-frequently-used (LFU) cache of token IDs per word, limited to about ``max_bytes`` of memory.

    When full, it evicts the least used half and halves the remaining counts so that stale words age out.
    """

    def __init__(
        self,
        encode: Callable[[pa.LargeBinaryArray], pa.LargeListArray],
        max_bytes: int = CACHE_BYTES,
    ):
        self._encode, self._max_bytes = encode, max_bytes
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], TOKEN_ID_LIST_TYPE)
        self._uses = np.empty(0)

    def encode(self, words: pa.LargeBinaryArray) -> pa.LargeListArray:
        """Return the token IDs of each UTF-8 encoded word, tokenizing only the cache misses."""
        dict_array = words.dictionary_encode()
        dict_indices = (
            pc.index_in(self._words, dict_array.dictionary).fill_null(-1).to_numpy()
        )
        slots = np.full(len(dict_array.dictionary), -1)
        slots[dict_indices[dict_indices >= 0]] = np.flatnonzero(dict_indices >= 0)

        misses = dict_array.dictionary.filter(slots < 0)
        slots[slots < 0] = len(self._words) + np.arange(len(misses))
        self._ids = pa.concat_arrays([self._ids, self._encode(misses)])
        self._words, slots = (
            pa.concat_arrays([self._words, misses]),
            slots[dict_array.indices.to_numpy()],
        )
        self._uses = np.append(self._uses, np.zeros(len(misses))) + np.bincount(
            slots, minlength=len(self._words)
        )

        token_ids = self._ids.take(slots)
        while (
            len(self._words) and self._words.nbytes + self._ids.nbytes > self._max_bytes
        ):
            most_used = np.sort(
                np.argsort(-self._uses, kind="stable")[: len(self._words) // 2]
            )
            self._words, self._ids, self._uses = (
                self._words.take(most_used),
                self._ids.take(most_used),
                self._uses[most_used] / 2,
            )
        return token_ids
