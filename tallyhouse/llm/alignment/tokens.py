"""Encode text with a pair of tokenizers and map token ids back to bytes."""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.errors import SetupError
from tallyhouse.llm.arrays import binary_array, binary_buffers, sizes_to_offsets
from tallyhouse.llm.storage import open_file
from tallyhouse.llm.token_cache import (
    BYTE_TO_UNICODE,
    TOKEN_ID_LIST_TYPE,
    IS_CLOSING_PUNCTUATION,
    IS_LETTER,
    WordCache,
    WordEncoder,
    encode_each,
    load_tokenizer,
)

_TO_LATIN_1 = {
    code_point: byte for byte, code_point in enumerate(BYTE_TO_UNICODE.tolist())
}
_SENTENCEPIECE_SPACE = "▁"
_PLAIN_WORD = " ?[A-Za-zÀ-ÖØ-öø-ÿ]+"

# Serialized protobuf for normalizer_spec.add_dummy_prefix = false. Appending it to a model overrides that setting.
# This module adds the leading space instead, so it appears once per text rather than before every word.
_NO_LEADING_SPACE = b"\x1a\x02\x18\x00"

# UTF-8 lead bytes of all whitespace characters and of the SentencePiece whitespace marker.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


@dataclass(frozen=True)
class TokenizerPair:
    """Paths to two tokenizer files, which must be readable from every executor.

    path_a: a byte-level BPE tokenizer from the ``tokenizers`` library, which receives the text with a leading space
    path_b: a SentencePiece model, which adds its own leading space
    by_word: encode each distinct word only once, which is much faster. Gives the same ids provided that neither
        tokenizer looks across word boundaries or newlines, and that A encodes each run of letters independently.
    """

    path_a: str
    path_b: str
    by_word: bool = False


@dataclass(frozen=True)
class Tokens:
    """The concatenated token ``ids`` of a batch of texts, with each text's offset and each token's size in bytes."""

    ids: np.ndarray
    offsets: np.ndarray
    sizes: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


class Vocabulary:
    """Maps token ids to their bytes and ``sizes``. Ids are serialized little-endian, in the smallest type that fits."""

    def __init__(self, entries: list[bytes]):
        self._entries = pa.array(entries, pa.large_binary())
        self.sizes = pc.binary_length(self._entries).to_numpy().astype(np.int32)
        self._id_type = np.min_scalar_type(len(entries)).newbyteorder("<")

    def __len__(self) -> int:
        return len(self._entries)

    def spell(self, ids: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
        """Decode each text's token ids to their concatenated bytes."""
        data, byte_offsets = binary_buffers(self._entries.take(ids))
        return binary_array(data, byte_offsets[offsets])

    def pack(self, ids: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
        """Serialize each text's token ids to binary."""
        return binary_array(ids.astype(self._id_type), offsets * self._id_type.itemsize)

    def unpack(self, packed_ids: pa.Array) -> Tokens:
        """Deserialize the packed token ids of a batch of texts."""
        data, offsets = binary_buffers(packed_ids.cast(pa.large_binary()))
        ids = data.view(self._id_type)
        return Tokens(ids, offsets // self._id_type.itemsize, self.sizes[ids])


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split texts into words.

    Splits occur at the start of each text, before a space or newline that follows a character known not to be
    whitespace, between a letter and trailing punctuation, and between such a newline and a following letter.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    padded = np.append(data, np.uint8(0))
    space_offsets = np.flatnonzero((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) + 1
    prev_offsets = space_offsets - 1
    punct_offsets = prev_offsets[IS_CLOSING_PUNCTUATION[data[prev_offsets]]]
    # In UTF-8, the characters from À to ÿ have the lead byte C3. All but × and ÷ are letters.
    is_accented = (data[punct_offsets - 2] == 0xC3) & (
        data[punct_offsets - 1] & 0x1F != 0x17
    )
    is_boundary[punct_offsets[IS_LETTER[data[punct_offsets - 1]] | is_accented]] = True
    for _ in range(3):
        prev_offsets -= data[prev_offsets] >> 6 == 0b10
    space_offsets = space_offsets[~_MAY_START_SPACE[data[prev_offsets]]]
    line_starts = space_offsets[data[space_offsets] == ord("\n")] + 1
    is_boundary[space_offsets] = is_boundary[text_offsets] = is_boundary[
        line_starts[IS_LETTER[padded[line_starts]]]
    ] = True
    return np.flatnonzero(is_boundary)


class PairEncoder:
    """Per-worker encoder for both tokenizers, exposing their vocabularies as ``a`` and ``b``."""

    def __init__(self, pair: TokenizerPair):
        self._by_word = pair.by_word
        self._byte_level = load_tokenizer(pair.path_a)
        pre_tokenizer = self._byte_level.pre_tokenizer
        if (
            self._byte_level.normalizer
            or not isinstance(pre_tokenizer, ByteLevel)
            or pre_tokenizer.add_prefix_space
        ):
            raise SetupError(
                f"{pair.path_a} is no byte-level tokenizer that takes a text as it is"
            )
        self._byte_level.encode_special_tokens = True
        with open_file(pair.path_b) as file:
            self._pieces = SentencePieceProcessor(
                model_proto=file.read() + _NO_LEADING_SPACE
            )
        tokens = map(
            self._byte_level.id_to_token, range(self._byte_level.get_vocab_size())
        )
        self.a = Vocabulary(
            [
                token.translate(_TO_LATIN_1).encode("latin-1", "replace")
                for token in tokens
            ]
        )
        self.b = Vocabulary(
            list(map(self._piece_bytes, range(self._pieces.get_piece_size())))
        )
        self._words, self._cache = WordEncoder(
            self._byte_level, _PLAIN_WORD
        ), WordCache(self._encode_both)

    def _piece_bytes(self, piece_id: int) -> bytes:
        piece = self._pieces.id_to_piece(piece_id)
        if self._pieces.is_byte(piece_id):
            return bytes.fromhex(piece[3:5])
        return piece.replace(_SENTENCEPIECE_SPACE, " ").encode()

    def _encode_both(self, texts: pa.LargeBinaryArray) -> pa.LargeListArray:
        """Return each text's A ids followed by its B ids, with the B ids offset by the size of vocabulary A."""
        ids_a = (
            self._words.encode(texts)
            if self._by_word
            else encode_each(self._byte_level, texts)
        )
        ids_b = pa.array(
            self._pieces.encode(
                texts.view(pa.large_string()).to_pylist(), num_threads=1
            ),
            TOKEN_ID_LIST_TYPE,
        )
        offsets_a = ids_a.offsets.to_numpy()
        offsets_b = ids_b.offsets.to_numpy()
        insert_positions = np.repeat(offsets_a[1:], np.diff(offsets_b))
        combined_ids = np.insert(
            ids_a.values.to_numpy(),
            insert_positions,
            ids_b.values.to_numpy() + len(self.a),
        )
        return pa.LargeListArray.from_arrays(offsets_a + offsets_b, combined_ids)

    def encode(self, texts: pa.Array) -> list[pa.LargeBinaryArray]:
        """Return each text's packed A and B ids. Both are empty if the text is null, empty, or fails either round trip."""
        empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
        prefixed_texts = pc.binary_join_element_wise(
            space, texts.cast(pa.large_binary()).fill_null(empty), empty
        )
        data, text_offsets = binary_buffers(prefixed_texts)
        split_offsets = (
            _find_word_boundaries(data, text_offsets) if self._by_word else text_offsets
        )
        combined_ids = self._cache.encode(binary_array(data, split_offsets))

        ids, bounds = (
            combined_ids.values.to_numpy(),
            combined_ids.offsets.to_numpy()[
                np.searchsorted(split_offsets, text_offsets)
            ],
        )
        is_a = ids < len(self.a)
        bounds_a = sizes_to_offsets(is_a)[bounds]
        encodings = (self.a, ids[is_a], bounds_a), (
            self.b,
            ids[~is_a] - len(self.a),
            bounds - bounds_a,
        )
        is_valid = np.diff(text_offsets) > 1
        for vocabulary, ids, bounds in encodings:
            is_valid &= pc.equal(
                vocabulary.spell(ids, bounds), prefixed_texts
            ).to_numpy(zero_copy_only=False)
        return [
            vocabulary.pack(
                ids[np.repeat(is_valid, np.diff(bounds))],
                sizes_to_offsets(np.diff(bounds) * is_valid),
            )
            for vocabulary, ids, bounds in encodings
        ]


@lru_cache(maxsize=1)
def encoder_of(pair: TokenizerPair) -> PairEncoder:
    """Return the cached encoder shared by all tasks on a worker."""
    return PairEncoder(pair)
