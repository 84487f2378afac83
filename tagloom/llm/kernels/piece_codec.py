"""Encode and decode batches of texts with the vocabulary of a SentencePiece BPE model."""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tagloom.llm.kernels.arrays import (
    list_parts,
    build_list_array,
    lengths_to_offsets,
    string_parts,
    build_string_array,
)
from tagloom.llm.kernels.backtracking import BacktrackingEncoder
from tagloom.llm.kernels.words import WordCache, split_at

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_ESCAPED_BYTE = re.compile(r"[\udc80-\udcff]")


@dataclass(frozen=True)
class Vocabulary:
    """A model's normal pieces (space marks replaced by spaces) and its byte and unknown ids."""

    size: int
    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: tuple[int, ...]
    unknown_id: int
    unknown_text: str
    adds_space: bool


def _build_boundary_table(pieces: Iterable[str]) -> np.ndarray:
    """Flag byte pairs that are safe to split: on a character boundary and not in any piece."""
    is_boundary = np.ones((256, 256), bool)
    is_boundary[:, 0x80:0xC0] = False
    for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
        is_boundary[pair] = False
    return is_boundary


class PieceCodec:
    """Converts between texts and token ids, with byte fallback for out-of-vocabulary characters.

    Texts are split at boundaries no BPE merge can cross, and each distinct part is encoded once.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._encoder = BacktrackingEncoder(vocabulary.scores)
        self._ids = [vocabulary.ids[piece] for piece in self._encoder.pieces]
        self._alphabet = frozenset(piece for piece in vocabulary.ids if len(piece) == 1)
        self._is_border = _build_boundary_table(vocabulary.ids)
        self._memo = WordCache(pa.list_(pa.int32()))
        id_to_bytes = {
            token_id: piece.encode() for piece, token_id in vocabulary.ids.items()
        }
        all_ids = range(vocabulary.size)
        self._opens_word = np.array(
            [id_to_bytes.get(i, b"").startswith(b" ") for i in all_ids]
        )
        id_to_bytes |= {
            token_id: bytes([byte]) for byte, token_id in enumerate(vocabulary.byte_ids)
        }
        id_to_bytes[vocabulary.unknown_id] = vocabulary.unknown_text.encode()
        self._surfaces = pa.array([id_to_bytes.get(i, b"") for i in all_ids])
        self._is_control = pc.binary_length(self._surfaces).to_numpy() == 0

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        texts = pc.replace_substring(texts.cast(pa.string()), SPACE_MARK, " ")
        if self._vocabulary.adds_space:
            prefixed = pc.binary_join_element_wise(" ", texts, "")
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        data, offsets = string_parts(texts)
        split_mask = np.zeros(len(data), bool)
        split_mask[1:] = self._is_border[data[:-1], data[1:]]
        words, word_offsets = split_at(data, offsets, split_mask)
        ids, id_offsets = list_parts(self._memo.apply(self._encode_each, words))
        return build_list_array(ids, id_offsets[word_offsets])

    def _encode_each(self, words: pa.Array) -> pa.ListArray:
        piece_indices, lengths = [], []
        for word in words.to_numpy(zero_copy_only=False):
            in_alphabet = self._alphabet.issuperset(word)
            word_pieces = (
                self._encoder.split(word)
                if in_alphabet
                else self._split_with_bytes(word)
            )
            piece_indices += word_pieces
            lengths.append(len(word_pieces))
        ids = np.array([*self._ids, *self._vocabulary.byte_ids], np.int32)
        return build_list_array(ids[piece_indices], lengths_to_offsets(lengths))

    def _split_with_bytes(self, word: str) -> list[int]:
        """Apply the encoder's ``split`` with byte fallback. Bytes are indexed after its pieces."""
        piece_indices = []
        for in_alphabet, characters in groupby(word, self._alphabet.__contains__):
            run = "".join(characters)
            byte_indices = (len(self._ids) + byte for byte in run.encode())
            piece_indices += self._encoder.split(run) if in_alphabet else byte_indices
        return piece_indices

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text, or to null if any id is null or out of range."""
        ids, offsets = list_parts(id_lists)
        ids = ids.fill_null(-1).to_numpy()
        is_invalid = (ids < 0) | (ids >= self._vocabulary.size)
        ids = np.where(is_invalid, self._vocabulary.unknown_id, ids)
        invalid_rows = _find_marked_rows(is_invalid, offsets)
        control_rows = _find_marked_rows(self._is_control[ids], offsets)
        data, byte_offsets = string_parts(self._surfaces.take(ids))
        byte_strings = build_string_array(
            data, byte_offsets[offsets], pa.binary()
        ).to_pylist()
        texts = []
        for row, row_bytes in enumerate(byte_strings):
            token_ids = ids[offsets[row] : offsets[row + 1]]
            runs = [row_bytes]
            if row in control_rows:
                runs = self._between_controls(token_ids)
                token_ids = token_ids[~self._is_control[token_ids]]
            text = "".join(map(_decode_utf8_lossy, runs))
            has_prefix_space = (
                self._vocabulary.adds_space and self._opens_word[token_ids[:1]].any()
            )
            texts.append(
                None if row in invalid_rows else text[1:] if has_prefix_space else text
            )
        return pa.array(texts, pa.string())

    def _between_controls(self, ids: np.ndarray) -> Sequence[bytes]:
        runs = np.split(ids, np.flatnonzero(self._is_control[ids]))
        return [b"".join(self._surfaces.take(run).to_pylist()) for run in runs]


def _find_marked_rows(mask: np.ndarray, offsets: np.ndarray) -> set[int]:
    return set((np.searchsorted(offsets, np.flatnonzero(mask), "right") - 1).tolist())


def _decode_utf8_lossy(data: bytes) -> str:
    """Decode UTF-8, emitting one replacement character per invalid byte."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub(
            "\N{REPLACEMENT CHARACTER}", data.decode(errors="surrogateescape")
        )
