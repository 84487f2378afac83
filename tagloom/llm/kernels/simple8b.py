"""Simple-8b encoding of token ids (Anh and Moffat, 2010) and the token file segment format.

Each 64-bit word stores a selector in its top four bits and as many equal-width ids as fit in the
remaining 60, starting from the lowest bits. One large id would lower the packing density of its
whole word, so ids of ``2**escape_bits - 1`` or more are packed as that marker and stored in full in
the escapes array. Words never span blocks of 1,024 ids, so decoding can start at any block.

Segment layout (little-endian, padded to a multiple of eight bytes):

    header          "S8B1", then as uint32: escape bits, bytes per escape, and the counts of
                    documents, leading documents without an id, blocks, words, escapes
    doc_ids         int64 per document
    doc_offsets     int64 per document, plus an end offset: index of its first id in the segment
    words           uint64 each
    block_words     uint32 per block, plus an end offset: index of its first word
    block_escapes   uint32 per block, plus an end offset: index of its first escape
    escapes         uint16 or uint32 each
"""

import struct
from typing import NamedTuple

import numpy as np

IDS_PER_BLOCK = 1024

# Ids per word and bits per id, indexed by selector. A bit width of 0 encodes a run of zeros.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)

_SELECTOR_SHIFT = np.uint64(60)
_OVERFLOW_BITS = 64
_MAGIC = b"S8B1"
_HEADER_FORMAT = "<4s7I"


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return, for each start position, the selector that packs the most values within its block."""
    widths = np.frexp(values)[1].astype(np.uint8)
    blocks = np.pad(
        widths, (0, -len(values) % IDS_PER_BLOCK), constant_values=_OVERFLOW_BITS
    )
    blocks = blocks.reshape(-1, IDS_PER_BLOCK)
    max_widths = np.pad(
        blocks, ((0, 0), (0, COUNTS[0])), constant_values=_OVERFLOW_BITS
    )
    selectors = np.full(blocks.shape, len(BITS) - 1, np.uint8)
    for selector in reversed(range(len(BITS) - 1)):
        n_extra = COUNTS[selector] - COUNTS[selector + 1]
        max_widths = np.maximum(max_widths[:, :-n_extra], max_widths[:, n_extra:])
        selectors -= max_widths[:, :IDS_PER_BLOCK] <= BITS[selector]
    return selectors.ravel()[: len(values)]


def _word_starts(selectors: np.ndarray) -> np.ndarray:
    """Find each word's start position under greedy packing, vectorized across blocks."""
    is_start = np.zeros(len(selectors), bool)
    positions = np.arange(0, len(selectors), IDS_PER_BLOCK)
    while len(positions):
        is_start[positions] = True
        positions = positions + COUNTS[selectors[positions]]
        positions = positions[
            (positions % IDS_PER_BLOCK > 0) & (positions < len(selectors))
        ]
    return np.flatnonzero(is_start)


def pack_words(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack values into words, returning the words and the index of each word's first value."""
    selectors = _densest_selectors(values)
    starts = _word_starts(selectors)
    word_selectors = selectors[starts]
    words = word_selectors.astype(np.uint64) << _SELECTOR_SHIFT
    for selector, bits in enumerate(BITS):
        word_indices = np.flatnonzero(word_selectors == selector)
        packed = words[word_indices]
        offsets = starts[word_indices]
        for slot in range(COUNTS[selector] if bits and len(word_indices) else 0):
            packed |= values[offsets + slot].astype(np.uint64) << np.uint64(slot * bits)
        words[word_indices] = packed
    return words, starts


def unpack_words(words: np.ndarray) -> np.ndarray:
    """Unpack words into values, vectorized across words with the same selector."""
    word_selectors = (words >> _SELECTOR_SHIFT).astype(np.uint8)
    counts = COUNTS[word_selectors]
    starts = np.cumsum(counts) - counts
    values = np.zeros(counts.sum(), "<u4")
    for selector, bits in enumerate(BITS):
        word_indices = np.flatnonzero(word_selectors == selector)
        packed = words[word_indices]
        offsets = starts[word_indices]
        for slot in range(COUNTS[selector] if bits and len(word_indices) else 0):
            values[offsets + slot] = (packed >> np.uint64(slot * bits)) & np.uint64(
                2**bits - 1
            )
    return values


class Segment(NamedTuple):
    """The encoded token ids of consecutive documents."""

    escape_bits: int
    n_without_id: int
    doc_ids: np.ndarray
    doc_offsets: np.ndarray
    words: np.ndarray
    block_words: np.ndarray
    block_escapes: np.ndarray
    escapes: np.ndarray

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the ids at positions ``[start, stop)``, decoding only the blocks needed."""
        start_block = start // IDS_PER_BLOCK
        stop_block = -(-stop // IDS_PER_BLOCK)
        ids = unpack_words(
            self.words[self.block_words[start_block] : self.block_words[stop_block]]
        )
        escapes = self.escapes[
            self.block_escapes[start_block] : self.block_escapes[stop_block]
        ]
        ids[ids == 2**self.escape_bits - 1] = escapes
        return ids[
            start - start_block * IDS_PER_BLOCK : stop - start_block * IDS_PER_BLOCK
        ]


def encode_segment(
    ids: np.ndarray,
    doc_offsets: np.ndarray,
    doc_ids: np.ndarray,
    n_without_id: int,
    escape_bits: int,
) -> bytes:
    """Serialize unsigned 32-bit token ids as a segment."""
    escape_marker = 2**escape_bits - 1
    escape_positions = np.flatnonzero(ids >= escape_marker)
    words, word_starts = pack_words(np.minimum(ids, escape_marker))
    block_offsets = np.append(np.arange(0, len(ids), IDS_PER_BLOCK), len(ids))
    escapes = ids[escape_positions].astype(
        "<u2" if ids.max(initial=0) < 2**16 else "<u4"
    )
    sizes = len(doc_ids), n_without_id, len(block_offsets) - 1, len(words), len(escapes)
    parts = [
        struct.pack(_HEADER_FORMAT, _MAGIC, escape_bits, escapes.itemsize, *sizes),
        doc_ids.astype("<i8"),
        doc_offsets.astype("<i8"),
        words.astype("<u8", copy=False),
        np.searchsorted(word_starts, block_offsets).astype("<u4"),
        np.searchsorted(escape_positions, block_offsets).astype("<u4"),
        escapes,
        bytes(-escapes.nbytes % 8),
    ]
    return b"".join(parts)


def parse_segment(data: bytes) -> Segment:
    """Parse the segment at the start of ``data`` into zero-copy array views."""
    magic, escape_bits, escape_bytes, *sizes = struct.unpack_from(_HEADER_FORMAT, data)
    if magic != _MAGIC:
        raise ValueError("not a segment of a token file")
    n_docs, n_without_id, n_blocks, n_words, n_escapes = sizes
    dtypes = "<i8", "<i8", "<u8", "<u4", "<u4", f"<u{escape_bytes}"
    lengths = n_docs, n_docs + 1, n_words, n_blocks + 1, n_blocks + 1, n_escapes
    arrays = []
    offset = struct.calcsize(_HEADER_FORMAT)
    for dtype, length in zip(dtypes, lengths):
        arrays.append(np.frombuffer(data, dtype, length, offset))
        offset += arrays[-1].nbytes
    return Segment(escape_bits, n_without_id, *arrays)
