"""Split batches of texts into words, hash them, and cache per-word results."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tagloom.llm.kernels.arrays import list_parts, string_parts, build_string_array

SPACE = ord(" ")
MAX_CACHE_BYTES = 2**25

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


def split_at(
    data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split before each byte flagged in ``split_mask``, returning parts and per-text offsets."""
    split_mask[offsets[offsets < len(data)]] = True
    starts = np.flatnonzero(split_mask)
    parts = build_string_array(data, np.append(starts, len(data)), pa.string())
    return parts, np.searchsorted(starts, offsets)


def split_at_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace, returning the non-empty words and per-text offsets."""
    words, offsets = list_parts(pc.ascii_split_whitespace(texts))
    data, byte_offsets = string_parts(words)
    non_empty = np.flatnonzero(np.diff(byte_offsets))
    words = build_string_array(
        data, np.append(byte_offsets[non_empty], len(data)), pa.string()
    )
    return words, np.searchsorted(non_empty, offsets)


def blank_ascii_except(texts: pa.Array, allowed_chars: str) -> pa.Array:
    """Lowercase A-Z, then replace ASCII characters not in ``allowed_chars`` with spaces."""
    lowered = bytes(range(256)).lower()
    table = bytes(
        byte if byte > 127 or chr(byte) in allowed_chars else SPACE for byte in lowered
    )
    data, offsets = string_parts(texts)
    normalized = np.frombuffer(data.tobytes().translate(table), np.uint8)
    return build_string_array(normalized, offsets, pa.string())


def hash_vocabulary(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of the distinct words and each input word's index into them."""
    encoded = words.cast(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return hashes, encoded.indices.to_numpy()


def combine_hashes(hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Extend each sequence hash with the hash of its next element."""
    mixed = hashes * np.uint64(_GOLDEN) + next_hashes
    for shift, multiplier in ((30, _MIX_1), (27, _MIX_2)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def ngram_hashes(word_hashes: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram ending at each word, truncated at the start of its text."""
    hashes = word_hashes
    text_starts = offsets[offsets < len(word_hashes)]
    for _ in range(n - 1):
        prefix_hashes = np.roll(hashes, 1)
        prefix_hashes[text_starts] = 0
        hashes = combine_hashes(prefix_hashes, word_hashes)
    return hashes


class WordCache:
    """A memory-bounded cache for the results of an expensive per-word function.

    When full, it evicts the newest half of its entries, because frequent words tend to appear early.
    """

    def __init__(self, kind: pa.DataType, max_bytes: int = MAX_CACHE_BYTES) -> None:
        self._words = pa.array([], pa.string())
        self._results = pa.array([], kind)
        self._max_bytes = max_bytes

    def apply(
        self, compute: Callable[[pa.Array], pa.Array], words: pa.Array
    ) -> pa.Array:
        """Return one result per word, calling ``compute`` only on distinct uncached words."""
        encoded = words.dictionary_encode()
        matches = pc.index_in(self._words, value_set=encoded.dictionary)
        slots = np.full(len(encoded.dictionary), -1)
        slots[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(slots < 0)
        if len(cache_misses):
            slots[cache_misses] = len(self._words) + np.arange(len(cache_misses))
            new_words = encoded.dictionary.take(cache_misses)
            self._results = pa.concat_arrays([self._results, compute(new_words)])
            self._words = pa.concat_arrays([self._words, new_words])
        results = self._results.take(slots).take(encoded.indices)
        while (
            len(self._words)
            and self._words.nbytes + self._results.nbytes > self._max_bytes
        ):
            half = len(self._words) // 2
            self._words, self._results = self._words[:half], self._results[:half]
        return results
