"""Exact left-to-right byte-pair encoding (BPE) using longest matches and backtracking.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is the BPE
encoding of that pair's text. This also holds for tied scores, since BPE then merges the leftmost
pair in both the full text and the substring. The encoder therefore tries the longest piece at each
position, then shorter ones, and backtracks when none is compatible with the previous piece. A
position that fails once can never be a token boundary and is marked in a bitfield, which keeps the
running time linear.
"""

import math
from collections.abc import Mapping
from itertools import pairwise

from ahocorasick import Automaton

MAX_CACHED_PAIRS = 2**19


def merge(text: str, scores: Mapping[str, float]) -> list[str]:
    """Apply BPE merges to ``text``, highest score first, breaking ties by leftmost position."""
    parts = list(text)
    pair_scores = [
        scores.get(left + right, -math.inf) for left, right in pairwise(parts)
    ]
    while pair_scores and (best_score := max(pair_scores)) > -math.inf:
        idx = pair_scores.index(best_score)
        parts[idx] += parts.pop(idx + 1)
        del pair_scores[idx]
        if idx:
            pair_scores[idx - 1] = scores.get(parts[idx - 1] + parts[idx], -math.inf)
        if idx < len(pair_scores):
            pair_scores[idx] = scores.get(parts[idx] + parts[idx + 1], -math.inf)
    return parts


def _longest_prefix(piece: str, piece_to_id: Mapping[str, int]) -> int:
    prefixes = (piece[:length] for length in range(len(piece) - 1, 0, -1))
    return next(
        (piece_to_id[prefix] for prefix in prefixes if prefix in piece_to_id), -1
    )


class BacktrackingEncoder:
    """BPE encoder equivalent to ``merge``. Every character of a piece must itself be a piece."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        self._scores = dict(scores)
        self.pieces = [piece for piece in scores if merge(piece, scores) == [piece]]
        self._lengths = [len(piece) for piece in self.pieces]
        piece_to_id = {piece: piece_id for piece_id, piece in enumerate(self.pieces)}
        self._longest_prefix = [
            _longest_prefix(piece, piece_to_id) for piece in self.pieces
        ]
        # The automaton runs on reversed text, so it reports the pieces starting at each position.
        self._automaton = Automaton()
        for piece, piece_id in piece_to_id.items():
            self._automaton.add_word(piece[::-1], piece_id)
        self._automaton.make_automaton()
        self._known_pairs: dict[int, bool] = {}

    def _re_merge(self, pair_key: int) -> bool:
        """Check whether re-encoding two adjacent pieces reproduces them, and cache the result."""
        if len(self._known_pairs) >= MAX_CACHED_PAIRS:
            self._known_pairs.clear()
        pair = [
            self.pieces[piece_id] for piece_id in divmod(pair_key, len(self.pieces))
        ]
        is_valid = self._known_pairs[pair_key] = (
            merge("".join(pair), self._scores) == pair
        )
        return is_valid

    def split(self, text: str) -> list[int]:
        """Encode ``text`` as indices into ``pieces``. Every character must be in the vocabulary."""
        # Positions are counted from the end. The longest match at each position is reported first.
        longest_match = [-1] * (len(text) + 1)
        for pos, piece_id in self._automaton.iter(text[::-1]):
            if longest_match[pos] < 0:
                longest_match[pos] = piece_id
        lengths = self._lengths
        prefix_ids = self._longest_prefix
        get_cached = self._known_pairs.get
        n_pieces = len(lengths)
        failed = bytearray(len(text) + 1)
        encoded, pos = [], len(text) - 1
        piece_id = longest_match[pos]
        while pos >= 0:
            end = pos - lengths[piece_id]
            is_valid = not failed[end]
            if is_valid and encoded:
                is_valid = get_cached(pair_key := encoded[-1] * n_pieces + piece_id)
                if is_valid is None:
                    is_valid = self._re_merge(pair_key)
            if is_valid:
                encoded.append(piece_id)
                pos, piece_id = end, longest_match[end]
            elif prefix_ids[piece_id] >= 0:
                piece_id = prefix_ids[piece_id]
            else:
                failed[pos] = True
                piece_id = encoded.pop()
                pos += lengths[piece_id]
        return encoded
