"""Row-by-row reference implementations of the text processing steps and the classifier."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq

from tagloom.functions.text import FUSED_WORDS
from tagloom.operators.lemmas import SUFFIX_RULES


class Lexicon:
    """Reference lemmatizer based on suffix rules and an exception list."""

    def __init__(self, nouns=(), exceptions=()):
        self.nouns = set(nouns) - {""}
        self.listed = defaultdict(list)
        for form, lemma, _ in sorted(
            exceptions, key=lambda entry: (entry[2], entry[1])
        ):
            self.listed[form].append(lemma)

    @classmethod
    def read(cls, data_dir: str) -> "Lexicon":
        nouns = pq.read_table(f"{data_dir}/nouns.parquet")["lemma"].to_pylist()
        exceptions = pq.read_table(f"{data_dir}/noun_exceptions.parquet").to_pylist()
        return cls(nouns, [tuple(row.values()) for row in exceptions])

    def lemma(self, word: str) -> str:
        base_forms = [
            word.removesuffix(old) + new
            for old, new in SUFFIX_RULES
            if word.endswith(old)
        ]
        candidates = [word, *self.listed.get(word, base_forms)]
        return min(
            (form for form in candidates if form in self.nouns), key=len, default=word
        )


def words(text: str | None) -> list[str]:
    tokens = re.findall("[a-z0-9]+", (text or "").lower())
    return [
        part
        for token in tokens
        for part in ([token[:3], token[3:]] if token in FUSED_WORDS else [token])
    ]


def extract_terms(text: str | None, lexicon: Lexicon, ngram_max: int = 2) -> list[str]:
    lemmas = [lexicon.lemma(word) for word in words(text)]
    return lemmas + [" ".join(pair) for pair in pairwise(lemmas) if ngram_max == 2]


def vector(
    text, lexicon: Lexicon, ngram_max: int = 2, n_features: int = 2**20
) -> dict[int, float]:
    counts = Counter()
    for term in extract_terms(text, lexicon, ngram_max):
        term_hash = int(hashlib.md5(term.encode()).hexdigest()[:8], 16) - 2**31
        counts[abs(term_hash) % n_features] += -1 if term_hash < 0 else 1
    norm = math.hypot(*counts.values())
    return {bucket: count / norm for bucket, count in counts.items() if count}


class DesignMatrix:
    """Sparse feature matrix with one row per text. Bucket -1 is the all-ones intercept column."""

    def __init__(self, texts, lexicon: Lexicon, ngram_max: int):
        entries = [
            (row, bucket, value)
            for row, text in enumerate(texts)
            for bucket, value in {-1: 1.0, **vector(text, lexicon, ngram_max)}.items()
        ]
        self._rows, buckets, self._values = map(np.array, zip(*entries))
        self.buckets, self._columns = np.unique(buckets, return_inverse=True)

    def objective(
        self, weights: dict[int, float], flags, c: float, penalty: str
    ) -> float:
        """Return the regularized squared hinge loss. Weights in unused buckets are penalized too."""
        active_weights = np.array([weights.get(bucket, 0) for bucket in self.buckets])
        slack = self._shortfall(active_weights, 2 * np.array(flags) - 1)
        return (
            _regularization_term(np.array(list(weights.values())), penalty)
            + c * slack @ slack
        )

    def is_near_minimum(
        self, objective_value: float, flags, c: float, penalty: str
    ) -> bool:
        """Check whether an objective value lies between the minimum and 1% above it.

        Runs accelerated proximal gradient descent until the dual objective, a lower bound, shows
        the value is within tolerance, or until it finds weights that are more than 1% better.
        """
        signs = 2 * np.array(flags) - 1
        row_l1_norms = np.bincount(self._rows, abs(self._values))[self._rows]
        step_sizes = 1 / (
            2 * c * np.bincount(self._columns, abs(self._values) * row_l1_norms)
        )
        weights = lookahead = np.zeros(len(self.buckets))
        momentum_steps = 0
        while True:
            slack = self._shortfall(lookahead, signs)
            if (
                1.01 * (_regularization_term(lookahead, penalty) + c * slack @ slack)
                < objective_value
            ):
                return False
            dual_vars = 2 * c * slack
            neg_gradient = np.bincount(
                self._columns, (signs * dual_vars)[self._rows] * self._values
            )
            prox_input = lookahead + step_sizes * neg_gradient
            if penalty == "l1":
                new_weights = prox_input - prox_input.clip(-step_sizes, step_sizes)
                dual_vars = dual_vars / max(abs(neg_gradient).max(), 1)
                dual_penalty = 0
            else:
                new_weights = prox_input / (1 + step_sizes)
                dual_penalty = _regularization_term(neg_gradient, penalty)
            dual_objective = (
                dual_vars.sum() - dual_vars @ dual_vars / (4 * c) - dual_penalty
            )
            if objective_value <= 1.01 * dual_objective:
                return objective_value >= dual_objective * (1 - 1e-5)
            momentum_steps = (
                0
                if (
                    (lookahead - new_weights) / step_sizes * (new_weights - weights)
                ).sum()
                > 0
                else momentum_steps + 1
            )
            weights, lookahead = new_weights, new_weights + momentum_steps / (
                momentum_steps + 3
            ) * (new_weights - weights)

    def _shortfall(self, weights: np.ndarray, signs: np.ndarray) -> np.ndarray:
        margins = np.bincount(self._rows, weights[self._columns] * self._values)
        return np.maximum(1 - signs * margins, 0)


def _regularization_term(weights: np.ndarray, penalty: str) -> float:
    return abs(weights).sum() if penalty == "l1" else np.square(weights).sum() / 2


def weighted_f1(actual, predicted) -> float:
    """Compute support-weighted F1 from two equal-length lists of digit strings or flag lists."""
    actual = np.array([list(row) for row in actual]).astype(int)
    predicted = np.array([list(row) for row in predicted]).astype(int)
    support = actual.sum(0)
    f1 = 2 * (actual * predicted).sum(0) / np.maximum(support + predicted.sum(0), 1)
    return f1 @ support / support.sum()
