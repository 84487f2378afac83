"""Hyperparameters for SVM training."""

from dataclasses import dataclass

PENALTIES = ("l1", "l2")
# Default search grid for ``c``.
C_VALUES = (0.1, 1.0, 10.0)


@dataclass(frozen=True)
class SvmSettings:
    """Hyperparameters of a linear support vector classifier with squared hinge loss.

    Each label minimises ``R(w, b) + c * sum(max(0, 1 - y * (w.x + b)) ** 2)``. ``R`` is half the
    sum of squares for the ``l2`` penalty and the sum of absolute values for ``l1``; both include
    the intercept. Training stops after ``max_iter`` passes over the data, or once the relative
    optimality gap is within ``tolerance``. That bound is proven for ``l2``, estimated for ``l1``.
    """

    c: float = 1.0
    penalty: str = "l2"
    max_iter: int = 1000
    tolerance: float = 0.005

    def __post_init__(self):
        if self.penalty not in PENALTIES:
            raise ValueError(
                f"penalty must be one of {PENALTIES}, not {self.penalty!r}"
            )
        if self.c <= 0 or self.tolerance <= 0 or self.max_iter < 0:
            raise ValueError(
                f"c and tolerance must be positive and max_iter not negative: {self}"
            )


DEFAULT_SETTINGS = SvmSettings()
SPARSE_SETTINGS = SvmSettings(penalty="l1")
