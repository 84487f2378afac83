"""Message length binning."""

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import get, least, lit

from tagloom.functions.literals import array_of

NO_BIN = 0


@dataclass(frozen=True)
class LengthBins:
    """Word-count bins with lower bounds ``edges``. The last bin is unbounded.

    Bins are left-open and right-closed by default, to match existing reports: ``0-9`` covers
    1 to 10 words, and a message with no words has no bin. With ``right_closed=False``, each
    bin covers exactly the range in its name.
    """

    edges: tuple[int, ...] = (0, 10, 20, 30, 40, 50)
    right_closed: bool = True

    def __post_init__(self):
        if not self.edges or any(low >= high for low, high in pairwise(self.edges)):
            raise ValueError(f"bin edges must rise: {self.edges}")

    @property
    def names(self) -> list[str]:
        """The bin names, in ascending order of message length."""
        return [f"{low}-{high - 1}" for low, high in pairwise(self.edges)] + [
            f"{self.edges[-1]}+"
        ]

    def number(self, length: Column) -> Column:
        """Return the one-based bin number for a length, or ``NO_BIN``."""
        offset = int(self.right_closed)
        max_length = self.edges[-1] + offset
        bin_by_length = [
            sum(n >= edge + offset for edge in self.edges)
            for n in range(max_length + 1)
        ]
        # Use a single array lookup so that an expensive length expression is evaluated only once.
        return array_of(bin_by_length, "int")[least(length, lit(max_length))]

    def name(self, bin_number: Column) -> Column:
        """Return the name for a bin number, or null for ``NO_BIN``."""
        return get(array_of(self.names), bin_number - 1)


DEFAULT_BINS = LengthBins()
