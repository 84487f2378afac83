"""Column expressions for feature hashing.

These expressions are for tables with one term per row. ``kernels.vectors`` applies the same
hashing scheme to whole messages.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import conv, md5, substring, when

DEFAULT_WIDTH = 2**20


def term_hash(term: Column) -> Column:
    """Return the first 32 bits of the term's MD5, shifted to the signed 32-bit range."""
    return conv(substring(md5(term), 1, 8), 16, 10).cast("bigint") - 2**31


def bucket_index(hash_value: Column, width: int | Column) -> Column:
    """Return the bucket index for a term hash."""
    return (F.abs(hash_value) % width).cast("int")


def hash_sign(hash_value: Column) -> Column:
    """Return the term's sign, +1 or -1, so that hash collisions tend to cancel out."""
    return when(hash_value < 0, -1).otherwise(1)
