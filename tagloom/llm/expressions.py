"""Column expressions shared by several operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    collate,
    length,
    lower,
    octet_length,
    sha2,
    translate,
    when,
)


def lower_ascii(text: Column, keep_others: bool = True) -> Column:
    """Lowercase only A-Z, using the much faster ``lower`` for pure ASCII text.

    With ``keep_others=False``, nearly all text takes the fast path. Non-ASCII letters may then be
    lowercased too, but never to ASCII letters.
    """
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    if keep_others:
        return when(octet_length(text) == length(text), lower(text)).otherwise(
            translated
        )
    # Use an explicit collation so that lowercasing "I" does not depend on the system locale.
    lowered = collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")
    lowers_into_ascii = text.contains("\N{KELVIN SIGN}") | text.contains("İ")
    return when(lowers_into_ascii, translated).otherwise(lowered)


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the text's UTF-8 bytes as lowercase hex."""
    return sha2(text, 256)
