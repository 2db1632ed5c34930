"""Integer parsing for strings that may be malformed."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"


def is_integer_text(text: Column) -> Column:
    """Check for an ASCII integer of any length, with an optional sign and surrounding spaces."""
    return text.rlike(_INTEGER_PATTERN)


def try_int(text: Column) -> Column:
    """Parse a string as a 32-bit integer, returning null on failure.

    A plain cast would also accept tabs and line breaks around the digits. The regex that rejects
    them is slow, so it is skipped for common short numbers that cannot contain either.
    """
    parsed = text.try_cast("int")
    num_bytes = F.octet_length(text)
    return F.when(
        (num_bytes == 1) | ((num_bytes == 2) & (parsed > 9)) | is_integer_text(text),
        parsed,
    )


def clean_int(text: Column, default: int = 0) -> Column:
    """Like ``try_int``, but return ``default`` for null, blank, malformed or out-of-range input."""
    return F.coalesce(try_int(text), F.lit(default))
