"""Text cleaning helpers. "Space" means U+0020 only, and lengths are measured in code points."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Translation table from accented lowercase Latin letters to their ASCII base letters.
_ACCENTED = "".join(
    letter
    for letter in map(chr, range(0xC0, 0x250))
    if letter.islower() and unicodedata.normalize("NFD", letter)[0].isascii()
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)


def blank_to_null(text: Column) -> Column:
    """Convert empty strings to null, leaving other values unchanged."""
    return F.nullif(text, F.lit(""))


def without_carriage_return(line: Column) -> Column:
    """Strip the single trailing carriage return left by a Windows (CRLF) line ending."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def strip_byte_order_mark(line: Column) -> Column:
    """Strip the byte order mark (BOM) that some editors add at the start of a file."""
    return F.regexp_replace(line, rf"\A{BYTE_ORDER_MARK}", "")


def case_insensitive_key(text: Column) -> Column:
    """Build a comparison key ignoring case and trailing spaces, like many database collations."""
    return F.lower(F.rtrim(text))


def folded_name(name: Column) -> Column:
    """Normalize a name to lowercase words, removing accents, punctuation and parenthesized text.

    Returns null if the result is empty.
    """
    cleaned = F.trim(
        F.regexp_replace(F.lower(name), r"(?:\([^)]*+\)?|[^\p{L}\p{M}\p{N}])++", " ")
    )
    # Fast path: most names are two ASCII words and only need lowercasing.
    fast_path = F.when(name.rlike(r"\A[A-Za-z]++ [A-Za-z]++\z"), F.lower(name))
    return blank_to_null(
        fast_path.otherwise(F.translate(cleaned, _ACCENTED, _UNACCENTED))
    )
