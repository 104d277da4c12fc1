"""Column expressions for trimming and normalizing names and free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# All Unicode whitespace characters; the highest code point is the ideographic space, U+3000.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace, including the tabs and line breaks that Spark's ``trim`` leaves."""
    return F.btrim(text, F.lit(WHITESPACE))


def fold(text: Column | str) -> Column:
    """Normalize a name for matching across sources: strip and lowercase it, preserving accents."""
    return F.lower(strip(text))


def has_content(text: Column) -> Column:
    """Check whether the text is non-blank; null for null input."""
    return strip(text) != ""


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)
