"""Expressions for cleaning and parsing raw text."""

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import regexp_extract, regexp_replace, substring, trim, when

# (?U) makes \s match all Unicode whitespace. The lookbehind ensures linear time on long inner runs.
_OUTER_WHITE_SPACE = r"(?U)\A\s++|\s(?<!\s\s)\s*+\z"
_NON_WHITE_SPACE = r"(?U)\S"
_DECIMAL = (
    r"(?U)\A\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's ``trim`` only removes ASCII spaces.

    ``trim`` covers most values, so the much slower regex only runs where whitespace may remain.
    """
    trimmed = trim(text)
    is_stripped = _starts_with_printable_ascii(trimmed) & _starts_with_printable_ascii(
        substring(trimmed, -1, 1)
    )
    return when(is_stripped, trimmed).otherwise(
        regexp_replace(text, _OUTER_WHITE_SPACE, "")
    )


def has_text(text: Column) -> Column:
    """Return whether the text contains a non-whitespace character, or null for null input."""
    return _starts_with_printable_ascii(text) | text.rlike(_NON_WHITE_SPACE)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal with an optional sign and exponent; return null for anything else.

    A plain cast would also accept ``inf``, ``nan``, ``1d`` and hexadecimal notation.
    """
    return regexp_extract(text, _DECIMAL, 1).try_cast("double")


def is_valid_pattern(spark: SparkSession, pattern: str) -> bool:
    """Check up front whether ``rlike`` accepts the pattern, since an invalid one fails the job."""
    try:
        spark._jvm.java.util.regex.Pattern.compile(pattern)
    except IllegalArgumentException:
        return False
    return True


def _starts_with_printable_ascii(text: Column) -> Column:
    """Return true only if the first character is printable ASCII, using a byte comparison."""
    return text.between("!", "~")
