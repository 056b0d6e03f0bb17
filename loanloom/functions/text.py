"""Text normalisation and formatting."""

from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """Lowercase only the letters A to Z. ASCII-only strings skip the slower `translate` call."""
    is_ascii = F.length(text) == F.octet_length(text)
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def is_blank(text: Column) -> Column:
    """Check whether a string is null, empty or only ASCII whitespace."""
    return text.isNull() | ~text.rlike(r"\S")


def strip_white_space(text: Column) -> Column:
    """Remove leading and trailing ASCII whitespace."""
    return F.btrim(text, F.lit(whitespace))


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace, including line breaks, to one space and trim the result."""
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def concat_for_display(*parts: Column | str) -> Column:
    """Concatenate string literals and columns for display, rendering nulls as empty strings."""
    columns = [
        F.lit(part) if isinstance(part, str) else part.cast("string") for part in parts
    ]
    return F.concat_ws("", *columns)


def dollars(amount: Column) -> Column:
    """Format an amount as dollars, e.g. `$1,234.50`, preserving nulls."""
    return F.concat(F.lit("$"), F.format_number(amount, 2))


def full_name() -> Column:
    """Concatenate a customer's first and last name; null if either is null."""
    return F.concat("first_name", F.lit(" "), "last_name")
