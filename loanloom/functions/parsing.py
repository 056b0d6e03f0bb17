"""Strict parsing of raw text into fields and typed values.

Spark's casts are too lenient for a ledger: they trim, and accept exponents and partial dates.
Each conversion here first validates the format of the whole string, and returns null instead of
raising an error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from loanloom.layouts import DATE, INT, MONEY, TEXT

_TYPE_PATTERNS = {
    MONEY: r"-?\d+(?:\.\d*)?",
    INT: r"-?\d+",
    DATE: r"(?!0000)\d{4}-\d\d-\d\d",
}

# Match years from 1583 onwards. Earlier dates differ between the Julian and Gregorian calendars
# and can't be converted reliably.
_YEAR_PATTERN = r"(158[3-9]|159\d|1[6-9]\d\d|[2-9]\d{3})"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_YEAR_FIRST_PATTERN = rf"{_YEAR_PATTERN}-(\d\d)-(\d\d)(?: {_TIME_PATTERN})?"
_MONTH_FIRST_PATTERN = rf"(\d\d)/(\d\d)/{_YEAR_PATTERN}"

# Possessive quantifiers keep matching linear and prevent stack overflows on long fields.
_CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def parse(text: Column, data_type: DataType) -> Column:
    """Parse text as one of the `layouts` data types; null if it is invalid or out of range.

    Money is rounded half away from zero to cents.
    """
    if data_type == TEXT:
        return text
    return F.when(
        text.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z"), text.try_cast(data_type)
    )


def parse_migrated_date(text: Column) -> Column:
    """Parse a date in yyyy-MM-dd, MM/dd/yyyy or yyyy-MM-dd HH:mm:ss format; null otherwise."""
    # Only the matching format's capture groups are populated. Any other input leaves just the
    # dashes, which cast to null.
    pattern = rf"(?s)\A(?:{_YEAR_FIRST_PATTERN}|{_MONTH_FIRST_PATTERN}|.*)\z"
    return F.regexp_replace(text, pattern, "$1$6-$2$4-$3$5").try_cast(DATE)


def split_plain(line: Column) -> Column:
    """Split a line on every comma, without handling quotes."""
    return F.split(line, ",")


def parse_unquoted_field(field: Column) -> Column:
    r"""Return an unquoted field's value, treating empty strings and `\N` as null."""
    return F.when(~field.isin("", r"\N"), field)


def split_quoted(line: Column) -> Column:
    """Split a CSV line into fields, preserving any double quotes; null if quoting is malformed."""
    is_well_formed = line.rlike(rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z")
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), split_plain(line)).when(is_well_formed, fields)


def quoted_value(field: Column) -> Column:
    """Unquote and unescape a field from `split_quoted`, treating empty strings as null."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
