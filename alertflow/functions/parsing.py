"""Parsing of event times and numbers sent as text.

Each parser adds two staged columns to a DataFrame: the parsed value, and a
status that tells absent text (null, empty or all blank) apart from text that
is present but cannot be parsed. The status is what routes a record to the
rejects table. Staging keeps every regular expression evaluated once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ABSENT = "absent"
PARSED = "parsed"
BAD = "bad"

BLANK_PATTERN = r"^\s*$"

# yyyy-MM-dd, 'T' or one space, HH:mm:ss, optional fraction, optional zone.
ISO_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})"
    r"(?:\.([0-9]+))?(Z|[+-][0-9]{2}:?[0-9]{2})?\z"
)
# MM/dd/yyyy HH:mm, read as UTC.
US_PATTERN = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2})\z"

# Optional sign, digits, optional fraction (after trimming blanks).
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def is_blank(text: Column) -> Column:
    """True for null, empty or all-blank text."""
    return text.isNull() | text.rlike(BLANK_PATTERN)


def _zone(zone: Column) -> Column:
    """Normalize '', 'Z', '+HHmm' and '+HH:mm' to '+HH:mm'."""
    return (
        F.when((zone == "") | (zone == "Z"), F.lit("+00:00"))
        .when(F.length(zone) == 5, F.concat(F.substring(zone, 1, 3), F.lit(":"), F.substring(zone, 4, 2)))
        .otherwise(zone)
    )


def canonical_time_text(text: Column) -> Column:
    """Rewrite an accepted layout as 'yyyy-MM-dd HH:mm:ss.ffffff+HH:MM';
    null when the text matches no layout. Fractions beyond microseconds are
    truncated; text without a zone is UTC.

    One anchored regular expression validates each layout; the fields then
    sit at fixed positions, so they are cut out with substrings.
    """
    rest = F.substring(text, 20, 1 << 20)
    frac = F.rpad(F.substring(F.regexp_extract(rest, r"^\.([0-9]+)", 1), 1, 6), 6, "0")
    zone = F.ltrim(rest, F.lit(".0123456789"))
    iso_text = F.concat(
        F.substring(text, 1, 10), F.lit(" "), F.substring(text, 12, 8), F.lit("."), frac, _zone(zone)
    )
    us_text = F.concat(
        F.substring(text, 7, 4), F.lit("-"), F.substring(text, 1, 2), F.lit("-"), F.substring(text, 4, 2),
        F.lit(" "), F.substring(text, 12, 5), F.lit(":00.000000+00:00"),
    )
    return F.when(text.rlike(ISO_PATTERN), iso_text).when(text.rlike(US_PATTERN), us_text)


def parse_time_value(text: Column) -> Column:
    """The UTC timestamp of accepted time text, null otherwise."""
    # The layout is fixed by now, so a cast reads it, much faster than a format does.
    return canonical_time_text(text).try_cast("timestamp")


def with_event_time(df: DataFrame, text_col: str, prefix: str) -> DataFrame:
    """Add {prefix}_value (UTC timestamp or null) and {prefix}_status.

    Impossible dates and times (June 31, month 13, hour 24) are 'bad';
    null, empty or blank text is 'absent'.
    """
    value = f"{prefix}_value"
    staged = df.withColumn(value, parse_time_value(F.col(text_col)))
    status = (
        F.when(is_blank(F.col(text_col)), F.lit(ABSENT))
        .when(F.col(value).isNotNull(), F.lit(PARSED))
        .otherwise(F.lit(BAD))
    )
    return staged.withColumn(f"{prefix}_status", status).withColumn(
        value, F.when(F.col(f"{prefix}_status") == PARSED, F.col(value))
    )


def integer_value(text: Column, type_name: str) -> Column:
    """The truncated integral value of number text, null unless it parses."""
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    whole = F.substring_index(trimmed, ".", 1)
    return F.when(trimmed.rlike(NUMBER_PATTERN), whole.try_cast(type_name))


def parse_status(text: Column, value: Column) -> Column:
    """'absent' for null or blank text, 'parsed' when value is set, else 'bad'."""
    return F.when(value.isNotNull(), F.lit(PARSED)).when(is_blank(text), F.lit(ABSENT)).otherwise(F.lit(BAD))


def with_integer(df: DataFrame, text_col: str, type_name: str, prefix: str) -> DataFrame:
    """Add {prefix}_value and {prefix}_status for number text.

    The trimmed text must be an optional sign, digits and an optional
    fraction; the value is truncated toward zero and must fit type_name
    ('int' or 'bigint'), else the status is 'bad'.
    """
    value = f"{prefix}_value"
    trimmed = F.regexp_replace(F.col(text_col), r"^\s+|\s+$", "")
    whole = F.regexp_extract(trimmed, r"^([+-]?[0-9]+)", 1)
    staged = df.withColumn(value, F.when(trimmed.rlike(NUMBER_PATTERN), whole.try_cast(type_name)))
    status = (
        F.when(is_blank(F.col(text_col)), F.lit(ABSENT))
        .when(F.col(value).isNotNull(), F.lit(PARSED))
        .otherwise(F.lit(BAD))
    )
    return staged.withColumn(f"{prefix}_status", status).withColumn(
        value, F.when(F.col(f"{prefix}_status") == PARSED, F.col(value))
    )


def is_json(text: Column) -> Column:
    """Whether a text is one JSON value and nothing else; null for null.

    Parsing alone stops after the first value. Inside an array, with another
    element behind it, text that follows the value breaks the array.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(",0]")), "array<string>", strict)
    return F.when(text.isNotNull(), F.coalesce((F.size(parsed) == 2) & (F.get(parsed, F.lit(1)) == "0"), F.lit(False)))
