"""CSV line splitting, number validation and airport code normalization."""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a comma and the next field, quoted or not. Possessive quantifiers prevent stack overflow on very long lines.
_CSV_FIELD_PATTERN = r',(?:"((?:[^"]++|"")*+)"(?=,|\z)|([^,]*+))'
_PLAIN_DECIMAL_PATTERN = r"\A-?\d++(?:\.\d++)?\z"


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into a variable-length array of untrimmed fields.

    ``from_csv`` needs the field count up front and hides mismatches. In a line with quotes, the delimiters
    are first replaced with newlines, which a line cannot contain. A field with a stray or unclosed
    quote ends at the next comma.
    """
    newline_delimited = F.regexp_replace(
        F.concat(F.lit(","), line), _CSV_FIELD_PATTERN, "\n$1$2"
    )
    unescaped = F.substr(
        F.replace(newline_delimited, F.lit('""'), F.lit('"')), F.lit(2)
    )
    return F.when(line.contains('"'), F.split(unescaped, "\n")).otherwise(
        F.split(line, ",")
    )


def any_starts_with(fields: Column, prefix: str) -> Column:
    """Check whether any ``split_csv_line`` field starts with ``prefix``. Avoids ``exists``, which disables codegen."""
    return F.concat_ws("\n", F.lit(""), fields).contains(f"\n{prefix}")


def are_plain_decimals(col_names: Sequence[str]) -> Column:
    """Check whether every column is null or a plain decimal: digits with an optional minus sign and fractional part."""
    return F.expr(
        " AND ".join(
            f"({name} IS NULL OR {name} RLIKE r'{_PLAIN_DECIMAL_PATTERN}')"
            for name in col_names
        )
    )


class StationCodeRule(StrEnum):
    """Rule for converting a station code such as KJFK to an airport code.

    The weather archive is built with ``EVERY_K``, which gives JF and so loses every airport whose code
    contains a K. ``LEADING_K`` gives JFK.
    """

    EVERY_K = "every-k"
    LEADING_K = "leading-k"
    NOTHING = "nothing"


_STRIP_PATTERNS = {StationCodeRule.EVERY_K: "K", StationCodeRule.LEADING_K: r"\AK"}


def airport_code(station_code: Column, rule: StationCodeRule) -> Column:
    """Convert a station code to an airport code using ``rule``. Returns null if stripping leaves an empty string."""
    if rule == StationCodeRule.NOTHING:
        return station_code
    return F.nullif(
        F.regexp_replace(station_code, _STRIP_PATTERNS[rule], ""), F.lit("")
    )
