"""Strict parsers for text fields. Each returns null unless the text matches its format exactly.

A plain cast is too lenient for files that feed a keyed table: it trims spaces and accepts `NaN` or a bare date.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import length, substring_index, when

_WHOLE_SECONDS = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)
_OPTIONAL_MILLISECONDS = r"(\.[0-9]{3})?"
_NUMBER = r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?"
_INTEGER = r"-?[0-9]{1,9}"
MAX_REGION_LENGTH = 64


def _cast_if_matching(text: Column, pattern: str, data_type: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def parse_time(text: Column) -> Column:
    """Parse a valid `yyyy-MM-dd HH:mm:ss` timestamp with optional three-digit milliseconds."""
    return _cast_if_matching(
        text, _WHOLE_SECONDS + _OPTIONAL_MILLISECONDS, "timestamp_ntz"
    )


def parse_whole_seconds(text: Column) -> Column:
    """Parse a valid `yyyy-MM-dd HH:mm:ss` timestamp with no fractional seconds."""
    return _cast_if_matching(text, _WHOLE_SECONDS, "timestamp_ntz")


def format_whole_seconds(timestamp: Column) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss`, truncating fractional seconds."""
    return substring_index(timestamp.cast("string"), ".", 1)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number with an optional exponent."""
    number = _cast_if_matching(text, _NUMBER, "double")
    return when(F.abs(number) < math.inf, number)


def parse_integer(text: Column) -> Column:
    """Parse an integer of at most nine digits."""
    return _cast_if_matching(text, _INTEGER, "int")


def parse_region(text: Column) -> Column:
    """Return the region key unchanged if it has 1 to 64 characters."""
    return when(length(text).between(1, MAX_REGION_LENGTH), text)
