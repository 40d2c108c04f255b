"""Strict parsers for string columns. Invalid input returns null.

Plain casts either fail the job or are too lenient ("3.5" as 3, "2d" as 2.0, "2025" as a
timestamp), so each parser validates the format before casting.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.text import is_full_match

_INTEGER_PATTERN = r"[+-]?\d++"
_DECIMAL_PATTERN = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?"
_YEAR_PATTERN = r"(?!0000)\d{4}"

# Accepted string format for each data type.
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": _DECIMAL_PATTERN,
    "timestamp_ntz": rf"{_YEAR_PATTERN}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d++)?",
    "boolean": r"(?i:true|false)",
}

# Parts of a valid string that a cast would lose: a plus sign, leading zeros, or digits and
# exponents beyond the type's precision.
_LOSSY_CAST_PATTERNS = {
    "bigint": r"\A(?:\+|-0|0\d)",
    "double": r"\A(?:\+|-?0\d)|(?:\d\.?){16}|[eE]",
    "timestamp_ntz": r"\.\d{7}",
}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Captures the text from the previous match up to the next numeric JSON value, then that value.
_NEXT_JSON_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)'
    r"(?<number>-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,}\]])"
)


def _cast_if_padded_match(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(
        is_full_match(text, rf"\s*+(?:{pattern})\s*+"), text.try_cast(data_type)
    )


def parse(text: Column, data_type: str) -> Column:
    """Parse text as ``data_type``, ignoring surrounding ASCII whitespace. Strings are unchanged."""
    if data_type == "string":
        return text
    value = _cast_if_padded_match(text, _TYPE_PATTERNS[data_type], data_type)
    # Casting an out-of-range number to double overflows to infinity.
    return F.when(F.abs(value) < math.inf, value) if data_type == "double" else value


def parse_without_loss(text: Column, data_type: str) -> Column:
    """Parse text as ``data_type`` only if the cast is lossless."""
    if data_type == "string":
        return text
    return F.when(fits_without_loss(text, data_type), text.try_cast(data_type))


def parse_extended_double(text: Column) -> Column:
    """Like ``parse(text, "double")``, but also accepts the literals NaN and Infinity."""
    return _cast_if_padded_match(
        text, rf"{_DECIMAL_PATTERN}|NaN|[+-]?Infinity", "double"
    )


def fits(text: Column, data_type: str) -> Column:
    """Check whether the text is a valid ``data_type`` value with no surrounding whitespace."""
    return (
        is_full_match(text, _TYPE_PATTERNS[data_type])
        & text.try_cast(data_type).isNotNull()
    )


def fits_without_loss(text: Column, data_type: str) -> Column:
    """Check whether the text ``fits`` and casts losslessly (``00123``, for example, does not)."""
    is_lossy = (
        text.rlike(_LOSSY_CAST_PATTERNS[data_type])
        if data_type in _LOSSY_CAST_PATTERNS
        else F.lit(False)
    )
    return fits(text, data_type) & ~is_lossy


def parse_month_first_time(text: Column, seconds: bool = False) -> Column:
    """Strictly parse ``M/d/yyyy H:mm`` (with ``:ss`` if ``seconds``) as ``timestamp_ntz``.

    The text is reformatted and cast because ``try_to_timestamp`` uses the session time zone,
    which shifts timestamps that fall in a daylight saving gap.
    """
    time_pattern = r"\d\d?:\d\d:\d\d" if seconds else r"\d\d?:\d\d"
    pattern_with_fallback = (
        rf"(?s)\A(?:(\d\d?)/(\d\d?)/({_YEAR_PATTERN}) ({time_pattern})\z|.*)"
    )
    return F.regexp_replace(text, pattern_with_fallback, "$3-$1-$2 $4").try_cast(
        "timestamp_ntz"
    )


def parse_json_object(text: Column) -> Column:
    """Parse a JSON object into a string map; return null unless the text is exactly one object.

    ``from_json`` ignores content after the first value. To detect it, the text is wrapped in an
    array ending in a sentinel it cannot contain: its own hash. Numbers are parsed as tagged
    strings to preserve their formatting, so 1.50 and 1.5 remain distinct.
    """
    sentinel, quote = F.md5(text), F.lit('"')
    open_tag = F.concat(quote, sentinel)
    close_tag = F.concat(sentinel, quote)

    def strip_tags(_: Column, value: Column) -> Column:
        return F.replace(F.replace(F.replace(value, open_tag), close_tag), sentinel)

    replacement = F.concat(F.lit("$1"), open_tag, F.lit("${number}"), close_tag)
    tagged = F.regexp_replace(text, F.lit(_NEXT_JSON_NUMBER_PATTERN), replacement)
    json_array = F.concat(
        F.lit("["), tagged, F.lit(',{"end":"'), sentinel, F.lit('"}]')
    )
    parsed = F.from_json(json_array, "array<map<string,string>>", _STRICT_JSON_OPTIONS)
    return F.when(
        F.get(parsed, 1)["end"] == sentinel,
        F.transform_values(F.get(parsed, 0), strip_tags),
    )
