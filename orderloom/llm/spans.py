"""Column expressions for locating spans in text, evaluated per row in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Appending to an array copies it, so long arrays are built in blocks of this many values.
_BLOCK_SIZE = 256


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if it is referenced in a loop."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def running_totals(numbers: Column) -> Column:
    """Return the inclusive cumulative sum of an array."""

    def last_or_zero(totals: Column) -> Column:
        return F.coalesce(F.try_element_at(totals, F.lit(-1)), F.lit(0))

    def append_block(totals: Column, block: Column) -> Column:
        def append_total(acc: Column, number: Column) -> Column:
            return F.concat(acc, F.array(last_or_zero(acc) + number))

        return F.concat(
            totals,
            F.slice(
                F.aggregate(block, F.array(last_or_zero(totals)), append_total),
                2,
                _BLOCK_SIZE,
            ),
        )

    return let(
        numbers,
        lambda values: F.aggregate(
            F.sequence(F.lit(0), F.size(values), F.lit(_BLOCK_SIZE)),
            F.array().cast("array<long>"),
            lambda totals, offset: append_block(
                totals, F.slice(values, offset + 1, _BLOCK_SIZE)
            ),
        ),
    )


def match_spans(
    text: Column, pattern: str, predicate: Callable[[Column], Column] = F.isnotnull
) -> Column:
    """Return ``start`` and ``end`` of leftmost non-overlapping matches that satisfy ``predicate``.

    Offsets are 0-based code points and ``end`` is exclusive. The pattern must not match the empty
    string. Computing offsets takes a second regex pass, which runs only if a match is accepted.
    """

    def locate_matches(matches: Column, accepted_mask: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = running_totals(
            F.zip_with(gaps, matches, lambda a, b: F.length(a) + F.length(b))
        )
        spans = F.zip_with(
            matches,
            ends,
            lambda match, end: F.struct(
                (end - F.length(match)).alias("start"), end.alias("end")
            ),
        )
        accepted_spans = F.filter(spans, lambda span, index: accepted_mask[index])
        return F.when(F.array_contains(accepted_mask, True), accepted_spans).otherwise(
            F.array()
        )

    return let(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda matches: let(
            F.transform(matches, lambda match: predicate(match)),
            lambda accepted_mask: locate_matches(matches, accepted_mask),
        ),
    )
