"""Text expressions: blank handling, Unicode-aware stripping and number formatting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes: tab to carriage return, the
# information separators U+001C to U+001F, space, U+0085, U+00A0, U+1680,
# U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F and U+3000. Spark's trim()
# only removes spaces, so keys are cleaned with this class instead.
WHITESPACE_CLASS = (r"[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
                    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")


def strip_whitespace(col: Column) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.regexp_replace(col, rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\z", "")


def blank_to_null(col: Column) -> Column:
    """NULL when the value is NULL or the empty string, else the value."""
    return F.when(col != F.lit(""), col)


def ends_with(col: Column, suffix: str) -> Column:
    """Case-sensitive suffix test that is false (not NULL) for a NULL value."""
    return F.coalesce(col.endswith(suffix), F.lit(False))


def format_one_decimal(col: Column) -> Column:
    """A double written with one decimal, rounding the exact binary value half to even.

    ``format_number`` with a pattern uses Java's DecimalFormat, whose HALF_EVEN
    rounding works on the exact binary value: 0.25 gives 0.2 and 0.35 gives 0.3.
    The pattern has no grouping separator.
    """
    return F.call_function("format_number", col, F.lit("0.0"))


def signed_int_text(col: Column) -> Column:
    """An integer with an explicit sign: +150, -3, +0."""
    return F.when(col >= 0, F.concat(F.lit("+"), col.cast("string"))).otherwise(col.cast("string"))


def distinct_headers(names: Sequence[str]) -> list[str]:
    """Column headers for ``names``: repeats, also in other case, get a number of their own.

    Spark and most readers of its files take ``A`` and ``a`` for one column.
    """
    taken: set[str] = set()
    headers = []
    for name in names:
        header, number = name, 1
        while header.lower() in taken:
            number += 1
            header = f"{name} ({number})"
        taken.add(header.lower())
        headers.append(header)
    return headers
