"""Text parsing and formatting of raw film fields, as native Spark expressions.

Every function takes and returns a ``Column`` so it stays inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinelake.schemas import SENTINELS

# A decimal number: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# White space at either end, Unicode spaces such as the no-break space too.
SPACE_ENDS = r"(?U)^\s+|\s+\z"
_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_sentinel(c: Column | str, sentinels: Iterable[str] = SENTINELS) -> Column:
    """Null when the whole value equals a missing-value marker (case-sensitive)."""
    c = _col(c)
    return F.when(c.isin(list(sentinels)), F.lit(None).cast("string")).otherwise(c)


def extract_year(c: Column | str) -> Column:
    """Integer value of the first run of four ASCII digits, else null."""
    return F.regexp_substr(_col(c), F.lit("[0-9]{4}")).cast("int")


def strip_title_year(c: Column | str) -> Column:
    """Remove one `(dddd)` at the very end of a title; nothing is trimmed."""
    return F.regexp_replace(_col(c), r"\([0-9]{4}\)\z", "")


def strip_list_literal(c: Column | str) -> Column:
    """Delete every `[`, `]` and `'` of a list-literal text."""
    return F.translate(_col(c), "[]'", "")


def is_decimal_text(c: Column | str) -> Column:
    return _col(c).rlike(DECIMAL_PATTERN)


def parse_decimal(c: Column | str) -> Column:
    """Double of a decimal-number text, null for anything else (never fails)."""
    c = _col(c)
    return F.when(is_decimal_text(c), c.try_cast("double"))


def parse_money(c: Column | str) -> Column:
    """`$1,234,567.00` -> 1234567.0: delete `$` and `,`, then read a decimal."""
    return parse_decimal(F.translate(_col(c), "$,", ""))


def _hours_plus_minutes(h: Column, m: Column) -> Column:
    return h.try_cast("long").cast("double") + F.round(m.try_cast("long") / F.lit(60.0), 2)


def parse_runtime(c: Column | str, lenient: bool = False) -> Column:
    """Runtime text to hours.

    Every `h` and `m` is deleted and the rest split on white space; exactly two
    integer tokens H and M give H + round(M / 60, 2). With ``lenient`` a lone
    `<M>m` gives round(M / 60, 2) and a lone `<H>h` gives H.
    """
    c = _col(c)
    stripped = F.regexp_replace(F.translate(c, "hm", ""), SPACE_ENDS, "")
    tokens = F.split(stripped, r"(?U)\s+")
    two_ints = (
        (F.size(tokens) == 2)
        & tokens.getItem(0).rlike(_INTEGER_PATTERN)
        & tokens.getItem(1).rlike(_INTEGER_PATTERN)
    )
    strict = F.when(two_ints, _hours_plus_minutes(tokens.getItem(0), tokens.getItem(1)))
    if not lenient:
        return strict
    trimmed = F.regexp_replace(c, SPACE_ENDS, "")
    minutes = F.regexp_extract(trimmed, r"^([+-]?[0-9]+)m$", 1)
    hours = F.regexp_extract(trimmed, r"^([+-]?[0-9]+)h$", 1)
    return (
        F.when(strict.isNotNull(), strict)
        .when(minutes != "", F.round(minutes.try_cast("long") / F.lit(60.0), 2))
        .when(hours != "", hours.try_cast("long").cast("double"))
    )


def _python_str_literal(x: Column) -> Column:
    """Python `repr` of a string: single quotes unless it holds `'` and no `"`."""
    escaped = F.replace(x, F.lit("\\"), F.lit("\\\\"))
    for raw, esc in (("\n", "\\n"), ("\r", "\\r"), ("\t", "\\t")):
        escaped = F.replace(escaped, F.lit(raw), F.lit(esc))
    has_single = F.instr(x, "'") > 0
    has_double = F.instr(x, '"') > 0
    return (
        F.when(has_single & ~has_double, F.concat(F.lit('"'), escaped, F.lit('"')))
        .when(has_single, F.concat(F.lit("'"), F.replace(escaped, F.lit("'"), F.lit("\\'")), F.lit("'")))
        .otherwise(F.concat(F.lit("'"), escaped, F.lit("'")))
    )


def format_list_literal(arr: Column | str) -> Column:
    """Array of strings to the crawler's list literal: `['a', 'b']`, `[]` when empty."""
    arr = _col(arr)
    return F.concat(F.lit("["), F.array_join(F.transform(arr, _python_str_literal), ", "), F.lit("]"))


def strip_outer_chars(c: Column | str, chars: str = "()") -> Column:
    """Remove any of ``chars`` from both ends only; inner ones stay."""
    return F.btrim(_col(c), F.lit(chars))


def force_https(c: Column | str) -> Column:
    """Replace every exact `http://` with `https://`."""
    return F.replace(_col(c), F.lit("http://"), F.lit("https://"))


def round_half_even(c: Column | str) -> Column:
    """Round to whole units, exact halves to the even neighbour, as an int
    (null when out of the int range, rather than failing the job)."""
    return F.bround(_col(c), 0).try_cast("int")


def normalize_year(c: Column | str) -> Column:
    """Read a year as a four-digit calendar year and take the year back."""
    text = _col(c).cast("string")
    parsed = F.year(F.try_to_timestamp(text, F.lit("yyyy")))
    return F.when(text.rlike(r"^[0-9]{4}$"), parsed)
