"""Column helpers for work inside one row's arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


SCAN_BLOCK = 256


def running(values: Column, join: Callable[[Column, Column], Column], zero: int = 0) -> Column:
    """Running totals of an int array under ``join``, such as a sum or a maximum.

    An array that grows is copied for each element, so this goes by blocks: long
    arrays take time in line with their length."""
    def scan(block: Column, start: Column) -> Column:
        empty = F.struct(start.alias("last"), F.array().cast("array<int>").alias("all"))
        step = lambda s, v: F.struct(join(s["last"], v).alias("last"), F.concat(s["all"], F.array(join(s["last"], v))).alias("all"))
        return F.aggregate(block, empty, step, lambda s: s["all"])

    none = F.lit(zero)
    blocks = lambda v: F.transform(F.sequence(F.lit(0), F.greatest(F.size(v) - 1, F.lit(0)), F.lit(SCAN_BLOCK)), lambda i: F.slice(v, i + 1, SCAN_BLOCK))
    totals = lambda b: scan(F.transform(b, lambda one: F.aggregate(one, none, join)), none)
    return let(let(values, blocks), lambda b: let(totals(b), lambda t: F.flatten(
        F.transform(b, lambda one, i: scan(one, F.coalesce(F.get(t, i - 1), none))))))


def ascii_words(text: Column) -> Column:
    """Words between ASCII white space; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "[ \\t-\\r]+"), lambda w: w != "")


def plain_words(text: Column) -> Column:
    """Lower-case words of letters and digits; none for null."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingles(words: Column, size: int, join: Callable[..., Column]) -> Column:
    """``join`` of every ``size`` words in a row; none if there are fewer."""
    return let(words, lambda w: F.when(F.size(w) >= size, F.transform(
        F.sequence(F.lit(0), F.size(w) - size),
        lambda i: join(*[F.get(w, i + k) for k in range(size)]))).otherwise(F.array()))
