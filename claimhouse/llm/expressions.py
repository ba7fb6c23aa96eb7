"""Helpers for per-row text processing with native Spark expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and apply ``body`` to the result.

    A named column does not guarantee this: the optimizer may inline its expression into a filter
    or a lambda, where it is re-evaluated for every array element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def split_words(text: Column) -> Column:
    """Split the text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def indices(count: Column) -> Column:
    """Return an array of the integers from 0 (inclusive) to ``count`` (exclusive)."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array in ceil(log2(n)) passes.

    ``combine`` must be associative and have 0 as its identity, like addition.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def scan(values: Column) -> Column:
        return F.aggregate(
            indices(F.ceil(F.log2(F.size(values))).cast("int")), values, scan_step
        )

    return let(numbers, scan)
