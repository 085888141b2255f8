"""Numeric helpers: NaN handling, rounding, exact means, percent change."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """NaN compares greater than every number in Spark; turn it into null first."""
    return F.when(~F.isnan(c), c)


def json_numbers(value: Column, names: Sequence[str]) -> Column:
    """The members ``names`` of a JSON object as an array of doubles; null unless they are numbers other than NaN.

    All members share one conversion, which takes less time than one written out for each.
    """
    def number(member: Column) -> Column:
        kind = F.schema_of_variant(member)
        return F.when(kind.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), nan_to_null(F.try_variant_get(member, "$", "double")))

    return F.transform(F.array(*[F.try_variant_get(value, f"$.{name}", "variant") for name in names]), number)


def round2(c: Column) -> Column:
    """Null-preserving rounding to 2 decimal places of the binary value.

    ``rint(x * 100) / 100`` rounds what the double holds (21.185 is stored just
    below the tie and gives 21.18), unlike ``round``, which rounds its decimal
    text; exact ties go to even.
    """
    return F.rint(c.cast("double") * F.lit(100.0)) / F.lit(100.0)


def cents(c: Column) -> Column:
    """A 2-decimal value as an exact count of hundredths."""
    return F.rint(c * F.lit(100.0)).cast("long")


def mean_from_cents(sum_cents: Column, count: Column) -> Column:
    """Mean of 2-decimal values from their exact sum of hundredths (one division)."""
    return F.when(count > 0, sum_cents / (count * F.lit(100.0)))


def percent_change(before: Column, after: Column) -> Column:
    """(after - before) / before * 100; 0 when either is missing or before is 0."""
    return F.coalesce(F.try_divide(after - before, before) * F.lit(100.0), F.lit(0.0))


def verdict(change: Column) -> Column:
    """improved below 0, worse above 0, unchanged otherwise."""
    return (F.when(change < 0, F.lit("improved"))
            .when(change > 0, F.lit("worse"))
            .otherwise(F.lit("unchanged")))
