"""The product's rule sets as column expressions.

Each function takes the metric columns and a rule dataclass from
:mod:`roomair.config`; all of them stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roomair.config import (ADVICE_KEEP_CLOSED, ADVICE_OPEN, DECISION_CLOSE, DECISION_OPEN,
                            DEFAULT_ALERTS, Band, ComfortRule, DurationRule)


def comfort_label(co2: Column, temperature: Column, humidity: Column, tvoc: Column,
                  ambient_temp: Column, rule: ComfortRule = ComfortRule()) -> Column:
    """0 only when every metric lies in its inclusive comfort range, else 1.

    A missing metric cannot prove comfort, so it gives 1.
    """
    comfortable = ((co2 <= rule.co2_max)
                   & temperature.between(rule.temperature_min, rule.temperature_max)
                   & humidity.between(rule.humidity_min, rule.humidity_max)
                   & (tvoc <= rule.tvoc_max)
                   & ambient_temp.between(rule.ambient_min, rule.ambient_max))
    return F.when(F.coalesce(comfortable, F.lit(False)), F.lit(0)).otherwise(F.lit(1)).cast("int")


def airing_minutes(co2: Column, temperature: Column, rule: DurationRule = DurationRule()) -> Column:
    """Suggested airing minutes; a missing input adds 0 and the sum may be negative.

    The temperature term starts above ``temperature_start`` but subtracts
    ``temperature_start * temperature_factor``, as the deployed rule does.
    """
    co2_part = F.when(co2 > rule.co2_start, (co2 - F.lit(rule.co2_start)) / F.lit(rule.co2_ppm_per_minute))
    temp_part = F.when(temperature > rule.temperature_start,
                       temperature - F.lit(rule.temperature_start * rule.temperature_factor))
    return (F.coalesce(co2_part, F.lit(0.0)) + F.coalesce(temp_part, F.lit(0.0))).cast("double")


def band(value: Column, limits: Band) -> Column:
    """'green' below low, 'yellow' up to high, 'red' above; missing is 'red'."""
    return (F.when(value < limits.low, F.lit("green"))
            .when(value <= limits.high, F.lit("yellow"))
            .otherwise(F.lit("red")))


def range_position(value: Column, limits: Band) -> Column:
    """'below' low, 'within' up to high, 'above' otherwise; missing is 'above'."""
    return (F.when(value < limits.low, F.lit("below"))
            .when(value <= limits.high, F.lit("within"))
            .otherwise(F.lit("above")))


def raised_alerts(metrics: dict, rules=DEFAULT_ALERTS) -> Column:
    """Array of the names of the raised alerts; a missing value raises none."""
    return F.array_compact(F.array(*[
        F.when(metrics[r.metric] > r.above, F.lit(r.name)) for r in rules]))


def alert_count(metrics: dict, rules=DEFAULT_ALERTS) -> Column:
    return sum((F.coalesce((metrics[r.metric] > r.above).cast("int"), F.lit(0)) for r in rules),
               F.lit(0)).cast("int")


def advice(open_class: Column) -> Column:
    return (F.when(open_class == 1, F.lit(ADVICE_OPEN))
            .when(open_class == 0, F.lit(ADVICE_KEEP_CLOSED)))


def advice_minutes(open_class: Column, duration: Column) -> Column:
    """Displayed airing minutes for class 1: nearest integer, ties to even, 0 shown as 1."""
    rounded = F.rint(duration).cast("int")
    return F.when(open_class == 1, F.when(rounded == 0, F.lit(1)).otherwise(rounded))


def decision_label(open_class: Column) -> Column:
    return F.when(open_class == 1, F.lit(DECISION_OPEN)).otherwise(F.lit(DECISION_CLOSE))


def two_character_minutes(duration: Column) -> Column:
    """First two characters of the integer part's decimal text, as an integer.

    123.9 -> 12, 3.5 -> 3, -0.55 -> 0 ('-0' reads as 0), -12.3 -> -1.
    """
    whole = duration.try_cast("long").cast("string")
    return F.substring(whole, 1, 2).try_cast("int")
