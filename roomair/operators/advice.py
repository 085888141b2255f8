"""Rule-based advice: the comfort label and airing minutes as a recommendation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomair.config import ComfortRule, DurationRule
from roomair.functions import rules


def rule_advice(features: DataFrame, keys=("room", "tick_ts"),
                comfort: ComfortRule = ComfortRule(),
                duration: DurationRule = DurationRule()) -> DataFrame:
    """open_window, duration_min, advice and advice_minutes from mean features."""
    c = F.col
    open_window = rules.comfort_label(c("co2"), c("temperature"), c("humidity"), c("tvoc"),
                                      c("ambient_temp"), comfort)
    return (features
            .select(*keys, open_window.alias("open_window"),
                    rules.airing_minutes(c("co2"), c("temperature"), duration).alias("duration_min"))
            .withColumn("advice", rules.advice(c("open_window")))
            .withColumn("advice_minutes", rules.advice_minutes(c("open_window"), c("duration_min"))))
