"""What sensor messages tell about their devices: messages that got lost, and clocks that are off.

Devices may send a large part of all messages, so each day of a device is worked on by
itself; only a few numbers per day come together for the whole device.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomair.functions.time import parse_iso_instant, wall_clock
from roomair.operators.uplink_stats import payload_digest
from roomair.sources.uplinks import UPLINK_SUFFIX, decode_uplinks

SECOND = 1_000_000
DAY = 86_400 * SECOND


def message_loss(uplinks: DataFrame) -> DataFrame:
    """Per device and Berlin day the messages received, those lost in counter gaps, and their share.

    Repeated deliveries count once.  A counter that starts anew loses nothing, and a gap
    across midnight belongs to the later day.
    """
    messages = uplinks.where(F.col("topic").endswith(UPLINK_SUFFIX)).withColumn("digest", payload_digest())
    counted = (decode_uplinks(messages, ("digest",))
               .select("topic", "dev_eui", parse_iso_instant(F.col("time_text")).alias("sent"), "frame_count", "digest")
               .where(F.col("dev_eui").isNotNull() & F.col("sent").isNotNull() & F.col("frame_count").isNotNull())
               .dropDuplicates(["topic", "digest"]).withColumn("day", F.to_date(wall_clock(F.col("sent")))))
    before = F.lag("frame_count").over(Window.partitionBy("dev_eui", "day").orderBy("sent", "frame_count"))
    gap = F.greatest(F.col("frame_count") - before - 1, F.lit(0))
    days = (counted.withColumn("gap", gap).groupBy("dev_eui", "day")
            .agg(F.count(F.lit(1)).alias("received"), F.coalesce(F.sum("gap"), F.lit(0)).alias("within"),
                 F.min(F.struct("sent", "frame_count")).alias("first"), F.max(F.struct("sent", "frame_count")).alias("last")))
    overnight = F.col("first.frame_count") - F.lag("last.frame_count").over(Window.partitionBy("dev_eui").orderBy("day")) - 1
    lost = F.col("within") + F.coalesce(F.greatest(overnight, F.lit(0)), F.lit(0))
    return days.withColumn("lost", lost).select(
        "dev_eui", "day", "received", "lost", (F.col("lost") / (F.col("lost") + F.col("received"))).alias("loss_share"))


def lower_hull(points: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """The corners of the line that lies as high as it can below all ``points``, which are in order."""
    hull: list[tuple[int, int]] = []
    for x, y in points:
        while len(hull) > 1 and ((hull[-1][0] - hull[-2][0]) * (y - hull[-2][1])
                                 <= (hull[-1][1] - hull[-2][1]) * (x - hull[-2][0])):
            hull.pop()
        hull.append((x, y))
    return hull


def _day_hull(day: pa.Table) -> pa.Table:
    """The hull of one device's day, and how many times it had and their sum since midnight."""
    day = day.sort_by("at")
    times = day.column("at").to_pylist()
    corners = lower_hull(list(zip(times, day.column("lag").to_pylist())))
    number, rest = len(corners), [0] * (len(corners) - 1)
    return pa.table({"dev_eui": pa.array([day.column("dev_eui")[0].as_py()] * number),
                     "at": pa.array([x for x, _ in corners], pa.int64()), "lag": pa.array([y for _, y in corners], pa.int64()),
                     "n": pa.array([len(times), *rest], pa.int64()),
                     "since_midnight": pa.array([sum(t % DAY for t in times), *rest], pa.int64()),
                     "midnights": pa.array([sum(t // DAY for t in times), *rest], pa.int64())})


def _clock_line(device: pa.Table) -> pa.Table:
    """The edge of the device's hull above the mean time: no line below all points lies closer to them."""
    device = device.sort_by("at")
    hull = lower_hull(list(zip(device.column("at").to_pylist(), device.column("lag").to_pylist())))
    n, midnights, rest = (sum(device.column(c).to_pylist()) for c in ("n", "midnights", "since_midnight"))
    found = {"dev_eui": [], "last_event_ts": [], "offset_s": [], "drift_s_per_day": []}
    if len(hull) > 1:
        total = midnights * DAY + rest
        edge = next(i for i in range(1, len(hull)) if n * hull[i][0] >= total)
        (x0, y0), (x1, y1), last = hull[edge - 1], hull[edge], hull[-1][0]
        slope = (y1 - y0) / (x1 - x0)
        found = {"dev_eui": [device.column("dev_eui")[0].as_py()],
                 "last_event_ts": [dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=last)],
                 "offset_s": [(y1 + slope * (last - x1)) / SECOND], "drift_s_per_day": [slope * DAY / SECOND]}
    return pa.table(found, schema=pa.schema([("dev_eui", pa.string()), ("last_event_ts", pa.timestamp("us", "UTC")),
                                             ("offset_s", pa.float64()), ("drift_s_per_day", pa.float64())]))


def clock_offsets(readings: DataFrame) -> DataFrame:
    """Per device how far its clock is behind at its latest reading, and how much more each day.

    Messages arrive late but never early, so the least delays show the clock's error: the
    highest line below all delays over the readings' times.
    """
    at, arrived = F.unix_micros("event_ts"), F.unix_micros("arrival_ts")
    least = readings.groupBy("dev_eui", at.alias("at")).agg(F.min(arrived - at).alias("lag"))
    return (least.groupBy("dev_eui", F.floor(F.col("at") / DAY).alias("day"))
            .applyInArrow(_day_hull, "dev_eui string, at long, lag long, n long, since_midnight long, midnights long")
            .groupBy("dev_eui").applyInArrow(
                _clock_line, "dev_eui string, last_event_ts timestamp, offset_s double, drift_s_per_day double"))
