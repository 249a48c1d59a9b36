"""Per-key event sequences watched live, by the rules of the batch jobs.

Each job takes streams of the event tables, an output folder and a checkpoint
folder and appends every result once. Outputs with a ``status`` are written to
one folder per status, so each kind can be read on its own. ``shards`` is the
number of groups the keys are dealt over (see ``eventlens.streaming.ordered``).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.operators.windows import to_micros
from eventlens.plans.sensors import PeriodicCount, RiseAlarm
from eventlens.plans.sequences import Reconciler
from eventlens.streaming.jobs import start_query
from eventlens.streaming.ordered import ordered_process


def _append(rows: DataFrame, out_path: str, checkpoint: str, available_now: bool, state_partitions: int | None,
            by: str | None = None) -> StreamingQuery:
    writer = rows.writeStream.format("parquet").outputMode("append")
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    return start_query(writer.partitionBy(by) if by else writer, checkpoint, trigger, out_path, state_partitions)


class FailureRun:
    """A user's latest logins, as far as they can still be part of a burst."""

    def __init__(self, key, within_us: int):
        self.user, self.within, self.latest = key[0], within_us, []

    def process(self, rows) -> list[tuple]:
        out = []
        for login in zip(*(rows[c].tolist() for c in ("ts", "event_id", "event_type", "ip"))):
            self.latest = [*self.latest[-2:], list(login)]
            first, last = self.latest[0], self.latest[-1]
            if len(self.latest) == 3 and last[0] - first[0] < self.within and all(k == "fail" for _, _, k, _ in self.latest):
                out.append((self.user, first[1], first[0], last[0], *(ip for *_, ip in self.latest)))
        return out

    def deadline(self) -> int | None:
        return self.latest[-1][0] + self.within if self.latest else None

    def expire(self, until: int) -> list[tuple]:
        if self.latest and self.deadline() <= until:
            self.latest = []
        return []


def login_burst_stream(logins: DataFrame, out_path: str, checkpoint: str, within: str = "5 seconds",
                       disorder: str = "6 hours", available_now: bool = True,
                       state_partitions: int | None = None, shards: int = 1024) -> StreamingQuery:
    """Append every three adjacent failed logins of one user less than ``within`` apart."""
    within_us = to_micros(within)
    rows = logins.select("user_id", "ts", "event_id", "event_type", "ip").withWatermark("ts", disorder)
    found = ordered_process(rows, "user_id", ["ts", "event_id"], lambda key: FailureRun(key, within_us),
                            "user_id string, first_event_id long, first_us long, last_us long, "
                            "ip_1 string, ip_2 string, ip_3 string", shards)
    bursts = found.select("user_id", "first_event_id", F.timestamp_micros("first_us").alias("first_ts"),
                          F.timestamp_micros("last_us").alias("last_ts"), "ip_1", "ip_2", "ip_3")
    return _append(bursts, out_path, checkpoint, available_now, state_partitions)


class AwaitedPayment:
    """An order's creation that waits for the event after it."""

    def __init__(self, key, within_us: int):
        self.order, self.within, self.created = key[0], within_us, None

    def _timeout(self) -> tuple:
        event_id, ts = self.created
        return (self.order, event_id, ts, ts + self.within, "timeout", None, None)

    def process(self, rows) -> list[tuple]:
        out = []
        for ts, event_id, kind in zip(*(rows[c].tolist() for c in ("ts", "event_id", "event_type"))):
            if self.created is not None:
                created_id, created_ts = self.created
                if ts >= created_ts + self.within or kind not in ("pay", "create"):
                    out.append(self._timeout())
                elif kind == "pay":
                    out.append((self.order, created_id, created_ts, created_ts + self.within, "matched", event_id, ts))
            self.created = [event_id, ts] if kind == "create" else None
        return out

    def deadline(self) -> int | None:
        return None if self.created is None else self.created[1] + self.within

    def expire(self, until: int) -> list[tuple]:
        if self.created is None or self.deadline() > until:
            return []
        out, self.created = [self._timeout()], None
        return out


def order_pattern_stream(events: DataFrame, out_path: str, checkpoint: str, within: str = "5 seconds",
                         disorder: str = "6 hours", available_now: bool = True,
                         state_partitions: int | None = None, shards: int = 1024) -> StreamingQuery:
    """Append each order creation as ``matched`` when its payment follows directly
    within the limit, or as ``timeout`` once the deadline has passed."""
    within_us = to_micros(within)
    rows = events.select("order_id", "ts", "event_id", "event_type").withWatermark("ts", disorder)
    found = ordered_process(rows, "order_id", ["ts", "event_id"], lambda key: AwaitedPayment(key, within_us),
                            "order_id string, create_event_id long, create_us long, deadline_us long, "
                            "status string, pay_event_id long, pay_us long", shards)
    decided = found.select("order_id", "create_event_id", F.timestamp_micros("create_us").alias("create_ts"),
                           F.timestamp_micros("deadline_us").alias("deadline"), "status", "pay_event_id",
                           F.timestamp_micros("pay_us").alias("pay_ts"))
    return _append(decided, out_path, checkpoint, available_now, state_partitions, by="status")


def reconcile_stream(events: DataFrame, payments: DataFrame, out_path: str, checkpoint: str,
                     tolerance: str = "5 seconds", disorder: str = "6 hours", available_now: bool = True,
                     state_partitions: int | None = None, shards: int = 1024) -> StreamingQuery:
    """Append every shop payment event and provider payment once: ``matched`` with
    each other, or unmatched on its side."""
    tolerance_us = to_micros(tolerance)
    shop = (events.withWatermark("ts", disorder).where(F.col("event_type") == "pay")
            .select("order_id", "ts", F.lit(0).alias("side"), F.col("event_id").alias("row_id")))
    provider = payments.withWatermark("ts", disorder).select(
        "order_id", "ts", F.lit(1).alias("side"), F.col("pay_id").alias("row_id"))
    outcomes = ordered_process(shop.unionByName(provider), "order_id", ["ts", "side", "row_id"],
                               lambda key: Reconciler(key, tolerance_us),
                               "order_id string, order_event_id long, pay_id long, status string", shards)
    return _append(outcomes, out_path, checkpoint, available_now, state_partitions, by="status")


def periodic_count_stream(readings: DataFrame, out_path: str, checkpoint: str, period: str = "10 seconds",
                          disorder: str = "6 hours", available_now: bool = True,
                          state_partitions: int | None = None, shards: int = 1024) -> StreamingQuery:
    """Append, every ``period`` after activity, how many readings a sensor has sent so far."""
    period_us = to_micros(period)
    rows = (readings.select("sensor_id", "ts", "reading_id", F.lit(0).alias("_before"))
            .withWatermark("ts", disorder))
    fired = ordered_process(rows, "sensor_id", ["ts", "reading_id"], lambda key: PeriodicCount(key, period_us),
                            "sensor_id string, fire_us long, reading_count long", shards)
    counts = fired.select("sensor_id", F.timestamp_micros("fire_us").alias("fire_ts"), "reading_count")
    return _append(counts, out_path, checkpoint, available_now, state_partitions)


class LiveRiseAlarm(RiseAlarm):
    """The rise alarm of a sensor whose readings arrive stretch by stretch."""

    def __init__(self, key, delay_us: int):
        super().__init__(key, delay_us)
        self.last = None

    def process(self, rows) -> list[tuple]:
        temperatures = [float(t) for t in rows["temperature"]]
        before = [float("nan") if self.last is None else self.last, *temperatures[:-1]]
        self.last = temperatures[-1]
        return self.fold(rows | {"temperature": np.array(temperatures), "prev_temperature": np.array(before)})

    def deadline(self) -> int | None:
        return self.pending

    def expire(self, until: int) -> list[tuple]:
        if self.pending is None or self.pending >= until:
            return []
        out, self.pending = [(self.sensor, self.pending, self.rise_id)], None
        return out


def rise_alert_stream(readings: DataFrame, out_path: str, checkpoint: str, delay: str = "1 second",
                      disorder: str = "6 hours", available_now: bool = True,
                      state_partitions: int | None = None, shards: int = 1024) -> StreamingQuery:
    """Append an alert whenever a sensor's temperature rises and does not fall for ``delay``."""
    delay_us = to_micros(delay)
    rows = (readings.where(F.col("temperature").isNotNull()).select("sensor_id", "ts", "reading_id", "temperature")
            .withWatermark("ts", disorder))
    found = ordered_process(rows, "sensor_id", ["ts", "reading_id"], lambda key: LiveRiseAlarm(key, delay_us),
                            "sensor_id string, alert_us long, rise_reading_id long", shards)
    alerts = found.select("sensor_id", F.timestamp_micros("alert_us").alias("alert_ts"), "rise_reading_id")
    return _append(alerts, out_path, checkpoint, available_now, state_partitions)


class Gate:
    """A sensor's gate: open or shut, with the closings still to come."""

    def __init__(self, key):
        self.sensor, self.is_open, self.closings = key[0], False, []

    def expire(self, until: int) -> list[tuple]:
        if self.closings and self.closings[0] <= until:
            self.is_open, self.closings = False, [t for t in self.closings if t > until]
        return []

    def process(self, rows) -> list[tuple]:
        out = []
        for ts, row_id, open_us, temperature in zip(*(rows[c].tolist() for c in
                                                      ("ts", "row_id", "open_us", "temperature"))):
            self.expire(ts)
            if open_us is not None:
                self.is_open, self.closings = True, sorted([*self.closings, ts + open_us])
            elif self.is_open:
                out.append((row_id, self.sensor, ts, temperature))
        return out

    def deadline(self) -> int | None:
        return self.closings[0] if self.closings else None


def switch_gate_stream(readings: DataFrame, switches: DataFrame, out_path: str, checkpoint: str,
                       disorder: str = "6 hours", available_now: bool = True,
                       state_partitions: int | None = None, shards: int = 1024) -> StreamingQuery:
    """Append the readings that meet their sensor's gate open. Temperatures travel
    as text, which keeps null apart from NaN."""
    passing = readings.withWatermark("ts", disorder).select(
        "sensor_id", "ts", F.lit(1).alias("kind"), F.col("reading_id").alias("row_id"),
        F.lit(None).cast("long").alias("open_us"), F.col("temperature").cast("string").alias("temperature"))
    openings = switches.withWatermark("ts", disorder).where(F.col("duration_ms") > 0).select(
        "sensor_id", "ts", F.lit(0).alias("kind"), F.col("switch_id").alias("row_id"),
        (F.col("duration_ms") * 1000).alias("open_us"), F.lit(None).cast("string").alias("temperature"))
    passed = ordered_process(passing.unionByName(openings), "sensor_id", ["ts", "kind", "row_id"], Gate,
                             "reading_id long, sensor_id string, us long, temperature string", shards)
    out = passed.select("reading_id", "sensor_id", F.timestamp_micros("us").alias("ts"),
                        F.col("temperature").cast("double").alias("temperature"))
    return _append(out, out_path, checkpoint, available_now, state_partitions)


class SmokeWatch:
    """The fleet's smoke level as one group of readings sees it."""

    def __init__(self, key):
        self.level_id, self.level = None, "LOW"

    def process(self, rows) -> list[tuple]:
        out = []
        for ts, row_id, sensor, temperature, level in zip(*(rows[c].tolist() for c in
                                                            ("ts", "row_id", "sensor_id", "temperature", "level"))):
            if level is not None:
                self.level_id, self.level = row_id, level
            elif self.level == "HIGH":
                out.append((row_id, sensor, ts, temperature, self.level_id))
        return out

    def deadline(self) -> int | None:
        return None

    def expire(self, until: int) -> list[tuple]:
        return []


def smoke_alert_stream(readings: DataFrame, levels: DataFrame, out_path: str, checkpoint: str, above: float = 10.0,
                       disorder: str = "6 hours", available_now: bool = True,
                       state_partitions: int | None = None, shards: int = 1024) -> StreamingQuery:
    """Append the readings warmer than ``above`` while the smoke level in force for
    the whole fleet is HIGH.

    Readings are dealt evenly over ``shards`` groups, whatever their sensor, and
    every group gets a copy of each control row. Control rows are few; a group
    keeps only the last.
    """
    warm = (readings.where(F.col("temperature") > above).withWatermark("ts", disorder)
            .select(F.pmod(F.xxhash64("reading_id"), F.lit(shards)).alias("part"), "ts", F.lit(1).alias("kind"),
                    F.col("reading_id").alias("row_id"), "sensor_id", F.col("temperature").cast("string").alias("temperature"),
                    F.lit(None).cast("string").alias("level")))
    controls = levels.withWatermark("ts", disorder).select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("part"), "ts", F.lit(0).alias("kind"),
        F.col("level_id").alias("row_id"), F.lit(None).cast("string").alias("sensor_id"),
        F.lit(None).cast("string").alias("temperature"), F.col("smoke_level").alias("level"))
    found = ordered_process(warm.unionByName(controls), "part", ["ts", "kind", "row_id"], SmokeWatch,
                            "reading_id long, sensor_id string, us long, temperature string, level_id long", shards)
    alerts = found.select("reading_id", "sensor_id", F.timestamp_micros("us").alias("ts"),
                          F.col("temperature").cast("double").alias("temperature"), "level_id")
    return _append(alerts, out_path, checkpoint, available_now, state_partitions)
