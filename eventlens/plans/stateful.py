"""A keyed process with state and a timer: silence alerts per sensor.

Each reading (re)arms its sensor's timer ``gap`` after its event time; a later
reading of the sensor before the timer cancels it and arms a new one. A timer
that is not cancelled fires, reporting the last reading and when the sensor
fell silent. The end of input fires the pending timers. This is the general
keyed-process pattern (per-key state, timers, processing in event-time order)
applied to the readings; other handlers plug into the same operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.stateful import gap_segments, keyed_process
from eventlens.operators.windows import to_micros
from eventlens.sources.tables import read_table


class SilenceTimer:
    """One sensor's state: its last reading and the pending timer."""

    def __init__(self, key, gap_us: int):
        self.sensor = key[0]
        self.gap = gap_us
        self.last = None

    def process(self, rows) -> list[tuple]:
        out = []
        for ts, rid in zip(rows["ts"].tolist(), rows["reading_id"].tolist()):
            if self.last is not None and self.last[0] + self.gap < ts:
                out.append((self.sensor, self.last[1], self.last[0], self.last[0] + self.gap))
            self.last = (ts, rid)
        return out

    def finish(self) -> list[tuple]:
        if self.last is None:
            return []
        return [(self.sensor, self.last[1], self.last[0], self.last[0] + self.gap)]


def silence_alerts(spark: SparkSession, folder: str, gap="10 seconds") -> DataFrame:
    """Per sensor, every time it sent nothing for ``gap`` after a reading.

    A sensor's readings are cut after every silence, where the timer's state
    starts afresh, and the stretches are processed independently.
    """
    gap_us = to_micros(gap)
    readings = read_table(spark, folder, "sensor_readings", "reading_id", "sensor_id", "ts")
    stretches = gap_segments(readings, ["sensor_id"], ["ts", "reading_id"], "ts", gap)
    fired = keyed_process(stretches, ["sensor_id", "segment"], ["ts", "reading_id"],
                          lambda key: SilenceTimer(key, gap_us),
                          "sensor_id string, last_reading_id long, silent_us long, alert_us long",
                          time_cols=["ts"])
    return fired.select("sensor_id", "last_reading_id",
                        F.timestamp_micros("silent_us").alias("silent_since"),
                        F.timestamp_micros("alert_us").alias("alert_ts"))


SILENCE_ALERTS_SQL = """
SELECT sensor_id, reading_id AS last_reading_id, ts AS silent_since, ts + INTERVAL 10 SECOND AS alert_ts
FROM (SELECT sensor_id, reading_id, ts, lead(ts) OVER (PARTITION BY sensor_id ORDER BY ts, reading_id) AS next_ts
      FROM sensor_readings) AS t
WHERE next_ts IS NULL OR next_ts > ts + INTERVAL 10 SECOND
"""
