import pandas as pd
import pytest

from eventlens.plans import sensors
from eventlens.sources.tables import read_table
from tests.sqlcheck import assert_same, duck_result

CASES = [
    (sensors.map_project, sensors.MAP_PROJECT_SQL),
    (sensors.filter_rows, sensors.FILTER_ROWS_SQL),
    (sensors.table_select_filter, sensors.TABLE_SELECT_FILTER_SQL),
    (sensors.result_sink, sensors.RESULT_LINES_SQL),
    (sensors.low_temperature_side_output, sensors.LOW_TEMPERATURE_ALARMS_SQL),
    (sensors.window_min, sensors.WINDOW_MIN_SQL),
    (sensors.window_avg, sensors.WINDOW_AVG_SQL),
    (sensors.window_min_max, sensors.WINDOW_MIN_MAX_SQL),
    (sensors.sql_tumble_count, sensors.SQL_TUMBLE_COUNT_SQL),
    (sensors.sensor_hourly_summary, sensors.SENSOR_HOURLY_SUMMARY_SQL),
    (sensors.continuous_group_count, sensors.CONTINUOUS_GROUP_COUNT_SQL),
    (sensors.udaf_average, sensors.UDAF_AVERAGE_SQL),
    (sensors.table_aggregate_top2, sensors.TABLE_AGGREGATE_TOP2_SQL),
    (sensors.rolling_max, sensors.ROLLING_MAX_SQL),
    (sensors.rolling_reduce, sensors.ROLLING_REDUCE_SQL),
    (sensors.retract_changelog, sensors.RETRACT_CHANGELOG_SQL),
    (sensors.event_time_timer, sensors.EVENT_TIME_TIMER_SQL),
    (sensors.processing_time_timer, sensors.PROCESSING_TIME_TIMER_SQL),
    (sensors.smoke_control_alert, sensors.SMOKE_CONTROL_ALERT_SQL),
    (sensors.sensor_switch_gate, sensors.SENSOR_SWITCH_GATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_matches_sql(spark, request, scale, job, sql):
    folder = request.getfixturevalue(scale)
    assert_same(job(spark, folder), folder, sql, rel_tol=1e-9)


def _readings(folder):
    df = duck_result(folder, "SELECT reading_id, sensor_id, epoch_us(ts) AS ts, temperature FROM sensor_readings")
    return df.sort_values(["sensor_id", "ts", "reading_id"])


def _rise_alarms_by_hand(folder, delay=1_000_000):
    out = []
    for sensor, rows in _readings(folder).dropna(subset=["temperature"]).groupby("sensor_id"):
        prev = pending = rise = None
        for ts, temp, rid in zip(rows.ts, rows.temperature, rows.reading_id):
            if pending is not None and pending < ts:
                out.append((sensor, pending, rise))
                pending = None
            if prev is not None and temp > prev and pending is None:
                pending, rise = ts + delay, rid
            elif prev is not None and temp < prev:
                pending = None
            prev = temp
        if pending is not None:
            out.append((sensor, pending, rise))
    return sorted(out)


def _periodic_counts_by_hand(folder, period=10_000_000):
    out = []
    for sensor, rows in _readings(folder).groupby("sensor_id"):
        count, timer = 0, None
        for ts in rows.ts:
            if timer is not None and timer < ts:
                out.append((sensor, timer, count))
                timer = None
            count += 1
            if timer is None:
                timer = ts + period
        if timer is not None:
            out.append((sensor, timer, count))
    return sorted(out)


def _micros(ts):
    return int(pd.Timestamp(ts).value // 1000)


@pytest.mark.parametrize("scale", ["small", "odd", "medium"])
def test_rise_alarm_matches_sequential_model(spark, request, scale):
    folder = request.getfixturevalue(scale)
    got = sorted((r.sensor_id, _micros(r.alert_ts), r.rise_reading_id)
                 for r in sensors.temperature_rise_alert(spark, folder).collect())
    assert got == _rise_alarms_by_hand(folder)


@pytest.mark.parametrize("scale", ["small", "odd", "medium"])
def test_periodic_count_matches_sequential_model(spark, request, scale):
    folder = request.getfixturevalue(scale)
    got = sorted((r.sensor_id, _micros(r.fire_ts), r.reading_count)
                 for r in sensors.periodic_cumulative_count(spark, folder).collect())
    assert got == _periodic_counts_by_hand(folder)


def test_alert_feed_counts_per_kind(spark, small):
    feed = sensors.alert_feed(spark, small).groupBy("kind").count().collect()
    counts = {r["kind"]: r["count"] for r in feed}
    assert counts.get("low_temperature", 0) == sensors.low_temperature_side_output(spark, small).count()
    assert counts.get("rising", 0) == sensors.temperature_rise_alert(spark, small).count()
    assert counts.get("smoke", 0) == sensors.smoke_control_alert(spark, small).count()


def test_time_attributes_keeps_event_time(spark, small):
    df = sensors.time_attributes(spark, small)
    assert df.columns == ["reading_id", "sensor_id", "temperature", "event_ts", "pt"]
    assert df.count() == sensors.map_project(spark, small).count()


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_silence_alerts_match_sql(spark, request, scale):
    from eventlens.plans import stateful
    folder = request.getfixturevalue(scale)
    assert_same(stateful.silence_alerts(spark, folder), folder, stateful.SILENCE_ALERTS_SQL)


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_mean_is_callable_from_sql_on_the_column(spark, request, scale):
    folder = request.getfixturevalue(scale)
    sensors.udaf_average(spark, folder)
    read_table(spark, folder, "sensor_readings").createOrReplaceTempView("readings_for_mean")
    means = spark.sql("SELECT sensor_id, plain_mean(temperature) AS avg_temperature FROM readings_for_mean GROUP BY sensor_id")
    assert_same(means, folder, sensors.UDAF_AVERAGE_SQL)
