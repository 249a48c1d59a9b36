"""Small hand-made inputs with their expected outputs, derived by hand."""

import pandas as pd

from eventlens.plans import sensors, sequences
from tests.tables import at, write_tables


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def logins(rows):
    return pd.DataFrame(rows, columns=["event_id", "user_id", "ip", "event_type", "ts"])


def test_three_failures_match_once(spark):
    folder = write_tables(login_events=logins([
        (1, "user_1", "10.0.0.1", "fail", at(2)), (2, "user_1", "10.0.0.2", "fail", at(3)),
        (3, "user_1", "10.0.0.3", "fail", at(4)), (4, "user_2", "10.0.0.4", "success", at(5))]))
    got = _rows(sequences.failed_login_burst(spark, folder), "user_id", "first_event_id", "ip_1", "ip_2", "ip_3")
    assert got == [("user_1", 1, "10.0.0.1", "10.0.0.2", "10.0.0.3")]


def test_four_failures_overlap_and_a_success_breaks(spark):
    folder = write_tables(login_events=logins([
        (1, "u", None, "fail", at(1)), (2, "u", "a", "fail", at(2)), (3, "u", "b", "fail", at(3)),
        (4, "u", "c", "fail", at(4)),
        (5, "v", "a", "fail", at(1)), (6, "v", "a", "success", at(2)), (7, "v", "a", "fail", at(3)),
        (8, "v", "a", "fail", at(4)),
        # the third failure exactly five seconds after the first is too late
        (9, "w", "a", "fail", at(10)), (10, "w", "a", "fail", at(12)), (11, "w", "a", "fail", at(15))]))
    got = _rows(sequences.failed_login_burst(spark, folder), "user_id", "first_event_id", "ip_1")
    assert got == [("u", 1, None), ("u", 2, "a")]


def test_burst_across_an_hour_boundary(spark):
    folder = write_tables(login_events=logins([
        (1, "u", "a", "fail", at(3598)), (2, "u", "b", "fail", at(3599.5)), (3, "u", "c", "fail", at(3601))]))
    assert _rows(sequences.failed_login_burst(spark, folder), "first_event_id") == [(1,)]


def orders(rows):
    return pd.DataFrame(rows, columns=["event_id", "order_id", "event_type", "ts"])


def test_order_pattern_matched_and_timeout(spark):
    folder = write_tables(order_events=orders([
        (1, "1", "create", at(2)), (2, "2", "create", at(3)), (3, "1", "pay", at(4)), (4, "2", "pay", at(10))]))
    got = _rows(sequences.order_timeout_pattern(spark, folder), "order_id", "status", "deadline", "pay_event_id")
    assert got == [("1", "matched", at(7).to_pydatetime().replace(tzinfo=None), 3),
                   ("2", "timeout", at(8).to_pydatetime().replace(tzinfo=None), None)]


def test_two_creates_in_a_row_vanish(spark):
    folder = write_tables(order_events=orders([
        (1, "1", "create", at(2)), (2, "1", "create", at(3)), (3, "1", "pay", at(4))]))
    got = _rows(sequences.order_timeout_pattern(spark, folder), "create_event_id", "status")
    assert got == [(2, "matched")]


def test_order_state_paid_late_and_unpaid(spark):
    folder = write_tables(order_events=orders([
        (1, "1", "create", at(2)), (2, "2", "create", at(3)), (3, "1", "pay", at(4)), (4, "2", "pay", at(10)),
        (5, "3", "create", at(11)), (6, "4", "pay", at(1)), (7, "4", "create", at(20))]))
    got = _rows(sequences.order_timeout_state(spark, folder), "order_id", "status")
    assert got == [("1", "paid"), ("2", "paid_late"), ("3", "unpaid"), ("4", "paid")]


def test_reconcile_golden(spark):
    folder = write_tables(
        order_events=orders([(1, "1", "pay", at(1)), (2, "2", "pay", at(2))]),
        payments=pd.DataFrame([(10, "1", "card", at(3)), (11, "3", "card", at(4))],
                              columns=["pay_id", "order_id", "channel", "ts"]))
    got = sorted(_rows(sequences.reconcile_payments(spark, folder), "order_id", "status"))
    assert got == [("1", "matched"), ("2", "unmatched_order"), ("3", "unmatched_payment")]


def test_interval_join_golden(spark):
    events = pd.DataFrame([
        (1, "u", "CLICK", None, at(600)), (2, "u", "CLICK", None, at(960)),
        (3, "u", "BROWSE", None, at(300)), (4, "u", "BROWSE", None, at(360))],
        columns=["event_id", "user_id", "behavior", "channel", "ts"])
    got = _rows(sequences.interval_join(spark, write_tables(marketing_events=events)),
                "click_event_id", "browse_event_id")
    assert got == [(1, 3), (1, 4), (2, 4)]


def readings(rows):
    return pd.DataFrame([(i, s, at(t), temp, at(t)) for i, s, t, temp in rows],
                        columns=["reading_id", "sensor_id", "ts", "temperature", "ingest_ts"])


def test_rise_alert_plateau_zero_and_repeat(spark):
    folder = write_tables(sensor_readings=readings([
        (1, "s", 0.0, 0.0), (2, "s", 0.5, 1.0),   # rise: alarm at 1.5
        (3, "s", 1.0, 1.0),                       # plateau changes nothing
        (4, "s", 1.5, 2.0),                       # at the alarm time: handled first, still rising
        (5, "s", 2.0, 3.0),                       # alarm 1.5 fires first; this rise arms 3.0
        (6, "s", 2.9, 2.5),                       # fall cancels
        (7, "s", 10.0, -1.0)]))
    got = _rows(sensors.temperature_rise_alert(spark, folder), "rise_reading_id", "alert_ts")
    assert got == [(2, at(1.5).to_pydatetime().replace(tzinfo=None))]


def test_periodic_count_tie_at_timer(spark):
    folder = write_tables(sensor_readings=readings([
        (1, "s", 0.0, None), (2, "s", 10.0, 1.0), (3, "s", 10.5, 1.0), (4, "s", 30.0, 1.0)]))
    got = _rows(sensors.periodic_cumulative_count(spark, folder), "fire_ts", "reading_count")
    naive = [at(t).to_pydatetime().replace(tzinfo=None) for t in (10, 20.5, 40)]
    assert got == [(naive[0], 2), (naive[1], 3), (naive[2], 4)]


def test_switch_gate_overlap_and_ties(spark):
    switches = pd.DataFrame([(1, "s", at(0), 10_000), (2, "s", at(5), 100_000), (3, "s", at(200), 0),
                             (4, "s", at(300), None)],
                            columns=["switch_id", "sensor_id", "ts", "duration_ms"]).astype({"duration_ms": "Int64"})
    folder = write_tables(sensor_switches=switches, sensor_readings=readings([
        (1, "s", 0.0, 1.0),    # opening at the same time comes first: passes
        (2, "s", 7.0, 1.0),    # open
        (3, "s", 10.0, 1.0),   # the first closing shuts the gate at 10 s, before the reading
        (4, "s", 50.0, 1.0),   # still shut although switch 2 runs until 105 s
        (5, "s", 200.0, 1.0), (6, "t", 7.0, 1.0)]))
    assert _rows(sensors.sensor_switch_gate(spark, folder), "reading_id") == [(1,), (2,)]


def test_smoke_level_in_force(spark):
    levels = pd.DataFrame([(1, at(10), "HIGH"), (2, at(20), "LOW"), (3, at(20), "HIGH")],
                          columns=["level_id", "ts", "smoke_level"])
    folder = write_tables(smoke_levels=levels, sensor_readings=readings([
        (1, "s", 5.0, 50.0),   # before any control row: LOW
        (2, "s", 10.0, 50.0),  # a control row applies at its own time
        (3, "s", 15.0, 5.0),   # not warm enough
        (4, "s", 25.0, 11.0)]))  # the larger level id wins at equal times
    assert _rows(sensors.smoke_control_alert(spark, folder), "reading_id", "level_id") == [(2, 1), (4, 3)]


def test_busy_sensor_matches_sequential_model(spark):
    import random

    from tests.test_sensors import _periodic_counts_by_hand, _rise_alarms_by_hand
    rng = random.Random(7)
    rows, t = [], 0.0
    for i in range(400):  # one busy sensor, with bursts and gaps, made up for the test
        t = round(t + rng.choice([0.3, 0.3, 0.7, 1.5, 12.0]), 3)
        rows.append((i, "hot", t, round(rng.uniform(-2, 2), 1)))
    rows += [(1000 + i, s, 5.0 * i, float(i % 3)) for i in range(4) for s in ("a", "b")]
    folder = write_tables(sensor_readings=readings(rows))

    def micros(x):
        return int(pd.Timestamp(x).value // 1000)
    got = sorted((r.sensor_id, micros(r.alert_ts), r.rise_reading_id)
                 for r in sensors.temperature_rise_alert(spark, folder).collect())
    assert got == _rise_alarms_by_hand(folder)
    got = sorted((r.sensor_id, micros(r.fire_ts), r.reading_count)
                 for r in sensors.periodic_cumulative_count(spark, folder).collect())
    assert got == _periodic_counts_by_hand(folder)
