import re
from datetime import datetime, timedelta
from statistics import mean, stdev

import pytest

from eventlens.operators.graphs import linked_groups
from eventlens.plans import journeys
from eventlens.sources.tables import SCHEMAS
from tests.sqlcheck import assert_same, duck_result

CASES = [
    (journeys.user_visit_sessions, journeys.USER_VISIT_SESSIONS_SQL),
    (journeys.next_viewed_items, journeys.NEXT_VIEWED_ITEMS_SQL),
    (journeys.install_attribution, journeys.INSTALL_ATTRIBUTION_SQL),
    (journeys.account_takeover_alerts, journeys.ACCOUNT_TAKEOVER_ALERTS_SQL),
    (journeys.sensor_silence_alerts, journeys.SENSOR_SILENCE_ALERTS_SQL),
    (journeys.abandoned_carts, journeys.ABANDONED_CARTS_SQL),
    (journeys.sensor_anomalies, journeys.SENSOR_ANOMALIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["small", "odd", "medium"])
def test_matches_sql(spark, request, scale, job, sql):
    folder = request.getfixturevalue(scale)
    assert assert_same(job(spark, folder), folder, sql) > 0


def test_clicks_are_not_grouped_before_they_join_their_visits(spark, small):
    plan = journeys.user_visit_sessions(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("HashAggregate(") == 6


def test_groups_of_chains_stars_and_rings(spark):
    links = ([(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 140)]
             + [(200 + i, 200 + (i + 7) % 30) for i in range(30)] + [(500, 500)])
    found = {r.node: r.group_id for r in linked_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {i: 0 for i in range(61)} | {i: 100 for i in range(100, 140)} | {i: 200 for i in range(200, 230)}
    assert found == want


@pytest.mark.parametrize("scale, least", [("small", 0), ("odd", 0), ("medium", 1)])
def test_install_paths_match_sql(spark, request, scale, least):
    folder = request.getfixturevalue(scale)
    assert assert_same(journeys.install_paths(spark, folder), folder, journeys.INSTALL_PATHS_SQL) >= least


@pytest.mark.parametrize("scale", ["small", "odd", "medium"])
def test_linked_accounts_match_a_walk_over_all_links(spark, request, scale):
    folder = request.getfixturevalue(scale)
    logins = duck_result(folder, "SELECT DISTINCT user_id, ip FROM login_events")
    users_of = logins.dropna().groupby("ip").user_id.apply(list).to_dict()
    ips_of = logins.dropna().groupby("user_id").ip.apply(list).to_dict()
    want = {}
    for start in sorted(logins.user_id.unique()):
        group, open_ = {start}, [start]
        while open_ and start not in want:
            for ip in ips_of.get(open_.pop(), []):
                fresh = {u for u in users_of.pop(ip, []) if u not in group}
                group |= fresh
                open_ += fresh
        want |= {user: (start, len(group)) for user in group if user not in want}
    found = {r.user_id: (r.group_id, r.group_size) for r in journeys.linked_accounts(spark, folder).collect()}
    assert found == want


def test_unusual_readings_need_no_sliding_frames(spark, small):
    """A frame that moves on at both ends is added up anew for every reading."""
    plan = journeys.sensor_anomalies(spark, small)._jdf.queryExecution().executedPlan().toString()
    begins = re.findall(r"specifiedwindowframe\(\w+, ([^,]+),", plan)
    assert begins and set(begins) == {"unboundedpreceding$()"}


def test_unusual_readings_of_a_busy_sensor(spark, tmp_path):
    # made-up readings: several at one time, a quiet spell, and bases that begin or end at a full ten minutes
    start = datetime(2024, 1, 1, 0, 3)
    rows = [(i, "s", start + timedelta(seconds=i // 3 * 7 + (i > 900) * 1500), float(i * i % 11) + (i % 97 == 0) * 14, None)
            for i in range(1500)]
    spark.createDataFrame(rows, SCHEMAS["sensor_readings"]).write.parquet(f"{tmp_path}/sensor_readings.parquet")
    found = {r.reading_id: r.usual_temp for r in journeys.sensor_anomalies(spark, str(tmp_path)).collect()}
    want = {}
    for reading, _, ts, temperature, _ in rows:
        base = [t for _, _, at, t, _ in rows if ts - timedelta(minutes=10) <= at < ts]
        if len(base) >= 30 and abs(temperature - mean(base)) > 3 * stdev(base):
            want[reading] = mean(base)
    assert want and found == pytest.approx(want)
