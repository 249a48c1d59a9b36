import pytest

from eventlens.plans import sequences
from tests.sqlcheck import assert_same, duck_result

CASES = [
    (sequences.failed_login_burst, sequences.FAILED_LOGIN_BURST_SQL),
    (sequences.failed_login_ip_top, sequences.FAILED_LOGIN_IP_TOP_SQL),
    (sequences.order_timeout_pattern, sequences.ORDER_TIMEOUT_PATTERN_SQL),
    (sequences.order_timeout_state, sequences.ORDER_TIMEOUT_STATE_SQL),
    (sequences.tumbling_window_join, sequences.TUMBLING_WINDOW_JOIN_SQL),
    (sequences.interval_join, sequences.INTERVAL_JOIN_SQL),
    (sequences.marketing_by_channel, sequences.MARKETING_BY_CHANNEL_SQL),
    (sequences.flat_map_replicate, sequences.FLAT_MAP_REPLICATE_SQL),
    (sequences.order_payment_health_hourly, sequences.ORDER_PAYMENT_HEALTH_HOURLY_SQL),
    (sequences.channel_conversion_daily, sequences.CHANNEL_CONVERSION_DAILY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["small", "odd", "medium"])
def test_matches_sql(spark, request, scale, job, sql):
    folder = request.getfixturevalue(scale)
    assert_same(job(spark, folder), folder, sql)


def reconcile_by_hand(folder, tol=5_000_000):
    rows = duck_result(folder, """
        SELECT order_id, epoch_us(ts) AS ts, 0 AS side, event_id AS row_id FROM order_events WHERE event_type = 'pay'
        UNION ALL SELECT order_id, epoch_us(ts), 1, pay_id FROM payments
        ORDER BY order_id, ts, side, row_id""")
    out = []
    for order, g in rows.groupby("order_id", sort=False):
        slots = [None, None]

        def unmatched(s, rid):
            return (order, rid, None, "unmatched_order") if s == 0 else (order, None, rid, "unmatched_payment")
        for ts, side, rid in zip(g.ts, g.side, g.row_id):
            ts, side, rid = int(ts), int(side), int(rid)
            for s in (0, 1):
                if slots[s] is not None and ts - slots[s][1] > tol:
                    out.append(unmatched(s, slots[s][0]))
                    slots[s] = None
            if slots[1 - side] is not None:
                o = slots[1 - side][0]
                out.append((order, rid, o, "matched") if side == 0 else (order, o, rid, "matched"))
                slots[1 - side] = None
            else:
                if slots[side] is not None:
                    out.append(unmatched(side, slots[side][0]))
                slots[side] = (rid, ts)
        for s in (0, 1):
            if slots[s] is not None:
                out.append(unmatched(s, slots[s][0]))
    return sorted(out, key=str)


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_reconcile_matches_sequential_model(spark, request, scale):
    folder = request.getfixturevalue(scale)
    got = [(r.order_id, r.order_event_id, r.pay_id, r.status)
           for r in sequences.reconcile_payments(spark, folder).collect()]
    assert sorted(got, key=str) == reconcile_by_hand(folder)
    total = duck_result(folder, "SELECT (SELECT count(*) FROM order_events WHERE event_type='pay') "
                                "+ (SELECT count(*) FROM payments) AS n").n[0]
    assert sum(2 if s == "matched" else 1 for *_, s in got) == total
