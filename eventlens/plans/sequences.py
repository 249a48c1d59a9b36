"""Sequence detection and joins over logins, orders, payments and app events.

* ``login_events``: failed-login bursts and the most attacked addresses.
* ``order_events`` (``create`` / ``pay``) and the provider's ``payments``:
  payment timeouts, reconciliation and window joins.
* ``marketing_events``: click/browse interval join, channel counts, replication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.patterns import match_steps, with_next_rows
from eventlens.operators.ranking import top_n
from eventlens.operators.routing import split_routes
from eventlens.operators.stateful import gap_segments, keyed_process
from eventlens.operators.windows import floor_to, long_lit, sliding_aggregate, to_micros
from eventlens.sources.tables import read_table


# --- logins -------------------------------------------------------------------

def failed_login_burst(spark: SparkSession, folder: str, within="5 seconds") -> DataFrame:
    """Three adjacent failed logins of one user with the third less than
    ``within`` after the first; overlapping matches all count."""
    logins = read_table(spark, folder, "login_events", "event_id", "user_id", "ip", "event_type", "ts")
    matched = match_steps(logins, ["user_id"], "ts", "event_id", [F.col("event_type") == "fail"] * 3, within, ["ip"])
    return matched.select("user_id", F.col("event_id").alias("first_event_id"),
                          F.col("ts").alias("first_ts"), F.col("next_2.ts").alias("last_ts"),
                          F.col("ip").alias("ip_1"), F.col("next_1.ip").alias("ip_2"),
                          F.col("next_2.ip").alias("ip_3"))


def failed_login_ip_top(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """Per UTC day, the ``n`` addresses with the most failed logins."""
    fails = (read_table(spark, folder, "login_events", "ip", "event_type", "ts")
             .where((F.col("event_type") == "fail") & F.col("ip").isNotNull()))
    counted = (fails.groupBy(floor_to("ts", "1 day").alias("day_start"), "ip")
               .agg(F.count(F.lit(1)).alias("fail_count")))
    ranked = top_n(counted, ["day_start"], [F.col("fail_count").desc(), F.col("ip")], n)
    return ranked.select("day_start", "rank_no", "ip", "fail_count")


# --- orders and payments -----------------------------------------------------------

def order_timeout_routes(spark: SparkSession, folder: str, within="5 seconds") -> DataFrame:
    """Each ``create`` directly followed by its ``pay`` before the deadline is
    ``matched``; one followed by nothing before the deadline is ``timeout``;
    one followed first by another ``create`` vanishes."""
    events = read_table(spark, folder, "order_events", "event_id", "order_id", "event_type", "ts")
    nexts = with_next_rows(events, ["order_id"], "ts", "event_id", 1, within,
                           ["event_type", "ts", "event_id"])
    creates = nexts.where(F.col("event_type") == "create")
    deadline = F.timestamp_micros(F.unix_micros("ts") + long_lit(to_micros(within)))
    in_time = F.col("next_1").isNotNull() & (F.col("next_1.ts") < deadline)
    status = (F.when(in_time & (F.col("next_1.event_type") == "pay"), F.lit("matched"))
              .when(in_time & (F.col("next_1.event_type") == "create"), F.lit(None))
              .otherwise(F.lit("timeout")))
    decided = creates.select(
        "order_id", F.col("event_id").alias("create_event_id"), F.col("ts").alias("create_ts"),
        deadline.alias("deadline"), status.alias("status"),
        F.when(status == "matched", F.col("next_1.event_id")).alias("pay_event_id"),
        F.when(status == "matched", F.col("next_1.ts")).alias("pay_ts")).where(F.col("status").isNotNull())
    return split_routes(decided, [("matched", F.col("status") == "matched"),
                                  ("timeout", F.col("status") == "timeout")])


def order_timeout_pattern(spark: SparkSession, folder: str, within="5 seconds") -> DataFrame:
    """Matched and timed-out order creations (both outputs, tagged by ``status``);
    the timed-out ones form the side output."""
    return order_timeout_routes(spark, folder, within).drop("route")


def order_status(events: DataFrame, within="5 seconds") -> DataFrame:
    """Per created order: earliest create and pay times and the payment status."""
    per_order = events.groupBy("order_id").agg(
        F.min(F.when(F.col("event_type") == "create", F.col("ts"))).alias("create_ts"),
        F.min(F.when(F.col("event_type") == "pay", F.col("ts"))).alias("pay_ts"))
    deadline_us = F.unix_micros("create_ts") + long_lit(to_micros(within))
    status = (F.when(F.col("pay_ts").isNull(), F.lit("unpaid"))
              .when(F.unix_micros("pay_ts") <= deadline_us, F.lit("paid"))
              .otherwise(F.lit("paid_late")))
    return (per_order.where(F.col("create_ts").isNotNull())
            .select("order_id", "create_ts", "pay_ts", status.alias("status")))


def order_timeout_state(spark: SparkSession, folder: str, within="5 seconds") -> DataFrame:
    """Every created order as ``paid`` (within the limit, payment may come
    first), ``paid_late`` or ``unpaid``."""
    events = read_table(spark, folder, "order_events", "order_id", "event_type", "ts")
    return order_status(events, within)


def _shop_and_provider(spark: SparkSession, folder: str) -> DataFrame:
    shop = (read_table(spark, folder, "order_events", "event_id", "order_id", "event_type", "ts")
            .where(F.col("event_type") == "pay")
            .select("order_id", "ts", F.lit(0).alias("side"), F.col("event_id").alias("row_id")))
    provider = read_table(spark, folder, "payments", "pay_id", "order_id", "ts").select(
        "order_id", "ts", F.lit(1).alias("side"), F.col("pay_id").alias("row_id"))
    return shop.unionByName(provider)


class Reconciler:
    """One order's matcher: one waiting slot per side; a row matches the other
    side's waiting row within the tolerance, else waits, displacing its side's
    earlier waiting row."""

    def __init__(self, key, tolerance_us: int):
        self.order = key[0]
        self.tolerance = tolerance_us
        self.slots = [None, None]

    def _unmatched(self, side, row_id):
        return (self.order, row_id, None, "unmatched_order") if side == 0 else \
               (self.order, None, row_id, "unmatched_payment")

    def expire(self, until: int) -> list[tuple]:
        """Give up waiting rows that no row from ``until`` on can match."""
        out = []
        for s, waiting in enumerate(self.slots):
            if waiting is not None and until - waiting[1] > self.tolerance:
                out.append(self._unmatched(s, waiting[0]))
                self.slots[s] = None
        return out

    def deadline(self) -> int | None:
        return min((w[1] + self.tolerance for w in self.slots if w is not None), default=None)

    def process(self, rows) -> list[tuple]:
        out = []
        for ts, side, row_id in zip(rows["ts"].tolist(), rows["side"].tolist(), rows["row_id"].tolist()):
            out += self.expire(ts)
            other = self.slots[1 - side]
            if other is not None:
                shop_id, pay_id = (row_id, other[0]) if side == 0 else (other[0], row_id)
                out.append((self.order, shop_id, pay_id, "matched"))
                self.slots[1 - side] = None
            else:
                if self.slots[side] is not None:
                    out.append(self._unmatched(side, self.slots[side][0]))
                self.slots[side] = (row_id, ts)
        return out

    def finish(self) -> list[tuple]:
        return [self._unmatched(s, w[0]) for s, w in enumerate(self.slots) if w is not None]


def reconcile_payments(spark: SparkSession, folder: str, tolerance="5 seconds") -> DataFrame:
    """Shop payment events paired one to one with provider payments within the
    tolerance; the rest reported as ``unmatched_order`` / ``unmatched_payment``.

    An order's rows are cut after every gap longer than the tolerance, where
    every waiting row has expired, and the stretches are matched independently.
    """
    tol = to_micros(tolerance)
    order = ["ts", "side", "row_id"]
    stretches = gap_segments(_shop_and_provider(spark, folder), ["order_id"], order, "ts", tolerance)
    return keyed_process(stretches, ["order_id", "segment"], order,
                         lambda key: Reconciler(key, tol),
                         "order_id string, order_event_id long, pay_id long, status string",
                         time_cols=["ts"])


def tumbling_window_join(spark: SparkSession, folder: str, size="5 seconds") -> DataFrame:
    """Shop payment events and provider payments of the same order in the same window."""
    shop = (read_table(spark, folder, "order_events", "event_id", "order_id", "event_type", "ts")
            .where(F.col("event_type") == "pay")
            .select("order_id", floor_to("ts", size).alias("window_start"),
                    F.col("event_id").alias("order_event_id")))
    provider = read_table(spark, folder, "payments", "pay_id", "order_id", "ts").select(
        "order_id", floor_to("ts", size).alias("window_start"), "pay_id")
    return shop.join(provider, ["order_id", "window_start"]).select(
        "order_id", "window_start", "order_event_id", "pay_id")


# --- app events ---------------------------------------------------------------------

def interval_join(spark: SparkSession, folder: str, lower="10 minutes") -> DataFrame:
    """Each click paired with the same user's browses from ``lower`` before it up
    to it, both ends included.

    Rows are bucketed by time (one bucket per ``lower``) and a click looks in
    its own and the previous bucket, so the join key is (user, bucket): a busy
    user's pairs are spread over many tasks and each pair is found once.
    """
    span = to_micros(lower)
    events = read_table(spark, folder, "marketing_events", "event_id", "user_id", "behavior", "ts")
    bucket = F.floor(F.unix_micros("ts") / F.lit(span)).cast("long")
    clicks = (events.where(F.col("behavior") == "CLICK")
              .select("user_id", F.col("event_id").alias("click_event_id"), F.col("ts").alias("click_ts"),
                      F.explode(F.array(bucket - 1, bucket)).alias("_bucket")))
    browses = (events.where(F.col("behavior") == "BROWSE")
               .select("user_id", F.col("event_id").alias("browse_event_id"),
                       F.col("ts").alias("browse_ts"), bucket.alias("_bucket")))
    pairs = clicks.join(browses, ["user_id", "_bucket"]).where(
        (F.unix_micros("browse_ts") >= F.unix_micros("click_ts") - long_lit(span))
        & (F.col("browse_ts") <= F.col("click_ts")))
    return pairs.select("user_id", "click_event_id", "click_ts", "browse_event_id", "browse_ts")


def marketing_by_channel(spark: SparkSession, folder: str, size="5 seconds", slide="1 second") -> DataFrame:
    """App-store events per channel and behaviour in sliding windows, without uninstalls."""
    events = (read_table(spark, folder, "marketing_events", "behavior", "channel", "ts")
              .where(F.col("behavior") != "UNINSTALL"))
    return sliding_aggregate(events, ["channel", "behavior"], "ts", size, slide,
                             [("event_count", "count", None)])


def flat_map_replicate(spark: SparkSession, folder: str) -> DataFrame:
    """Each BROWSE event once, each CLICK event twice, others never."""
    events = read_table(spark, folder, "marketing_events", "event_id", "behavior")
    copies = F.when(F.col("behavior") == "CLICK", 2).otherwise(1)
    return (events.where(F.col("behavior").isin("BROWSE", "CLICK"))
            .select("event_id", "behavior", F.explode(F.sequence(F.lit(1), copies)).alias("copy_no")))


# Reference SQL (DuckDB).
FAILED_LOGIN_BURST_SQL = """
WITH seq AS (
  SELECT user_id, event_id, ts, ip, event_type,
         lead(event_type, 1) OVER w AS t1, lead(event_type, 2) OVER w AS t2,
         lead(ip, 1) OVER w AS ip2, lead(ip, 2) OVER w AS ip3, lead(ts, 2) OVER w AS ts3
  FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id))
SELECT user_id, event_id AS first_event_id, ts AS first_ts, ts3 AS last_ts, ip AS ip_1, ip2 AS ip_2, ip3 AS ip_3
FROM seq WHERE event_type = 'fail' AND t1 = 'fail' AND t2 = 'fail' AND ts3 - ts < INTERVAL 5 SECOND
"""

FAILED_LOGIN_IP_TOP_SQL = """
WITH counted AS (
  SELECT make_timestamp((epoch_us(ts) // 86400000000) * 86400000000) AS day_start, ip, count(*) AS fail_count
  FROM login_events WHERE event_type = 'fail' AND ip IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY day_start ORDER BY fail_count DESC, ip) AS rn FROM counted)
SELECT day_start, CAST(rn AS INTEGER) AS rank_no, ip, fail_count FROM ranked WHERE rn <= 3
"""

ORDER_TIMEOUT_PATTERN_SQL = """
WITH seq AS (
  SELECT order_id, event_id, event_type, ts, ts + INTERVAL 5 SECOND AS deadline,
         lead(event_type) OVER w AS next_type, lead(ts) OVER w AS next_ts, lead(event_id) OVER w AS next_id
  FROM order_events WINDOW w AS (PARTITION BY order_id ORDER BY ts, event_id)),
decided AS (
  SELECT *, CASE WHEN next_ts < deadline AND next_type = 'pay' THEN 'matched'
                 WHEN next_ts < deadline AND next_type = 'create' THEN NULL
                 ELSE 'timeout' END AS status
  FROM seq WHERE event_type = 'create')
SELECT order_id, event_id AS create_event_id, ts AS create_ts, deadline, status,
       CASE WHEN status = 'matched' THEN next_id END AS pay_event_id,
       CASE WHEN status = 'matched' THEN next_ts END AS pay_ts
FROM decided WHERE status IS NOT NULL
"""

ORDER_TIMEOUT_STATE_SQL = """
WITH per_order AS (
  SELECT order_id, min(ts) FILTER (WHERE event_type = 'create') AS create_ts,
         min(ts) FILTER (WHERE event_type = 'pay') AS pay_ts
  FROM order_events GROUP BY order_id)
SELECT order_id, create_ts, pay_ts,
       CASE WHEN pay_ts IS NULL THEN 'unpaid'
            WHEN pay_ts <= create_ts + INTERVAL 5 SECOND THEN 'paid' ELSE 'paid_late' END AS status
FROM per_order WHERE create_ts IS NOT NULL
"""

TUMBLING_WINDOW_JOIN_SQL = """
SELECT o.order_id, make_timestamp((epoch_us(o.ts) // 5000000) * 5000000) AS window_start,
       o.event_id AS order_event_id, p.pay_id
FROM order_events o JOIN payments p
  ON o.order_id = p.order_id AND epoch_us(o.ts) // 5000000 = epoch_us(p.ts) // 5000000
WHERE o.event_type = 'pay'
"""

INTERVAL_JOIN_SQL = """
SELECT c.user_id, c.event_id AS click_event_id, c.ts AS click_ts, b.event_id AS browse_event_id, b.ts AS browse_ts
FROM marketing_events c JOIN marketing_events b
  ON c.user_id = b.user_id AND b.ts BETWEEN c.ts - INTERVAL 10 MINUTE AND c.ts
WHERE c.behavior = 'CLICK' AND b.behavior = 'BROWSE'
"""

MARKETING_BY_CHANNEL_SQL = """
SELECT channel, behavior, make_timestamp((epoch_us(ts) // 1000000 - k) * 1000000) AS window_start,
       make_timestamp((epoch_us(ts) // 1000000 - k + 5) * 1000000) AS window_end, count(*) AS event_count
FROM marketing_events CROSS JOIN range(0, 5) AS r(k)
WHERE behavior <> 'UNINSTALL' GROUP BY ALL
"""

FLAT_MAP_REPLICATE_SQL = """
SELECT event_id, behavior, CAST(c AS INTEGER) AS copy_no
FROM marketing_events CROSS JOIN range(1, 3) AS r(c)
WHERE behavior = 'BROWSE' AND c = 1 OR behavior = 'CLICK'
"""


def order_payment_health_hourly(spark: SparkSession, folder: str, within="5 seconds") -> DataFrame:
    """Per UTC hour of creation: orders created, paid in time, paid late and unpaid.

    A dashboard of payment health built on the per-order status; counts per
    hour are partial aggregates, so a busy hour never waits in one task.
    """
    status = order_timeout_state(spark, folder, within)
    return (status.groupBy(floor_to("create_ts", "1 hour").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("created_count"),
                 F.count_if(F.col("status") == "paid").alias("paid_count"),
                 F.count_if(F.col("status") == "paid_late").alias("paid_late_count"),
                 F.count_if(F.col("status") == "unpaid").alias("unpaid_count")))


ORDER_PAYMENT_HEALTH_HOURLY_SQL = f"""
WITH status AS ({ORDER_TIMEOUT_STATE_SQL})
SELECT make_timestamp((epoch_us(create_ts) // 3600000000) * 3600000000) AS window_start,
       count(*) AS created_count, count(*) FILTER (WHERE status = 'paid') AS paid_count,
       count(*) FILTER (WHERE status = 'paid_late') AS paid_late_count,
       count(*) FILTER (WHERE status = 'unpaid') AS unpaid_count
FROM status GROUP BY ALL
"""


CHANNEL_STEPS = ("BROWSE", "CLICK", "DOWNLOAD", "INSTALL")


def channel_conversion_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per app-store channel and UTC day, the distinct users reaching each step
    of the funnel (browse, click, download, install); null channels count
    together. Compares channels by users rather than raw event counts."""
    events = (read_table(spark, folder, "marketing_events", "user_id", "behavior", "channel", "ts")
              .where(F.col("behavior").isin(*CHANNEL_STEPS)))
    steps = [F.count_distinct(F.when(F.col("behavior") == s, F.col("user_id"))).alias(f"{s.lower()}_users")
             for s in CHANNEL_STEPS]
    return events.groupBy("channel", floor_to("ts", "1 day").alias("day_start")).agg(*steps)


CHANNEL_CONVERSION_DAILY_SQL = """
SELECT channel, make_timestamp((epoch_us(ts) // 86400000000) * 86400000000) AS day_start,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'BROWSE') AS browse_users,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'CLICK') AS click_users,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'DOWNLOAD') AS download_users,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'INSTALL') AS install_users
FROM marketing_events WHERE behavior IN ('BROWSE', 'CLICK', 'DOWNLOAD', 'INSTALL') GROUP BY ALL
"""
