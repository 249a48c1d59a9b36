"""What users and sensors do next: visits, following views, credited and direct
installs, forgotten carts, guessed passwords, linked accounts, silences and
unusual readings.

Most of these look at neighbouring rows of one user or sensor. None gives a busy
user's rows to one task: rows are summed up per short time pane first, or read
with the chunked and bucketed operators of ``operators.patterns`` and
``operators.scan``. Each ``*_SQL`` constant states the same result in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from eventlens.operators.graphs import linked_groups
from eventlens.operators.patterns import match_steps, with_next_rows
from eventlens.operators.ranking import top_n
from eventlens.operators.scan import prefix_scan
from eventlens.operators.windows import add_time, long_lit, to_micros
from eventlens.sources.tables import click_log, page_views, read_table


def user_visit_sessions(spark: SparkSession, folder: str, idle="30 minutes") -> DataFrame:
    """Every user's visits: a visit ends when the user does nothing for longer than ``idle``.

    Events of one user in the same ``idle``-long pane always share a visit, so
    visits are told from one row per user and pane, however many clicks it had.
    """
    pane = F.floor(F.unix_micros("event_time") / long_lit(to_micros(idle)))
    clicks = click_log(spark, folder).select(
        "user_id", pane.alias("pane"), "item_id", "event_time", (F.col("behavior") == "buy").alias("bought"))
    panes = clicks.groupBy("user_id", "pane").agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    in_order = Window.partitionBy("user_id").orderBy("pane")
    quiet = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    begins = F.when(quiet.isNull() | (quiet > long_lit(to_micros(idle))), F.col("first"))
    visits = (panes.withColumn("begins", begins)
              .select("user_id", "pane", F.max("begins").over(in_order).alias("session_start")))
    per_item = (clicks.join(visits, ["user_id", "pane"]).groupBy("user_id", "session_start", "item_id")
                .agg(F.max("event_time").alias("last"), F.count(F.lit(1)).alias("events"), F.count_if("bought").alias("buys")))
    return per_item.groupBy("user_id", "session_start").agg(
        F.max("last").alias("session_end"), F.sum("events").alias("event_count"),
        F.count(F.lit(1)).alias("item_count"), F.sum("buys").alias("buy_count"))


def next_viewed_items(spark: SparkSession, folder: str, within="30 minutes", n: int = 3) -> DataFrame:
    """For each item, the ``n`` other items that users most often view directly after it."""
    views = page_views(click_log(spark, folder)).select("user_id", "item_id", "event_time")
    before = prefix_scan(views, ["user_id"], ["event_time", "item_id"],
                         [("before", "max", F.struct("event_time", "item_id"))], inclusive=False)
    steps = before.where(
        (F.col("before.item_id") != F.col("item_id"))
        & (F.unix_micros("event_time") - F.unix_micros("before.event_time") <= long_lit(to_micros(within))))
    counted = (steps.groupBy(F.col("before.item_id").alias("item_id"), F.col("item_id").alias("next_item_id"))
               .agg(F.count(F.lit(1)).alias("step_count")))
    return top_n(counted, ["item_id"], [F.col("step_count").desc(), F.col("next_item_id")], n).select(
        "item_id", "rank_no", "next_item_id", "step_count")


def install_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Each app install with the user's last click at or before it, whose channel earned it."""
    events = (read_table(spark, folder, "marketing_events", "event_id", "user_id", "behavior", "channel", "ts")
              .where(F.col("behavior").isin("CLICK", "INSTALL"))
              .withColumn("installs", (F.col("behavior") == "INSTALL").cast("int")))
    click = F.when(F.col("installs") == 0, F.struct("ts", "event_id", "channel"))
    scanned = prefix_scan(events, ["user_id"], ["ts", "installs", "event_id"], [("click", "max", click)])
    return scanned.where("installs = 1").select(
        F.col("event_id").alias("install_event_id"), "user_id", F.col("ts").alias("install_ts"),
        F.col("click.event_id").alias("click_event_id"), F.col("click.ts").alias("click_ts"),
        F.col("click.channel").alias("channel"))


def account_takeover_alerts(spark: SparkSession, folder: str, burst="5 seconds", within="60 seconds") -> DataFrame:
    """Logins that succeed right after three quick failures of the same account.

    ``fail_count`` is the whole unbroken run of failures before the success.
    """
    logins = read_table(spark, folder, "login_events", "event_id", "user_id", "ip", "event_type", "ts")
    nexts = with_next_rows(logins, ["user_id"], "ts", "event_id", 3, within, ["event_id", "event_type", "ts"])
    since = {i: F.unix_micros(f"next_{i}.ts") - F.unix_micros("ts") for i in (2, 3)}
    guessed = nexts.where(
        (F.col("event_type") == "fail") & (F.col("next_1.event_type") == "fail")
        & (F.col("next_2.event_type") == "fail") & (F.col("next_3.event_type") == "success")
        & (since[2] < long_lit(to_micros(burst))) & (since[3] < long_lit(to_micros(within)))
    ).select(F.col("next_3.event_id").alias("event_id"))
    order = ["ts", "event_id"]
    numbered = prefix_scan(logins, ["user_id"], order, [("place", "sum", F.lit(1))], keep_buckets=True)
    other = F.when(F.col("event_type") != "fail", F.col("place"))
    runs = prefix_scan(numbered, ["user_id"], order, [("last_other", "max", other)], inclusive=False)
    return runs.join(guessed, "event_id").select(
        F.col("event_id").alias("success_event_id"), "user_id", F.col("ts").alias("success_ts"), "ip",
        (F.col("place") - 1 - F.coalesce("last_other", F.lit(0))).cast("long").alias("fail_count"))


def sensor_silence_alerts(spark: SparkSession, folder: str, gap="10 seconds") -> DataFrame:
    """Each reading after which its sensor sent nothing for longer than ``gap``, the last one included."""
    readings = read_table(spark, folder, "sensor_readings", "reading_id", "sensor_id", "ts")
    # A reading exactly ``gap`` later prevents the alert, so look one microsecond further.
    nexts = with_next_rows(readings, ["sensor_id"], "ts", "reading_id", 1, to_micros(gap) + 1, ["ts"])
    alert = add_time("ts", gap)
    return nexts.where(F.col("next_1").isNull() | (F.col("next_1.ts") > alert)).select(
        "sensor_id", F.col("reading_id").alias("last_reading_id"), F.col("ts").alias("last_ts"),
        alert.alias("alert_ts"))


USER_VISIT_SESSIONS_SQL = """
WITH marked AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 1800, true) AS begins FROM user_behavior),
numbered AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM marked)
SELECT user_id, make_timestamp(min(ts) * 1000000) AS session_start, make_timestamp(max(ts) * 1000000) AS session_end,
       count(*) AS event_count, count(DISTINCT item_id) AS item_count, count(*) FILTER (WHERE behavior = 'buy') AS buy_count
FROM numbered GROUP BY user_id, visit
"""

NEXT_VIEWED_ITEMS_SQL = """
WITH views AS (
  SELECT item_id, ts, lead(item_id) OVER w AS next_item_id, lead(ts) OVER w AS next_ts
  FROM user_behavior WHERE behavior = 'pv' WINDOW w AS (PARTITION BY user_id ORDER BY ts, item_id)),
counted AS (
  SELECT item_id, next_item_id, count(*) AS step_count FROM views
  WHERE next_item_id <> item_id AND next_ts - ts <= 1800 GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY step_count DESC, next_item_id) AS n FROM counted)
SELECT item_id, CAST(n AS INTEGER) AS rank_no, next_item_id, step_count FROM ranked WHERE n <= 3
"""

INSTALL_ATTRIBUTION_SQL = """
WITH pairs AS (
  SELECT i.event_id, i.user_id, i.ts, c.event_id AS click_event_id, c.ts AS click_ts, c.channel,
         row_number() OVER (PARTITION BY i.event_id ORDER BY c.ts DESC NULLS LAST, c.event_id DESC) AS n
  FROM (SELECT * FROM marketing_events WHERE behavior = 'INSTALL') i
  LEFT JOIN (SELECT * FROM marketing_events WHERE behavior = 'CLICK') c ON c.user_id = i.user_id AND c.ts <= i.ts)
SELECT event_id AS install_event_id, user_id, ts AS install_ts, click_event_id, click_ts, channel FROM pairs WHERE n = 1
"""

ACCOUNT_TAKEOVER_ALERTS_SQL = """
WITH seq AS (
  SELECT *, row_number() OVER w AS place, lag(event_type, 1) OVER w AS t1, lag(event_type, 2) OVER w AS t2,
         lag(event_type, 3) OVER w AS t3, lag(ts, 1) OVER w AS ts1, lag(ts, 3) OVER w AS ts3
  FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)),
runs AS (
  SELECT *, max(CASE WHEN event_type <> 'fail' THEN place END) OVER (
    PARTITION BY user_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_other
  FROM seq)
SELECT event_id AS success_event_id, user_id, ts AS success_ts, ip, place - 1 - coalesce(last_other, 0) AS fail_count
FROM runs
WHERE event_type = 'success' AND t1 = 'fail' AND t2 = 'fail' AND t3 = 'fail'
  AND ts1 - ts3 < INTERVAL 5 SECOND AND ts - ts3 < INTERVAL 60 SECOND
"""

SENSOR_SILENCE_ALERTS_SQL = """
SELECT sensor_id, reading_id AS last_reading_id, ts AS last_ts, ts + INTERVAL 10 SECOND AS alert_ts
FROM (SELECT *, lead(ts) OVER (PARTITION BY sensor_id ORDER BY ts, reading_id) AS next_ts FROM sensor_readings) AS t
WHERE next_ts IS NULL OR next_ts > ts + INTERVAL 10 SECOND
"""


def install_paths(spark: SparkSession, folder: str, within="10 minutes") -> DataFrame:
    """Users who went straight from a click to the download and to the install."""
    events = read_table(spark, folder, "marketing_events", "event_id", "user_id", "behavior", "ts")
    steps = [F.col("behavior") == step for step in ("CLICK", "DOWNLOAD", "INSTALL")]
    found = match_steps(events, ["user_id"], "ts", "event_id", steps, within, ["event_id"])
    return found.select("user_id", F.col("event_id").alias("click_event_id"), F.col("ts").alias("click_ts"),
                        F.col("next_1.event_id").alias("download_event_id"),
                        F.col("next_2.event_id").alias("install_event_id"), F.col("next_2.ts").alias("install_ts"))


INSTALL_PATHS_SQL = """
WITH seq AS (
  SELECT *, lead(behavior, 1) OVER w AS b1, lead(behavior, 2) OVER w AS b2, lead(event_id, 1) OVER w AS e1,
         lead(event_id, 2) OVER w AS e2, lead(ts, 2) OVER w AS ts2
  FROM marketing_events WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id))
SELECT user_id, event_id AS click_event_id, ts AS click_ts, e1 AS download_event_id, e2 AS install_event_id, ts2 AS install_ts
FROM seq WHERE behavior = 'CLICK' AND b1 = 'DOWNLOAD' AND b2 = 'INSTALL' AND ts2 - ts < INTERVAL 10 MINUTE
"""


def abandoned_carts(spark: SparkSession, folder: str) -> DataFrame:
    """Items that users put in their cart and have not bought since, by the end of the log.

    A purchase in the same second counts as later.
    """
    rows = read_table(spark, folder, "user_behavior", "user_id", "item_id", "behavior", "ts")
    last = rows.where(F.col("behavior").isin("cart", "buy")).groupBy("user_id", "item_id").agg(
        *[F.max(F.when(F.col("behavior") == b, F.col("ts"))).alias(b) for b in ("cart", "buy")])
    left = last.where(F.col("cart").isNotNull() & (F.col("buy").isNull() | (F.col("buy") < F.col("cart"))))
    return left.select("user_id", "item_id", F.timestamp_seconds("cart").alias("carted_at"))


ABANDONED_CARTS_SQL = """
SELECT user_id, item_id, make_timestamp(max(ts) * 1000000) AS carted_at
FROM user_behavior c WHERE behavior = 'cart' GROUP BY user_id, item_id
HAVING NOT EXISTS (SELECT 1 FROM user_behavior b WHERE b.behavior = 'buy' AND b.user_id = c.user_id
                   AND b.item_id = c.item_id AND b.ts >= max(c.ts))
"""


def linked_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Login accounts grouped by shared network addresses, directly or over other accounts.

    Every account is linked to the first account seen on each of its addresses,
    which connects the same accounts as linking all pairs would.
    """
    logins = read_table(spark, folder, "login_events", "user_id", "ip")
    seen = logins.where(F.col("ip").isNotNull()).distinct()
    first = seen.groupBy("ip").agg(F.min("user_id").alias("b"))
    groups = linked_groups(seen.join(first, "ip").select(F.col("user_id").alias("a"), "b"))
    accounts = (logins.select("user_id").distinct().join(groups.withColumnRenamed("node", "user_id"), "user_id", "left")
                .select("user_id", F.coalesce("group_id", "user_id").alias("group_id")))
    sizes = accounts.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return accounts.join(sizes, "group_id").select("user_id", "group_id", "group_size")


def sensor_anomalies(spark: SparkSession, folder: str, span="10 minutes", least: int = 30, deviations: float = 3.0) -> DataFrame:
    """Readings far from what their sensor has shown in the ``span`` before them.

    A reading is compared with the mean of at least ``least`` earlier readings
    and must lie more than ``deviations`` standard deviations from it. Readings
    are grouped by sensor and ``span``, each group with a copy of the one before,
    so a busy sensor's history is spread over many tasks. What precedes a reading
    is the beginning of its own group and the end of the one before. Both are added
    up reading by reading, so a group costs no more than sorting it.
    """
    span_us = to_micros(span)
    rows = (read_table(spark, folder, "sensor_readings", "reading_id", "sensor_id", "ts", "temperature")
            .where(F.col("temperature").isNotNull() & ~F.isnan("temperature") & (F.abs("temperature") != float("inf"))))
    at = F.unix_micros("ts")
    own = F.floor(at / F.lit(span_us)).cast("long")
    placed = (rows.select("*", at.alias("at"), F.posexplode(F.array(own, own + 1)).alias("copied", "home"))
              .withColumn("until", F.col("at") + F.col("copied") * long_lit(span_us)))
    home = Window.partitionBy("sensor_id", "home")
    t = F.col("temperature")

    def summed(of: Column, over: WindowSpec) -> Column:
        return F.struct(F.count(of).over(over).alias("n"), F.avg(of).over(over).alias("mean"),
                        F.var_pop(of).over(over).alias("variance"), F.min(of).over(over).alias("least"),
                        F.max(of).over(over).alias("most"))

    # A copy belongs to the base of every reading up to ``span`` after it.
    begun = summed(F.when(F.col("copied") == 0, t), home.orderBy("until").rangeBetween(Window.unboundedPreceding, -1))
    ended = summed(F.when(F.col("copied") == 1, t), home.orderBy(F.desc("until")).rangeBetween(Window.unboundedPreceding, 0))
    both = placed.select("*", begun.alias("a"), ended.alias("b")).where((F.col("copied") == 0) & (F.col("a.n") + F.col("b.n") >= least))
    n, a, b = F.col("a.n") + F.col("b.n"), F.col("a.n") / (F.col("a.n") + F.col("b.n")), F.col("b.n") / (F.col("a.n") + F.col("b.n"))
    mean_a, mean_b = F.coalesce("a.mean", "b.mean"), F.coalesce("b.mean", "a.mean")
    variance = (a * F.coalesce("a.variance", F.lit(0.0)) + b * F.coalesce("b.variance", F.lit(0.0))
                + a * b * (mean_a - mean_b) * (mean_a - mean_b))
    compared = both.select("*", (a * mean_a + b * mean_b).alias("usual_temp"), F.sqrt(variance * n / (n - 1)).alias("spread"),
                           ((F.least("a.least", "b.least") == t) & (F.greatest("a.most", "b.most") == t)).alias("same"))
    far = F.abs(t - F.col("usual_temp")) > deviations * F.col("spread")
    return compared.where(~F.col("same") & far).select("reading_id", "sensor_id", "ts", "temperature", "usual_temp")


SENSOR_ANOMALIES_SQL = """
WITH based AS (
  SELECT reading_id, sensor_id, ts, temperature, count(*) OVER w AS n, avg(temperature) OVER w AS usual_temp,
         stddev_samp(temperature) OVER w AS spread, min(temperature) OVER w AS lo, max(temperature) OVER w AS hi
  FROM sensor_readings WHERE temperature IS NOT NULL AND isfinite(temperature)
  WINDOW w AS (PARTITION BY sensor_id ORDER BY epoch_us(ts) RANGE BETWEEN 600000000 PRECEDING AND 1 PRECEDING))
SELECT reading_id, sensor_id, ts, temperature, usual_temp FROM based
WHERE n >= 30 AND abs(temperature - usual_temp) > 3 * spread AND NOT (lo = temperature AND hi = temperature)
"""
