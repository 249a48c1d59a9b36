"""Structured Streaming jobs.

Every job takes a streaming DataFrame (from files, a topic or any source), an
output folder and a checkpoint folder, and returns the started query. Progress
and operator state live in the checkpoint, so a stopped query restarted with
the same folders neither loses nor repeats output:

* file sinks commit each micro-batch through their metadata log;
* ``foreachBatch`` writers put batch ``n`` in its own folder and overwrite it
  when the batch is replayed, so a replay leaves the same files;
* readers of those folders (``read_*``) return each key once.

Windows are closed by the event-time watermark; the tolerated delay is a
parameter (six hours for the click log, whose rows can arrive that late).
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.text import split_words
from eventlens.operators.ranking import most_counted, panes_of_leaders
from eventlens.operators.scan import prefix_scan
from eventlens.operators.watermark import row_late, watermark_of, window_closed
from eventlens.operators.windows import add_time, floor_to, sliding_aggregate, to_micros
from eventlens.plans.clicks import ITEM_RANKING_SQL
from eventlens.plans.lateness import merged_watermark
from eventlens.plans.sequences import order_status
from eventlens.session import use_rocksdb_state
from eventlens.sources.clicklog import TYPED_COLUMNS, parse_click_line
from eventlens.sources.tables import SCHEMAS
from eventlens.sources.topics import route_record_values

# Columns of the ingested click table, known also before its first batch.
INGESTED = ("topic_partition INT, record_offset BIGINT, user_id BIGINT, item_id BIGINT, category_id BIGINT, "
            "behavior STRING, event_time TIMESTAMP, dest STRING, batch_id BIGINT")


def read_table_stream(spark: SparkSession, folder: str, table: str, max_files: int | None = None) -> DataFrame:
    """A folder of parquet files of one of the event tables, read as a stream."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def start_query(writer, checkpoint: str, trigger: dict, path: str | None = None,
           state_partitions: int | None = None) -> StreamingQuery:
    """Start a query. ``state_partitions`` sets how many partitions a new
    checkpoint keeps its state in (a restarted query keeps its own); the
    session's setting is restored afterwards."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(**trigger)
    spark = SparkSession.getActiveSession()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key) if spark and state_partitions else None
    if previous is not None:
        spark.conf.set(key, str(state_partitions))
    try:
        return writer.start(path) if path else writer.start()
    finally:
        if previous is not None:
            spark.conf.set(key, previous)


def checkpointed_copy(stream: DataFrame, out_path: str, checkpoint: str,
                      every: str = "10 seconds", available_now: bool = False) -> StreamingQuery:
    """Copy a stream to parquet files unchanged, recording progress every ``every``."""
    trigger = {"availableNow": True} if available_now else {"processingTime": every}
    return start_query(stream.writeStream.format("parquet").outputMode("append"), checkpoint, trigger, out_path)


class Progress(NamedTuple):
    """A micro-batch's effect: the watermark before and after it in microseconds,
    the spans it touched, and all spans in use."""

    batch_id: int
    before: int | None
    after: int | None
    touched: list[int]
    spans: list[int]


class PaneStore:
    """Views per item and pane (one slide of a sliding window), as counted so far.

    Every micro-batch adds its own counts, in one folder per span of a window's
    length. Windows are added up from the panes they hold, so a row is counted
    once, not once per window, and only the spans in question are read. Besides
    the panes, each batch stores the latest time seen and the spans in use.
    Replaying a batch overwrites what it wrote.
    """

    def __init__(self, out_path: str, size: str, slide: str, delay: str):
        self.panes, self.marks = f"{out_path}/panes", f"{out_path}/marks"
        self.size, self.slide, self.delay = size, slide, to_micros(delay)

    def add(self, clicks: DataFrame, batch_id: int) -> Progress:
        """Count a micro-batch."""
        spark, length = clicks.sparkSession, to_micros(self.size)
        pane = floor_to(F.timestamp_seconds("ts"), self.slide)
        counts = (clicks.where(F.col("behavior") == "pv").groupBy(pane.alias("pane"), "item_id")
                  .agg(F.count(F.lit(1)).alias("views"), F.max("ts").alias("latest"))
                  .withColumn("span", F.unix_micros(floor_to("pane", self.size))).persist())
        (counts.select("pane", "item_id", "views", "span", F.lit(batch_id).alias("batch_id"))
         .write.option("partitionOverwriteMode", "dynamic").mode("overwrite").partitionBy("span", "batch_id").parquet(self.panes))
        found = counts.agg(F.max("latest").alias("latest"), F.collect_set("span").alias("spans")).first()
        counts.unpersist()
        old = spark.read.parquet(f"{self.marks}/batch_id={batch_id - 1}").first() if batch_id else None
        before = old and old.high
        high = max((us for us in (before, found.latest and found.latest * 1_000_000) if us is not None), default=None)
        # Windows that end later than the watermark reach back one length.
        spans = sorted({*found.spans, *(s for s in (old.spans if old else []) if s + 2 * length > before - self.delay)})
        (spark.createDataFrame([(high, spans)], "high long, spans array<long>")
         .write.mode("overwrite").parquet(f"{self.marks}/batch_id={batch_id}"))
        watermarks = (None if us is None else us - self.delay for us in (before, high))
        return Progress(batch_id, *watermarks, found.spans, spans)

    def windows(self, spark: SparkSession, progress: Progress, spans: list[int], leaders: int | None = None) -> DataFrame:
        """``window_end, item_id, view_count`` of every window that overlaps the given spans.

        With ``leaders``, items that are not among that many most viewed of any window can be left out.
        """
        length = to_micros(self.size)
        wanted = [s for s in progress.spans if {s - length, s, s + length} & {*spans}]
        if not wanted:
            return spark.createDataFrame([], "window_end timestamp, item_id long, view_count long")
        panes = (spark.read.schema("pane timestamp, item_id long, views long, span long, batch_id int")
                 .option("basePath", self.panes).parquet(*[f"{self.panes}/span={s}" for s in wanted])
                 .where(F.col("batch_id") <= progress.batch_id))
        if leaders:
            panes = panes_of_leaders(panes, "item_id", "pane", "views", self.size, self.slide, leaders)
        counts = sliding_aggregate(panes, ["item_id"], "pane", self.size, self.slide, [("view_count", "sum", "views")])
        first, last = (F.unix_micros(floor_to(c, self.size)) for c in
                       ("window_start", F.col("window_end") - F.expr("INTERVAL 1 MICROSECOND")))
        return counts.where(first.isin(spans) | last.isin(spans)).select("window_end", "item_id", "view_count")


def hot_items_stream(clicks: DataFrame, out_path: str, checkpoint: str, n: int = 3,
                     delay: str = "6 hours", size: str = "1 hour", slide: str = "5 minutes",
                     available_now: bool = True) -> StreamingQuery:
    """Write each closed sliding window's top ``n`` items, once; read them with
    :func:`read_hot_items`.

    A window has closed when the watermark, ``delay`` behind the latest event
    so far, has reached its end. Each micro-batch ranks the windows it closes
    from their panes (see :class:`PaneStore`).
    """
    store = PaneStore(out_path, size, slide, delay)
    save = folder_writer(f"{out_path}/ranking", ["window_end", "rank_no", "item_id", "view_count"])

    def write(batch: DataFrame, batch_id: int) -> None:
        progress, length, end = store.add(batch, batch_id), to_micros(size), F.unix_micros("window_end")
        before, after = progress.before, progress.after
        closing = [s for s in progress.spans if s <= after and (before is None or s + 2 * length > before)]
        counts = store.windows(batch.sparkSession, progress, closing, leaders=n).where(end <= F.lit(after))
        counts = counts if before is None else counts.where(end > F.lit(before))
        save(most_counted(counts, "window_end", "view_count", "item_id", n), batch_id)

    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    return start_query(clicks.writeStream.foreachBatch(write), checkpoint, trigger)


def read_hot_items(spark: SparkSession, out_path: str) -> DataFrame:
    """The rankings written by :func:`hot_items_stream`."""
    return (spark.read.schema("window_end timestamp, rank_no int, item_id bigint, view_count bigint")
            .parquet(f"{out_path}/ranking"))


def unique_visitors_stream(clicks: DataFrame, out_path: str, checkpoint: str, delay: str = "6 hours",
                           size: str = "1 hour", available_now: bool = True,
                           state_partitions: int | None = None) -> StreamingQuery:
    """Append each closed hour's exact number of distinct page-viewing users, once.

    The first aggregation keeps one state row per (hour, user) until the hour
    closes; the second counts those rows per hour.
    """
    use_rocksdb_state(clicks.sparkSession)
    pv = (clicks.where(F.col("behavior") == "pv")
          .select("user_id", F.timestamp_seconds("ts").alias("event_time"))
          .withWatermark("event_time", delay))
    users = pv.groupBy(F.window("event_time", size).alias("window"), "user_id").count()
    hourly = users.groupBy("window").agg(F.count(F.lit(1)).alias("uv_count"))
    rows = hourly.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                         "uv_count")
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    return start_query(rows.writeStream.format("parquet").outputMode("append"), checkpoint, trigger, out_path,
                  state_partitions)


def folder_writer(out_path: str, columns: list[str]) -> Callable[[DataFrame, int], None]:
    """A writer that puts each micro-batch in its own folder, overwritten on replay."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.select(*columns).write.mode("overwrite")
         .parquet(f"{out_path}/batch_id={batch_id}"))
    return write


def order_status_stream(events: DataFrame, out_path: str, checkpoint: str,
                        available_now: bool = True, state_partitions: int | None = None) -> StreamingQuery:
    """Maintain each order's earliest create and pay times; every micro-batch
    writes the orders it changed, and :func:`read_order_status` merges the
    revisions into one row per order."""
    use_rocksdb_state(events.sparkSession)
    per_order = events.groupBy("order_id").agg(
        F.min(F.when(F.col("event_type") == "create", F.col("ts"))).alias("create_ts"),
        F.min(F.when(F.col("event_type") == "pay", F.col("ts"))).alias("pay_ts"))
    writer = (per_order.writeStream.outputMode("update")
              .foreachBatch(folder_writer(out_path, ["order_id", "create_ts", "pay_ts"])))
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    return start_query(writer, checkpoint, trigger, state_partitions=state_partitions)


def read_order_status(spark: SparkSession, out_path: str, within: str = "5 seconds") -> DataFrame:
    """The order status table: each order's latest revision, classified."""
    revisions = spark.read.parquet(out_path)
    latest = revisions.groupBy("order_id").agg(
        F.max_by(F.struct("create_ts", "pay_ts"), "batch_id").alias("r"))
    rows = latest.select("order_id", "r.create_ts", "r.pay_ts")
    events = rows.select("order_id", F.lit("create").alias("event_type"), F.col("create_ts").alias("ts")).unionByName(
        rows.select("order_id", F.lit("pay").alias("event_type"), F.col("pay_ts").alias("ts")))
    return order_status(events.where(F.col("ts").isNotNull()), within)


def topic_ingest_stream(records: DataFrame, out_path: str, checkpoint: str, topic: str = "behavior",
                        available_now: bool = True) -> StreamingQuery:
    """Parse a click-log topic into typed rows; bad records to quarantine.

    Each micro-batch writes its valid rows and its quarantined records in its
    own folders; :func:`read_ingested` keeps one row per
    ``(topic_partition, record_offset)``, so redelivered records land once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        routed = route_record_values(batch.where(F.col("topic") == topic)
                                     .dropDuplicates(["topic_partition", "record_offset"]))
        parsed = routed.select("*", parse_click_line(F.col("value_text")).alias("_p"))
        good = F.col("route") == "valid"
        tagged = parsed.select(
            "topic_partition", "record_offset",
            *[F.col(f"_p.{c}").alias(c) for c in TYPED_COLUMNS],
            F.when(good & F.col("_p.valid"), F.lit("table")).otherwise(F.lit("quarantine")).alias("dest"))
        tagged.write.mode("overwrite").partitionBy("dest").parquet(f"{out_path}/batch_id={batch_id}")

    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    return start_query(records.writeStream.foreachBatch(write), checkpoint, trigger)


def read_ingested(spark: SparkSession, out_path: str, dest: str = "table") -> DataFrame:
    """The ingested table (or quarantine): one row per record, from its first batch."""
    rows = spark.read.schema(INGESTED).parquet(out_path).where(F.col("dest") == dest)
    first = F.min_by(F.struct(*TYPED_COLUMNS), "batch_id").alias("r")
    return (rows.groupBy("topic_partition", "record_offset").agg(first)
            .select("topic_partition", "record_offset", *[F.col(f"r.{c}").alias(c) for c in TYPED_COLUMNS]))


def running_count_stream(stream: DataFrame, key: str, out_path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep a count per key current as each micro-batch arrives: update mode
    emits the keys a batch changed, and :func:`read_latest_counts` keeps the
    last revision of each."""
    use_rocksdb_state(stream.sparkSession)
    counts = stream.groupBy(key).agg(F.count(F.lit(1)).alias("count"))
    writer = counts.writeStream.outputMode("update").foreachBatch(folder_writer(out_path, [key, "count"]))
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    return start_query(writer, checkpoint, trigger)


def read_latest_counts(spark: SparkSession, out_path: str, key: str) -> DataFrame:
    revisions = spark.read.parquet(out_path)
    return revisions.groupBy(key).agg(F.max_by("count", "batch_id").alias("count"))


def feed_words(lines: DataFrame, feed: str) -> DataFrame:
    """One row per word of a text feed read as a stream, with its arrival time."""
    return lines.where(F.col("feed") == feed).select("arrival_ts", F.explode(split_words("line_text")).alias("word"))


def word_count_stream(lines: DataFrame, out_path: str, checkpoint: str, feed: str = "words_a",
                      available_now: bool = True) -> StreamingQuery:
    """Keep the total count of every word of a text feed current; read it with
    :func:`read_latest_counts`."""
    return running_count_stream(feed_words(lines, feed), "word", out_path, checkpoint, available_now)


def window_word_count_stream(lines: DataFrame, out_path: str, checkpoint: str, feed: str = "words_a",
                             size: str = "5 seconds", delay: str = "10 seconds",
                             available_now: bool = True) -> StreamingQuery:
    """Append each window's word counts once, after arrivals have moved ``delay`` past its end."""
    use_rocksdb_state(lines.sparkSession)
    counts = (feed_words(lines, feed).withWatermark("arrival_ts", delay)
              .groupBy(F.window("arrival_ts", size).alias("window"), "word").count())
    rows = counts.select("word", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                         F.col("count").alias("word_count"))
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    return start_query(rows.writeStream.format("parquet").outputMode("append"), checkpoint, trigger, out_path)


def _in_arrival_order(batch: DataFrame, batch_id: int, marks: str, arrival: str, time_col: str,
                      delay: str) -> tuple[DataFrame, Column, Column]:
    """The rows of a micro-batch with the ``watermark`` before each, and the
    watermarks before and after the batch.

    The watermark before a row is the greatest time of all earlier rows, in
    arrival order and across micro-batches, less the delay and 1 ms. Each batch
    reads the high mark its predecessor stored and stores its own.
    """
    spark = batch.sparkSession
    previous = spark.read.parquet(f"{marks}/batch_id={batch_id - 1}").first().high_us if batch_id > 0 else None
    highest = batch.agg(F.max(F.unix_micros(time_col)).alias("high_us")).first().high_us
    latest = max((high for high in (previous, highest) if high is not None), default=None)
    (spark.createDataFrame([(latest,)], "high_us long").write.mode("overwrite")
     .parquet(f"{marks}/batch_id={batch_id}"))
    before, after = (F.timestamp_micros(F.lit(high).cast("long")) for high in (previous, latest))
    scanned = prefix_scan(batch, [], [arrival], [("_high", "max", F.col(time_col))], inclusive=False)
    marked = scanned.withColumn("watermark", watermark_of(F.greatest("_high", before), delay)).drop("_high")
    return marked, watermark_of(before, delay), watermark_of(after, delay)


def late_row_stream(events: DataFrame, out_path: str, checkpoint: str, arrival: str = "line_id",
                    time_col: str = "ts", delay: str = "0 seconds", available_now: bool = True) -> StreamingQuery:
    """Route each row of a stream by the watermark in force when it arrived:
    on-time rows to ``main``, late rows to ``late``. A replayed batch rewrites
    the same files."""
    def write(batch: DataFrame, batch_id: int) -> None:
        marked, _, _ = _in_arrival_order(batch, batch_id, f"{out_path}/marks", arrival, time_col, delay)
        routed = marked.withColumn("route", F.when(row_late(F.col(time_col), F.col("watermark")), "late")
                                   .otherwise("main"))
        routed.write.mode("overwrite").partitionBy("route").parquet(f"{out_path}/rows/batch_id={batch_id}")

    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    return start_query(events.writeStream.foreachBatch(write), checkpoint, trigger)


def union_watermark_stream(events: DataFrame, out_path: str, checkpoint: str, feeds: tuple[str, str] = ("keyed_a", "keyed_b"),
                           delay: str = "0 seconds", available_now: bool = True) -> StreamingQuery:
    """Write every event of two merged feeds with the watermark before it: the
    lower of the feeds' own, null until both have delivered.

    ``events`` arrive in order of ``line_id``. Each micro-batch reads the high
    mark of each feed that its predecessor stored and stores its own.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, batch = batch.sparkSession, batch.persist()
        marks, schema = f"{out_path}/marks", "feed string, high timestamp"
        before = spark.read.schema(schema).parquet(f"{marks}/batch_id={batch_id - 1}") if batch_id else spark.createDataFrame([], schema)
        high = {r.feed: r.us for r in before.select("feed", F.unix_micros("high").alias("us")).collect()}
        (before.unionByName(batch.where(F.col("feed").isin(*feeds)).select("feed", F.col("ts").alias("high")))
         .groupBy("feed").agg(F.max("high").alias("high"))
         .write.mode("overwrite").parquet(f"{marks}/batch_id={batch_id}"))
        save(merged_watermark(batch, feeds, delay, high), batch_id)
        batch.unpersist()

    save = folder_writer(f"{out_path}/rows", ["line_id", "feed", "event_key", "ts", "watermark"])
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    return start_query(events.writeStream.foreachBatch(write), checkpoint, trigger)


def read_marked(spark: SparkSession, out_path: str) -> DataFrame:
    """The events written by :func:`union_watermark_stream`."""
    return (spark.read.schema("line_id bigint, feed string, event_key string, ts timestamp, watermark timestamp")
            .parquet(f"{out_path}/rows"))


def read_routed(spark: SparkSession, out_path: str, route: str) -> DataFrame:
    """Rows of one route (``main`` or ``late``) written by :func:`late_row_stream`."""
    return spark.read.parquet(f"{out_path}/rows").where(F.col("route") == route).drop("route", "batch_id")


RANKING = "window_end timestamp, row_num int, item_id bigint, item_count bigint"
RANKED = ["window_end", "row_num", "item_id", "item_count"]


def hot_items_changelog_stream(clicks: DataFrame, out_path: str, checkpoint: str, n: int = 3,
                               delay: str = "6 hours", size: str = "1 hour", slide: str = "5 minutes",
                               available_now: bool = True) -> StreamingQuery:
    """Deliver the hot-items ranking as a changelog of withdraw and add messages,
    while its windows are still open.

    Each micro-batch adds its counts to the panes (see :class:`PaneStore`), ranks
    the windows it touched anew (with SQL over a view), withdraws the ranking rows
    that changed and adds the new ones. It compares with the rankings that its
    predecessor stored: ``n`` rows for every window that can still change. Batch
    folders are overwritten on replay, so a restart repeats nothing.
    """
    store = PaneStore(out_path, size, slide, delay)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        progress = store.add(batch, batch_id)
        old = (spark.read.schema(RANKING).parquet(f"{out_path}/ranking/batch_id={batch_id - 1}") if batch_id
               else spark.createDataFrame([], RANKING))
        view = f"hot_item_candidates_{batch_id}"
        counts = store.windows(spark, progress, progress.touched).withColumnRenamed("view_count", "item_count")
        counts.createOrReplaceTempView(view)
        new = spark.sql(ITEM_RANKING_SQL.format(counted=view, n=int(n))).select(*RANKED).persist()
        untouched = old.join(new.select("window_end").distinct(), "window_end", "left_anti").select(*RANKED)
        can_change = F.unix_micros("window_end") > F.lit(progress.after).cast("long")
        new.unionByName(untouched).where(can_change).write.mode("overwrite").parquet(f"{out_path}/ranking/batch_id={batch_id}")
        gone, come = old.exceptAll(untouched).exceptAll(new), new.exceptAll(old)
        messages = gone.withColumn("is_add", F.lit(False)).unionByName(come.withColumn("is_add", F.lit(True)))
        # At most 2n messages for each open window, so one task can number them.
        number = F.row_number().over(Window.orderBy("is_add", *RANKED)).cast("long")
        (messages.select((F.lit(batch_id << 32).cast("long") + number).alias("message_no"), "is_add", *RANKED)
         .write.mode("overwrite").parquet(f"{out_path}/changelog/batch_id={batch_id}"))
        new.unpersist()
        spark.catalog.dropTempView(view)

    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    return start_query(clicks.writeStream.foreachBatch(write), checkpoint, trigger)


def read_changelog(spark: SparkSession, out_path: str) -> DataFrame:
    """The messages written by :func:`hot_items_changelog_stream`, numbered in order of delivery."""
    return spark.read.schema(f"message_no bigint, is_add boolean, {RANKING}").parquet(f"{out_path}/changelog")


def apply_ranking_changelog(messages: DataFrame) -> DataFrame:
    """The ranking the messages leave: rows added and not withdrawn. Counts only
    grow, so a withdrawn row is never added again."""
    net = F.sum(F.when(F.col("is_add"), 1).otherwise(-1)).alias("_net")
    return (messages.groupBy("window_end", "row_num", "item_id", "item_count").agg(net)
            .where(F.col("_net") > 0).select("window_end", "row_num", "item_id", "item_count"))


WINDOW_COUNTS = "event_key string, window_start timestamp, window_end timestamp, row_count bigint"
WINDOW = ["event_key", "window_start", "window_end"]


def _add_open_counts(counts: DataFrame, batch_id: int, out_path: str) -> DataFrame:
    """Counts per window of a batch, added to those of the windows its predecessor left open."""
    if batch_id > 0:
        left = counts.sparkSession.read.schema(WINDOW_COUNTS).parquet(f"{out_path}/open/batch_id={batch_id - 1}")
        counts = counts.unionByName(left)
    return counts.groupBy(*WINDOW).agg(F.sum("row_count").alias("row_count"))


def late_window_stream(events: DataFrame, out_path: str, checkpoint: str, size: str = "5 seconds",
                       delay: str = "0 seconds", available_now: bool = True) -> StreamingQuery:
    """Count keyed events per tumbling window, each window written once to
    ``counts`` when the watermark closes it; events of closed windows go to ``late``.

    Counts of open windows are carried from batch to batch, so what is kept
    grows with the open windows only.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        marked, _, after = _in_arrival_order(batch, batch_id, f"{out_path}/marks", "line_id", "ts", delay)
        marked = (marked.withColumn("window_start", floor_to("ts", size))
                  .withColumn("window_end", add_time("window_start", size)).persist())
        late = window_closed(F.col("window_end"), F.col("watermark"))
        on_time = marked.where(~late).groupBy(*WINDOW).agg(F.count(F.lit(1)).alias("row_count"))
        counts, closed = _add_open_counts(on_time, batch_id, out_path), window_closed(F.col("window_end"), after)
        for name, rows in (("counts", counts.where(closed)), ("open", counts.where(~closed)),
                           ("late", marked.where(late).select("line_id", *WINDOW))):
            rows.write.mode("overwrite").parquet(f"{out_path}/{name}/batch_id={batch_id}")
        marked.unpersist()

    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    return start_query(events.writeStream.foreachBatch(write), checkpoint, trigger)


def read_window_routes(spark: SparkSession, out_path: str) -> DataFrame:
    """Both outputs of :func:`late_window_stream`: ``count`` rows of closed windows and ``late`` rows."""
    counts = spark.read.schema(WINDOW_COUNTS).parquet(f"{out_path}/counts").select(
        F.lit("count").alias("route"), *WINDOW, "row_count", F.lit(None).cast("bigint").alias("line_id"))
    late = spark.read.schema(f"line_id bigint, {WINDOW_COUNTS}").parquet(f"{out_path}/late").select(
        F.lit("late").alias("route"), *WINDOW, "row_count", "line_id")
    return counts.unionByName(late)


def lateness_update_stream(events: DataFrame, out_path: str, checkpoint: str, size: str = "5 seconds",
                           delay: str = "5 seconds", lateness: str = "5 seconds",
                           available_now: bool = True) -> StreamingQuery:
    """Write a window's count when the watermark reaches its end (``first``), then
    again for every event that still joins it during ``lateness`` (``update``).

    Within a batch, a window's on-time events all come before its late ones, so
    the late ones count on from the on-time total. Earlier firings stay.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        marked, before, after = _in_arrival_order(batch, batch_id, f"{out_path}/marks", "line_id", "ts", delay)
        end = F.col("window_end")
        joined = (marked.withColumn("window_start", floor_to("ts", size))
                  .withColumn("window_end", add_time("window_start", size))
                  .where(~window_closed(end, F.col("watermark"), lateness))
                  .withColumn("late", window_closed(end, F.col("watermark"))).persist())
        on_time = joined.where(~F.col("late")).groupBy(*WINDOW).agg(F.count(F.lit(1)).alias("row_count"))
        held = _add_open_counts(on_time, batch_id, out_path).persist()
        due = held.where(window_closed(end, after) & ~window_closed(end, before))
        nth = F.row_number().over(Window.partitionBy(*WINDOW).orderBy("line_id"))
        corrected = (joined.where("late").select(*WINDOW, nth.alias("nth"))
                     .join(held, WINDOW, "left")
                     .select(*WINDOW, (F.coalesce("row_count", F.lit(0)) + F.col("nth")).alias("row_count")))
        # A late event that finds its window empty is that window's first firing.
        label = F.when(F.col("row_count") == 1, "first").otherwise("update")
        firings = due.withColumn("label", F.lit("first")).unionByName(corrected.withColumn("label", label))
        firings.write.mode("overwrite").parquet(f"{out_path}/firings/batch_id={batch_id}")
        left = held.unionByName(corrected).groupBy(*WINDOW).agg(F.max("row_count").alias("row_count"))
        (left.where(~window_closed(end, after, lateness))
         .write.mode("overwrite").parquet(f"{out_path}/open/batch_id={batch_id}"))
        joined.unpersist()
        held.unpersist()

    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    return start_query(events.writeStream.foreachBatch(write), checkpoint, trigger)


def read_firings(spark: SparkSession, out_path: str) -> DataFrame:
    """Every firing written by :func:`lateness_update_stream`."""
    return spark.read.schema(f"{WINDOW_COUNTS}, label string").parquet(f"{out_path}/firings")
