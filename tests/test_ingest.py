import pytest

from eventlens.plans import ingest
from tests.sqlcheck import assert_same, duck_result

CASES = [
    (ingest.behavior_csv_ingest, ingest.BEHAVIOR_CSV_INGEST_SQL),
    (ingest.topic_source, ingest.TOPIC_SOURCE_SQL),
    (ingest.topic_relay, ingest.TOPIC_RELAY_SQL),
    (ingest.dedup_sensor_readings, ingest.DEDUP_SENSOR_READINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["small", "odd", "medium"])
def test_matches_sql(spark, request, scale, job, sql):
    folder = request.getfixturevalue(scale)
    assert_same(job(spark, folder), folder, sql)


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_quarantine_plus_valid_is_input(spark, request, scale):
    folder = request.getfixturevalue(scale)
    lines = duck_result(folder, "SELECT count(*) AS n FROM behavior_lines").n[0]
    assert ingest.behavior_csv_ingest(spark, folder).count() + ingest.behavior_csv_quarantine(spark, folder).count() == lines
    records = duck_result(folder, "SELECT count(*) AS n FROM (SELECT DISTINCT topic_partition, record_offset "
                                  "FROM topic_records WHERE topic = 'behavior')").n[0]
    assert ingest.topic_source(spark, folder).count() + ingest.topic_quarantine(spark, folder).count() == records


def test_relay_refuses_its_own_topic(spark, small):
    with pytest.raises(ValueError):
        ingest.topic_relay(spark, small, "behavior", "behavior")


def test_routes_written_in_one_pass(spark, small, tmp_path):
    out = str(tmp_path / "readings")
    clean = ingest.dedup_sensor_readings(spark, small, out_path=out)
    written = spark.read.parquet(out)
    assert written.where("route = 'clean'").count() == clean.count()
    nulls = duck_result(small, "SELECT count(*) AS n FROM sensor_readings WHERE temperature IS NULL").n[0]
    assert written.where("route = 'quarantine'").count() == nulls


def test_kafka_frames_round_trip(spark):
    import datetime as dt

    from eventlens.sources.topics import from_kafka_frame, relay_records, route_record_values, to_kafka_frame
    # made-up records in the column layout of Spark's Kafka source
    raw = spark.createDataFrame(
        [("behavior", 0, 5, dt.datetime(2024, 11, 11), b"k", b"1,2,3,pv,1731283200"),
         ("behavior", 0, 5, dt.datetime(2024, 11, 11), b"k", b"1,2,3,pv,1731283200"),
         ("behavior", 1, 7, dt.datetime(2024, 11, 11), None, b"\xff\xfe"),
         ("behavior", 1, 8, dt.datetime(2024, 11, 11), None, None)],
        "topic string, partition int, offset long, timestamp timestamp, key binary, value binary")
    records = from_kafka_frame(raw)
    assert records.columns == ["topic", "topic_partition", "record_offset", "record_ts", "record_key", "record_value"]
    routes = sorted((r.record_offset, r.route) for r in route_record_values(records.dropDuplicates()).collect())
    assert routes == [(5, "valid"), (7, "quarantine"), (8, "quarantine")]
    out = to_kafka_frame(relay_records(records, "behavior", "copy"))
    assert out.columns == ["topic", "key", "value"]
    assert sorted((r.topic, bytes(r.value)) for r in out.collect()) == [
        ("copy", b"1,2,3,pv,1731283200"), ("copy", b"\xff\xfe")]
