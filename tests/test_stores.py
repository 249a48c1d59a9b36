import duckdb
import pytest

from eventlens.plans import stores
from eventlens.sinks.stores import JdbcUpsertSink
from tests.fakes import FileHashClient, FileSearchClient
from tests.sqlcheck import assert_same


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_content_matches_sql(spark, request, scale):
    folder = request.getfixturevalue(scale)
    assert_same(stores.sensor_latest_upsert(spark, folder), folder, stores.SENSOR_LATEST_SQL)
    assert_same(stores.sensor_hash_store(spark, folder), folder, stores.SENSOR_HASH_SQL)
    assert_same(stores.sensor_search_index(spark, folder), folder, stores.SENSOR_SEARCH_SQL)


def test_hash_store_written_twice_is_unchanged(spark, small, tmp_path):
    root = str(tmp_path)
    def factory():
        return FileHashClient(root)
    first = stores.sensor_hash_store(spark, small, factory).collect()
    again = stores.sensor_hash_store(spark, small, factory).collect()
    assert first == again
    assert_same(stores.sensor_hash_store(spark, small, factory), small, stores.SENSOR_HASH_SQL)


def test_search_index_replay_overwrites(spark, small, tmp_path):
    root = str(tmp_path)
    def factory():
        return FileSearchClient(root)
    stores.sensor_search_index(spark, small, factory)
    assert_same(stores.sensor_search_index(spark, small, factory), small, stores.SENSOR_SEARCH_SQL)


def test_upsert_keeps_the_latest_row_of_each_key():
    sink = JdbcUpsertSink("jdbc:x", "latest", "sensor_id", ["ts", "reading_id"], ["temperature"])
    db = duckdb.connect()
    for table in ("latest", "stg"):
        db.execute(f"CREATE TABLE {table} (sensor_id TEXT, ts INT, reading_id INT, temperature DOUBLE)")
    db.execute("INSERT INTO latest VALUES ('older', 1, 5, 1.0), ('tie', 2, 5, 2.0), ('newer', 9, 1, 3.0), ('kept', 1, 1, 4.0)")
    db.execute("INSERT INTO stg VALUES ('older', 2, 1, 10.0), ('tie', 2, 6, NULL), ('newer', 8, 9, 30.0), ('fresh', 1, 1, 50.0)")
    for _ in range(2):  # a repeated batch changes nothing
        for sql in sink.upsert_statements("stg"):
            db.execute(sql)
        assert sorted(db.execute("SELECT * FROM latest").fetchall()) == [
            ("fresh", 1, 1, 50.0), ("kept", 1, 1, 4.0), ("newer", 9, 1, 3.0), ("older", 2, 1, 10.0), ("tie", 2, 6, None)]
