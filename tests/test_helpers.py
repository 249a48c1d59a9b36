from eventlens.session import materialize, new_work_dir, work_root
from eventlens.sources.tables import in_utc
from tests.sqlcheck import duck_result


def test_in_utc_reads_instants_as_utc_and_is_idempotent(small):
    sql = "SELECT min(ts) AS first_ts FROM sensor_readings"
    wrapped = in_utc(sql)
    assert in_utc(wrapped) == wrapped
    assert "smoke_levels" not in wrapped
    first = duck_result(small, wrapped).first_ts[0]
    assert first.tzinfo is None  # a plain timestamp, in UTC
    assert in_utc("SELECT 1 AS x") == "SELECT 1 AS x"


def test_work_folders_live_under_the_checkpoint_setting(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert work_root(spark) == root.rstrip("/")
    a, b = new_work_dir(spark, "stage"), new_work_dir(spark, "stage")
    assert a != b and a.startswith(root)


def test_materialize_round_trips(spark):
    df = spark.range(0, 100).selectExpr("id", "id * 2 AS twice")
    copy = materialize(df)
    assert sorted(tuple(r) for r in copy.collect()) == sorted(tuple(r) for r in df.collect())
