import pytest

from eventlens.functions.hashing import register_string_hash, string_hash


def java_hash(s: str, factor: int = 1) -> int:
    def wrap(x):
        x &= 0xFFFFFFFF
        return x - (1 << 32) if x >= (1 << 31) else x
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = wrap(31 * h + int.from_bytes(data[i:i + 2], "big"))
    return wrap(h * factor)


def test_hash_golden_value(spark):
    register_string_hash(spark, "id_hash_test", 31)
    row = spark.sql("SELECT id_hash_test('sensor_1') AS h").collect()[0]
    assert java_hash("sensor_1") == 1262115052
    assert row.h == 470860948


def test_hash_matches_brute_force_on_odd_strings(spark):
    words = ["", "#", "a##b##", "sensor_1", "héllo", "日本語", "emoji 😀 here", "x" * 300, None]
    df = spark.createDataFrame([(w,) for w in words], "s string")
    got = [r.h for r in df.select(string_hash("s", 12).alias("h")).collect()]
    assert got == [None if w is None else java_hash(w, 12) for w in words]


def test_plain_decimal_text(spark):
    from eventlens.functions.text import plain_decimal
    values = [35.2, -3.0, 0.0, -0.0, 21.4, 12345678.5, 0.0001, -0.00025, 1e7, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.t for r in df.select(plain_decimal("x").alias("t")).collect()]
    assert got == ["35.2", "-3.0", "0.0", "-0.0", "21.4", "12345678.5", "0.0001", "-0.00025", "10000000.0", None]
