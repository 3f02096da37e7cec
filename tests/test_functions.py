import hashlib

from pyspark.sql import functions as F

from marketlens.functions.numeric import round2, sample_hash, whole_days
from marketlens.functions.parse import parse_decimal, parse_timestamp
from marketlens.functions.text import normalize_text, state_city_key


def test_parse_timestamp_rejects_bad_text(spark):
    rows = [(" 2022-02-28 10:00:00 ",), ("2022-02-30 10:00:00",), ("31/12/2022 08:00",),
            ("0000-00-00 00:00:00",), ("",), ("n/a",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(parse_timestamp("s")).collect()]
    assert str(got[0]) == "2022-02-28 10:00:00"
    assert got[1:] == [None] * 6


def test_parse_decimal(spark):
    rows = [("4",), ("4.0",), (" 5",), ("NaN",), ("abc",), ("",), ("1d",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(parse_decimal("s")).collect()]
    assert got == [4.0, 4.0, 5.0, None, None, None, None, None]


def test_normalize_text_strips_unicode_space_and_tabs(spark):
    rows = [("\tSão Paulo  ",), ("  RJ ",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(normalize_text("s")).collect()]
    assert got == ["são paulo", "rj", None]


def test_state_city_key_keeps_separator_for_nulls(spark):
    df = spark.createDataFrame([(None, "rio")], "s string, c string")
    assert df.select(state_city_key("s", "c")).first()[0] == "_rio"


def test_whole_days_floor_elapsed_time(spark):
    df = spark.sql(
        "select timestamp_ntz'2022-01-01 23:00:00' a, timestamp_ntz'2022-01-02 01:00:00' b, "
        "timestamp_ntz'2022-01-01 21:00:00' c"
    )
    row = df.select(whole_days("a", "b").alias("x"), whole_days("a", "c").alias("y")).first()
    assert (row.x, row.y) == (0, -1)


def test_round2_half_even_on_scaled_value(spark):
    df = spark.createDataFrame([(0.125,), (0.545,), (1.015,)], "x double")
    assert [r[0] for r in df.select(round2("x")).collect()] == [0.12, 0.55, 1.01]


def test_sample_hash_matches_md5_prefix(spark):
    df = spark.createDataFrame([("abc", 3)], "order_id string, order_item_id long")
    got = df.select(sample_hash("order_id", "order_item_id")).first()[0]
    assert got == int(hashlib.md5(b"42:abc:3").hexdigest()[:8], 16)
    assert df.select(F.lit(1)).count() == 1
