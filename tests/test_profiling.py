import pytest

from marketlens.operators import profiling


@pytest.fixture
def values(spark):
    return spark.createDataFrame([(1.0, 7, "a"), (2.0, 7, "a"), (3.0, None, "a"), (10.0, 7, "a")],
                                 "x double, k long, g string")


def test_describe_numeric(values):
    r = profiling.describe_numeric(values, ["x"]).first()
    assert (r["count"], r.p25, r.p50, r.p75) == (4, 1.75, 2.5, 4.75)
    assert r.std == pytest.approx(4.082483, abs=1e-6)


def test_shape_stats(values):
    r = profiling.shape_stats(values, ["x"]).first()
    assert r.skewness == pytest.approx(1.018234, abs=1e-6)
    assert r.kurtosis == pytest.approx(-0.7696, abs=1e-4)
    assert r.iqr == 3.0


def test_histogram_last_bin_is_closed(values):
    rows = profiling.histogram(values, ["x"], bins=3).orderBy("bin").collect()
    assert [r.row_count for r in rows] == [3, 0, 1]


def test_box_stats(values):
    r = profiling.box_stats(values, "x", "g").first()
    assert (r.lower_whisker, r.upper_whisker, r.outliers) == (1.0, 4.75, 1)


def test_narrow_types(spark):
    df = spark.createDataFrame([(1.0, 1.5, 7, 2**31, None)], "a double, b double, c long, d long, e double")
    got = {r.column_name: r.to_type for r in profiling.narrow_types(df).collect()}
    assert got == {"a": "bigint", "b": "float", "c": "int", "d": "bigint", "e": "double"}


def test_duplicate_count_treats_nan_and_null_as_equal(spark):
    df = spark.createDataFrame([(float("nan"), None), (float("nan"), None), (1.0, "x")], "a double, b string")
    r = profiling.duplicate_count({"t": df}).first()
    assert (r.row_count, r.distinct_rows, r.duplicate_rows) == (3, 2, 1)


def test_box_stats_overall(values):
    r = profiling.box_stats(values, "x").first()
    assert (r.n, r.q1, r.q3, r.lower_whisker, r.upper_whisker, r.outliers) == (4, 1.75, 4.75, 1.0, 4.75, 1)
