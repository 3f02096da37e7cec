from marketlens.operators import basic


def test_projection_and_filters(spark):
    df = spark.createDataFrame([(1, "a", 2.0), (0, None, -1.0), (3, "c", None)], "n int, s string, x double")
    assert basic.select_existing(df, ["x", "missing", "n"]).columns == ["x", "n"]
    assert basic.select_by_type(df, "numeric").columns == ["n", "x"]
    assert basic.drop_incomplete(df, ["s", "x"]).count() == 1
    assert basic.filter_positive(df, ["n", "x"]).count() == 1
    assert basic.filter_members(df, "s", ["a", "c"]).count() == 2


def test_fill_and_impute(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, "x"), (3.0, None), (10.0, None), (None, None)], "v double, t string")
    filled = basic.fill_constants(basic.impute_median(df, ["v"]), {"t": "unknown"}).collect()
    assert filled[-1].v == 2.5 and filled[0].t == "unknown"


def test_quantile_flag_and_bins(spark):
    df = spark.createDataFrame([(10.0,), (20.0,), (50.0,), (100.0,)], "p double")
    flagged = basic.quantile_flag(df, "p", 0.95, "hi").where("hi = 1").collect()
    assert [r.p for r in flagged] == [100.0]
    labels = basic.bin_labels(
        spark.createDataFrame([(0.0,), (2.0,), (2.5,), (4.0,), (4.5,), (6.0,)], "s double"),
        "s", [-0.1, 0, 2, 3, 4, 5], ["no_review", "poor", "fair", "good", "excellent"], "q",
    )
    assert [r.q for r in labels.collect()] == ["no_review", "poor", "fair", "good", "excellent", None]


def test_calendar_parts_monday_is_zero(spark):
    df = spark.sql("select timestamp_ntz'2024-01-01 13:05:00' ts")
    r = basic.calendar_parts(df, "ts").first()
    assert (r.order_year, r.order_month, r.order_day_of_week, r.order_hour) == (2024, 1, 0, 13)


def test_normalize_columns_and_headers(spark):
    from marketlens.sources.tables import normalize_headers

    df = spark.createDataFrame([("\tSÃO Paulo ", "x")], "c string, d string")
    assert basic.normalize_columns(df, ["c"]).first().c == "são paulo"
    renamed = normalize_headers(spark.createDataFrame([(1, 2)], ["\ufeff Order ID", "b"]))
    assert renamed.columns == ["order_id", "b"]
    assert normalize_headers(renamed, ["x", "y"]).columns == ["x", "y"]
