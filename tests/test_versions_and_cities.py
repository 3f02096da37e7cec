"""Stored versions, standard city names and drill-down totals, over small rows made up for the test."""

import pytest

from marketlens.operators import baskets, cities
from marketlens.plans import jobs, runs
from marketlens.sources.versions import read_version, store_version, stored_versions, version_changes


def test_versions_stay_as_stored_and_changes_are_counted(spark, tmp_path):
    folder = str(tmp_path)
    make = lambda rows: spark.createDataFrame(rows, "id string, v int")
    assert version_changes(spark, folder, "id").count() == 0
    store_version(make([("a", 1), ("b", None), ("c", 3)]), folder, "2022-01")
    store_version(make([("a", 1), ("b", 2), ("d", None)]), folder, "2022-03")
    store_version(make([]), folder, "2022-04")
    store_version(make([("x", 9)]), folder, "2022-01")
    (tmp_path / "2022-02" / "stopped").mkdir(parents=True)
    assert list(stored_versions(spark, folder)) == ["2022-01", "2022-03", "2022-04"]
    assert sorted(map(tuple, read_version(spark, folder, "2022-01").collect())) == [("a", 1), ("b", None), ("c", 3)]
    assert sorted(map(tuple, version_changes(spark, folder, "id").collect())) == [
        ("2022-01", 3, 3, 0, 0, 0), ("2022-03", 3, 1, 1, 1, 1), ("2022-04", 0, 0, 3, 0, 0)]
    with pytest.raises(ValueError):
        store_version(make([]), folder, "../elsewhere")


def test_spellings_of_a_city_share_its_most_frequent_name(spark, tmp_path):
    make = lambda side, rows: spark.createDataFrame(rows, f"{side}_state string, {side}_city string")
    tables = {
        "customers": make("customer", [("sp", "são paulo")] * 2 + [("sp", "sao paulo"), ("rj", "sao paulo"), ("sp", "-"), ("sp", None)]),
        "sellers": make("seller", [("sp", "sao paulo / sp"), ("sp", "sao paulo - brasil"), ("sp", "d'oeste"), ("sp", "doeste")]),
        "geolocation": make("geolocation", [(None, "sao-paulo"), (None, "sao paulo")]),
    }
    found = {(r[0], r[1]): (r[2], r[3]) for r in runs.standard_cities_run(tables, str(tmp_path)).collect()}
    assert found == {
        ("sp", "são paulo"): ("sao paulo", 2), ("sp", "sao paulo"): ("sao paulo", 1), ("sp", "sao paulo / sp"): ("sao paulo", 1),
        ("sp", "sao paulo - brasil"): ("sao paulo", 1), ("rj", "sao paulo"): ("sao paulo", 1), ("sp", "-"): ("-", 1), ("sp", None): (None, 1),
        ("sp", "d'oeste"): ("d'oeste", 1), ("sp", "doeste"): ("d'oeste", 1), (None, "sao-paulo"): ("sao paulo", 1), (None, "sao paulo"): ("sao paulo", 1)}
    for name, side in cities.PLACES.items():
        assert spark.read.parquet(f"{tmp_path}/{name}").count() == tables[name].count()


def test_repeated_lines_change_no_pair(spark):
    lines = spark.createDataFrame([("1", "a"), ("1", "b"), ("1", "b"), ("2", "a"), ("3", "c"), (None, "a")], "order_id string, product_id string")
    rows = baskets.bought_together(baskets.baskets(lines)).collect()
    assert [tuple(r) for r in rows] == [("a", "b", 1, 2, 1, 1.5)]


def test_drilldown_levels_add_up(spark, data_root):
    rows = jobs.dashboard_drilldown(spark, f"{data_root}/sf0.001").groupBy("time_level", "place_level").pivot("order_stage").sum("orders").collect()
    totals = {(r["all"], sum(v or 0 for c, v in r.asDict().items() if c not in ("time_level", "place_level", "all"))) for r in rows}
    assert len(rows) == 12 and len(totals) == 1 and len(set(totals.pop())) == 1
