"""Golden cases on small hand-made rows (the ids, dates and values are made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wattframe.functions.keys import block_record_key, day_record_key
from wattframe.functions.time_blocks import hour_block_of_hour
from wattframe.operators import forecasts as FC
from wattframe.sources.topics import site_partition

D = dt.date


def test_hour_blocks(spark):
    df = spark.createDataFrame([(0,), (5,), (6,), (12,), (23,), (None,)], "h int")
    got = [r[0] for r in df.select(hour_block_of_hour("h")).collect()]
    assert got == ["00-06", "00-06", "06-12", "12-18", "18-24", None]


def test_record_keys(spark):
    df = spark.createDataFrame([("101", "7", D(2022, 1, 1), "00-06")], "b string, s string, d date, h string")
    row = df.select(block_record_key("b", "d", "h"), day_record_key("s", "d")).first()
    assert tuple(row) == ("101|2022-01-01|00-06", "7|2022-01-01")


def _block(site, building, day, label, energy=1.0, at=0):
    t = dt.datetime(2022, 1, day, 0, 0, at)
    return (site, building, D(2022, 1, day), label, energy, t, t, t, t, 0, at)


BLOCK_SCHEMA = (
    "site_id string, building_id string, date date, hour_block string, energy_consumption_6h double, "
    "event_time timestamp, wdw_start timestamp, wdw_end timestamp, message_ts timestamp, partition int, offset long"
)


def test_site_routing(spark):
    ok = spark.createDataFrame([("0",), ("15",)], "site_id string")
    assert [r[0] for r in ok.select(site_partition("site_id", 16)).collect()] == [0, 15]
    for bad in ("16", "-1"):
        with pytest.raises(Exception):
            spark.createDataFrame([(bad,)], "site_id string").select(site_partition("site_id", 16)).collect()


def test_latest_version_replaces_without_double_counting(spark):
    rows = [_block("2", "10", 1, "00-06", 1.5, 1), _block("2", "10", 1, "00-06", 2.0, 2), _block("2", "10", 1, "06-12", 3.0, 3)]
    df = spark.createDataFrame(rows, BLOCK_SCHEMA).withColumn("record_key", block_record_key("building_id", "date", "hour_block"))
    day = FC.building_daily(FC.last_arrival(df, ["record_key"])).first()
    assert (day["predicted_daily"], day["block_count"]) == (5.0, 2)


@pytest.mark.parametrize("days,keep,first", [(31, 30, 2), (5, 3, 3)])
def test_retention(spark, days, keep, first):
    rows = [(f"k{d}", D(2022, 1, d)) for d in range(1, days + 1)]
    df = spark.createDataFrame(rows, "record_key string, date date")
    kept = sorted(r["date"].day for r in FC.within_retention(df, keep).collect())
    assert kept == list(range(first, days + 1))


def test_recent_keys(spark):
    def arrivals(keys):
        return spark.createDataFrame(
            [(k, dt.datetime(2023, 1, 1, 0, 0, i), 0, i) for i, k in enumerate(keys)],
            "record_key string, message_ts timestamp, partition int, offset long",
        )

    first = FC.most_recent(FC.last_arrival(arrivals(["a", "b", "c"]), ["record_key"]), 2)
    assert sorted(r[0] for r in first.collect()) == ["b", "c"]
    again = FC.most_recent(FC.last_arrival(arrivals(["a", "b", "c", "a"]), ["record_key"]), 2)
    assert sorted(r[0] for r in again.collect()) == ["a", "c"]


def _weather(rows):
    """Hourly weather with every measure equal to the given air temperature."""
    full = [(s, t, v, v, v, v, v, v) for s, t, v in rows]
    return (full, "site_id string, timestamp timestamp, air_temperature double, cloud_coverage double, "
            "dew_temperature double, sea_level_pressure double, wind_direction double, wind_speed double")


def test_imputation_falls_back_from_day_to_site_to_all(spark):
    from wattframe.operators.weather import impute_weather

    def t(day, hour):
        return dt.datetime(2022, 1, day, hour)

    rows, schema = _weather([
        ("A", t(1, 0), 10.0), ("A", t(1, 1), 20.0), ("A", t(1, 2), None),
        ("A", t(2, 0), 60.0), ("A", t(3, 0), None), ("B", t(1, 0), 110.0), ("C", t(1, 0), None),
    ])
    got = {(r["site_id"], r["timestamp"]): r["air_temperature"] for r in impute_weather(spark.createDataFrame(rows, schema)).collect()}
    assert got[("A", t(1, 2))] == 15.0
    assert got[("A", t(3, 0))] == 30.0
    assert got[("C", t(1, 0))] == 50.0


def test_peak_months(spark):
    from wattframe.operators.weather import extreme_months, peak_months

    rows = [("five", m, float(m)) for m in range(1, 6)] + [("twelve", m, float(m * 3 % 13)) for m in range(1, 13)]
    months = spark.createDataFrame(rows, "site_id string, month int, avg_air_temp double")
    got = {r["site_id"]: r["n"] for r in peak_months(extreme_months(months)).groupBy("site_id").agg(F.count("*").alias("n")).collect()}
    assert got == {"five": 5, "twelve": 6}


def test_partial_blocks_train_but_do_not_score(spark):
    from wattframe.operators.weather import weather_blocks

    def t(hour):
        return dt.datetime(2022, 1, 1, hour)

    rows, schema = _weather([("A", t(h), 1.0) for h in range(5)] + [("A", t(4), 1.0)])
    hourly = spark.createDataFrame(rows, schema).withColumn("season_peak", F.lit(0))
    assert weather_blocks(hourly, min_hours=1).count() == 1
    assert weather_blocks(hourly, min_hours=6).count() == 0


def test_weather_messages_with_unusable_fields_are_dropped(spark):
    import json

    from wattframe.sources.messages import parse_weather_messages

    # Made-up topic records: one good, one truncated, one with text, one with NaN, one without month.
    good = {"month": 1, "site_id": 3, "timestamp": "2022-01-01 05:00:00", "air_temperature": 1.5, "cloud_coverage": 2,
            "dew_temperature": 0, "sea_level_pressure": 1000, "wind_direction": 90, "wind_speed": 1, "season_peak": 0.0,
            "weather_ts": 1675209600}
    bodies = [json.dumps(good), json.dumps(good)[:40], json.dumps({**good, "air_temperature": "abc"}),
              json.dumps({**good, "wind_speed": "NaN"}), json.dumps({k: v for k, v in good.items() if k != "month"})]
    topic = spark.createDataFrame(
        [(b"site-3", b.encode(), 3, i, dt.datetime(2023, 2, 1)) for i, b in enumerate(bodies)],
        "key binary, value binary, partition int, offset long, timestamp timestamp",
    )
    got = sorted(parse_weather_messages(topic).collect(), key=lambda r: r["offset"])
    assert [r["offset"] for r in got] == [0, 4]
    assert got[0]["site_id"] == "3" and got[0]["timestamp"] == dt.datetime(2022, 1, 1, 5)
    assert got[1]["month"] is None
    assert got[0]["event_time"] == dt.datetime(2023, 2, 1)
