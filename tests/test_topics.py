import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from wattframe.plans import topics
from wattframe.schemas import TOPIC_SCHEMA
from wattframe.sources.messages import parse_weather_messages, rejected_weather

JOBS = [
    "weather_message_parse",
    "bronze_weather_hourly",
    "complete_weather_blocks",
    "serving_features",
    "forecast_message_decode",
    "latest_forecast_by_key",
    "keyed_forecast_upsert",
    "keyed_table_replay",
    "site_day_corrections",
    "site_daily_rollup",
    "building_daily_predicted",
    "retained_forecasts",
    "retained_site_days",
    "dashboard_refresh",
    "feed_counts",
    "recent_predictions",
    "site_predicted_vs_actual",
    "building_predicted_vs_actual",
    "comparison_tail",
    "entity_catalog",
    "forecast_rmsle",
]


def test_encoded_blocks_parse_back_to_the_blocks(spark, small):
    blocks = topics.complete_weather_blocks(spark, small)
    encoded = topics.weather_message_encode(spark, small).collect()
    by_key = {r["record_key"]: r for r in blocks.collect()}
    assert len(encoded) == len(by_key)
    for rec in encoded:
        body = json.loads(rec["value"])
        row = by_key[rec["key"]]
        assert body["site_id"] == row["site_id"] and body["hour_block"] == row["hour_block"]
        assert body["date"] == row["date"].isoformat()
        assert body["avg_air_temperature_6h"] == row["avg_air_temperature_6h"]
        assert body["weather_rows_in_block"] == row["weather_rows_in_block"]
        assert body["event_time"].endswith("Z") and "." in body["event_time"]


def test_a_message_is_either_decoded_or_set_aside(spark, odd):
    messages = spark.read.parquet(f"{odd}/weather_messages.parquet"), spark.read.parquet(f"{odd}/block_forecast_messages.parquet")
    aside = topics.topic_quarantine(spark, odd).cache()
    for name, all_messages, decoded in zip(("weather", "forecast"), messages, (topics.weather_message_parse(spark, odd), topics.forecast_message_decode(spark, odd))):
        places = [df.select("partition", "offset") for df in (aside.where(F.col("topic") == name), decoded)]
        assert places[0].join(places[1], ["partition", "offset"]).count() == 0
        assert places[0].count() + places[1].count() == all_messages.count()
    assert aside.where(F.size("bad_fields") == 0).count() == 0


def test_rejected_messages_name_their_faults(spark):
    # Made-up messages with one fault each.
    good = {m: 1 for m in ("air_temperature", "cloud_coverage", "dew_temperature", "sea_level_pressure", "wind_direction", "wind_speed")}
    good |= {"site_id": 1, "timestamp": "2022-10-01T00:00:00", "weather_ts": 1675209600, "season_peak": 0.0}
    broken = {**good, "timestamp": "soon", "wind_speed": "NaN"}
    values = [json.dumps(good), json.dumps({**good, "month": None}), json.dumps(broken), json.dumps({}), json.dumps(good)[:-4], "[1]", "3", "null", "", "no"]
    values = [v.encode() for v in values] + [b"{\xff}"]
    rows = [(b"k", v, 0, i, dt.datetime(2023, 1, 1)) for i, v in enumerate(values)]
    topic = spark.createDataFrame(rows, TOPIC_SCHEMA)
    found = {r.offset: r.bad_fields for r in rejected_weather(topic).collect()}
    assert found[2] == ["timestamp", "wind_speed"] and len(found[3]) == 10
    assert [found[i] for i in range(4, 11)] == [None] * 7
    assert sorted(r.offset for r in parse_weather_messages(topic).collect()) == [0, 1]
