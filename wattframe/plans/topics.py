"""Jobs over the two topics: decoding, live weather blocks, forecast rollups and serving views."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.config import RECENT_LIMIT, RETENTION_DAYS
from wattframe.functions.metrics import rmsle
from wattframe.operators import buildings as B
from wattframe.operators import forecasts as FC
from wattframe.operators import meters as M
from wattframe.operators import serving as S
from wattframe.operators.rollups import site_day_rollup
from wattframe.plans.training import model_in_use
from wattframe.schemas import BUILDING_BLOCK_COLUMNS, SITE_DAY_COLUMNS, TOPIC_SCHEMA, WEATHER_BLOCK_COLUMNS
from wattframe.session import fresh_location
from wattframe.sources.keyed_table import KeyedTable
from wattframe.sources.messages import (
    decode_forecast_messages,
    encode_records,
    parse_weather_messages,
    rejected_forecasts,
    rejected_weather,
)
from wattframe.sources.tables import read_buildings, read_forecast_topic, read_meters, read_weather_topic
from wattframe.functions.keys import block_record_key, hour_record_key
from wattframe.functions.time_blocks import with_calendar
from wattframe.sources.topics import TopicSpec, create_topic, write_topic_batch
from wattframe.streaming.weather import score_rows

LATEST_COLUMNS = (*BUILDING_BLOCK_COLUMNS, "partition", "offset")


# Weather topic ------------------------------------------------------------------------


def weather_message_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed weather messages; unusable records dropped."""
    return parse_weather_messages(read_weather_topic(spark, data_dir))


def bronze_rows(parsed: DataFrame) -> DataFrame:
    """Parsed weather with date, hour, block and the hourly record key; no de-duplication."""
    return with_calendar(parsed, "timestamp").withColumn("weather_record_key", hour_record_key("site_id", "timestamp"))


def bronze_weather_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decoded weather message with its calendar tags and hourly key."""
    return bronze_rows(weather_message_parse(spark, data_dir))


def complete_weather_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete 6-hour site blocks from the live feed, with bounds and key."""
    return FC.complete_blocks(weather_message_parse(spark, data_dir))


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete live blocks fanned out to the buildings of their site, inputs all known."""
    dim = B.building_dimension(read_buildings(spark, data_dir))
    return S.serving_rows(complete_weather_blocks(spark, data_dir), dim)


def weather_message_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete weather blocks as keyed JSON topic records."""
    blocks = complete_weather_blocks(spark, data_dir)
    return encode_records(blocks, F.col("record_key"), list(WEATHER_BLOCK_COLUMNS))


# Forecast topic -----------------------------------------------------------------------


def forecast_message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed building-block forecasts; records lacking a required field dropped."""
    return decode_forecast_messages(read_forecast_topic(spark, data_dir))


def latest_forecast_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last-arrived version of every forecast block."""
    return FC.last_arrival(forecast_message_decode(spark, data_dir), ["record_key"]).select(*LATEST_COLUMNS)


def first_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first-arrived version of every forecast block."""
    return FC.first_arrival(forecast_message_decode(spark, data_dir), ["record_key"])


def site_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site-day forecast totals with block coverage and completeness."""
    counts = B.site_building_counts(read_buildings(spark, data_dir))
    return site_day_rollup(first_forecasts(spark, data_dir), counts)


def building_daily_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted energy per building and day over the latest block versions."""
    return FC.building_daily(latest_forecast_by_key(spark, data_dir))


def retained_forecasts(spark: SparkSession, data_dir: str, retention_days: int = RETENTION_DAYS) -> DataFrame:
    """Latest forecast blocks dated within the retention window of the feed."""
    return FC.within_retention(latest_forecast_by_key(spark, data_dir), retention_days)


def retained_site_days(spark: SparkSession, data_dir: str, retention_days: int = RETENTION_DAYS) -> DataFrame:
    """Site-day totals dated within the retention window of the site-day feed."""
    return FC.within_retention(site_daily_rollup(spark, data_dir), retention_days)


def dashboard_refresh(spark: SparkSession, data_dir: str, retention_days: int = RETENTION_DAYS) -> DataFrame:
    """The serving view: predicted energy per building and day over retained blocks."""
    return FC.building_daily(retained_forecasts(spark, data_dir, retention_days))


def feed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages received and rows retained by the building serving feed."""
    feed = F.lit("building").alias("feed")
    received = read_forecast_topic(spark, data_dir).agg(F.count(F.lit(1)).alias("received")).select(feed, "received")
    retained = dashboard_refresh(spark, data_dir).agg(F.count(F.lit(1)).alias("retained")).select(feed, "retained")
    return received.join(retained, "feed", "inner")


def recent_predictions(spark: SparkSession, data_dir: str, limit: int = RECENT_LIMIT) -> DataFrame:
    """The most recently written forecast blocks, at most ``limit``."""
    latest = FC.last_arrival(forecast_message_decode(spark, data_dir), ["record_key"])
    return FC.most_recent(latest, limit).select(*LATEST_COLUMNS)


def site_predicted_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted and metered daily energy per site, on days both exist."""
    predicted = site_daily_rollup(spark, data_dir).select(
        "site_id", "date", F.col("daily_consumption_site").alias("predicted_daily")
    )
    dim = B.building_dimension(read_buildings(spark, data_dir))
    actual = M.site_daily_actual(read_meters(spark, data_dir), dim)
    return S.compare_daily(predicted, actual, ["site_id", "date"]).select("site_id", "date", "predicted_daily", "real_daily")


def building_predicted_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted and metered daily energy per building, on days both exist."""
    predicted = building_daily_predicted(spark, data_dir).select("site_id", "building_id", "date", "predicted_daily")
    actual = M.building_daily_actual(read_meters(spark, data_dir))
    return S.compare_daily(predicted, actual, ["building_id", "date"]).select(
        "site_id", "building_id", "date", "predicted_daily", "real_daily"
    )


def comparison_tail(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """The last matched days of predicted versus metered energy per site and building."""
    return S.comparison_tail(site_predicted_vs_actual(spark, data_dir), building_predicted_vs_actual(spark, data_dir), days)


def entity_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites, and buildings per site, of the retained serving feeds, in display order."""
    blocks = [retained_forecasts(spark, data_dir), recent_predictions(spark, data_dir)]
    return S.entity_catalog(blocks, [retained_site_days(spark, data_dir)])


def forecast_rmsle(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSLE of the latest block forecasts against metered block energy, with and without
    clipping negative labels; fails when no forecast has a metered block."""
    latest = latest_forecast_by_key(spark, data_dir)
    metered = M.meter_block_energy(read_meters(spark, data_dir))
    pairs = latest.join(metered, ["building_id", "date", "hour_block"], "inner").filter(
        F.col("energy_consumption_6h").isNotNull() & F.col("energy_6h").isNotNull()
    )
    p, y = F.col("energy_consumption_6h"), F.col("energy_6h")
    agg = pairs.agg(
        F.count(F.lit(1)).alias("pairs"),
        rmsle(p, y, clip_label=False).alias("rmsle"),
        rmsle(p, y, clip_label=True).alias("rmsle_clipped"),
    )
    return agg.select(
        F.when(F.col("pairs") > 0, F.col("pairs")).otherwise(F.raise_error(F.lit("no forecast has a metered block"))).cast("long").alias("pairs"),
        "rmsle",
        "rmsle_clipped",
    )


def _forecast_table(path: str, decoded: DataFrame) -> KeyedTable:
    """A table of forecast blocks in which the newest event wins, then the later arrival.

    Rows keep their own arrival, so a batch that is applied again later never replaces a newer one.
    """
    schema = decoded.select(*BUILDING_BLOCK_COLUMNS, *FC.ARRIVAL).schema
    return KeyedTable(path, schema, ("record_key",), ("event_time", *FC.ARRIVAL))


def keyed_forecast_upsert(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Upserts decoded forecasts into a keyed table and returns its current rows.

    Key ``record_key``, newest ``event_time`` wins, ties to the later arrival; partitioned by ``site_id``.
    """
    decoded = forecast_message_decode(spark, data_dir)
    table = _forecast_table(table_path or fresh_location(spark, "gold_building_6h"), decoded)
    table.apply(decoded, 1)
    return table.rows(spark).select(*BUILDING_BLOCK_COLUMNS)


def keyed_table_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does a keyed table survive a replay? Its rows after applying the forecast topic twice, each with ``unchanged``."""
    decoded = forecast_message_decode(spark, data_dir)
    table = _forecast_table(fresh_location(spark, "replayed_blocks"), decoded)
    states = []
    for commit in (1, 2):
        table.apply(decoded, commit)
        # A table read before the second application lists only the files of the first.
        record = F.struct(*BUILDING_BLOCK_COLUMNS)
        states.append(table.rows(spark).groupBy("record_key").agg(F.count("*").alias(f"n{commit}"), F.max(record).alias(f"row{commit}")))
    both = states[0].join(states[1], "record_key", "full")
    same = (F.col("n1") == 1) & (F.col("n2") == 1) & F.col("row1").eqNullSafe(F.col("row2"))
    return both.select("row2.*", F.coalesce(same, F.lit(False)).alias("unchanged"))


def topic_quarantine(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Which messages could not be used, and why? Everything that decoding drops from either topic.

    The rows are written to a quarantine table at ``table_path``, by default a new one, and read back.
    """
    weather = rejected_weather(read_weather_topic(spark, data_dir)).withColumn("topic", F.lit("weather"))
    forecasts = rejected_forecasts(read_forecast_topic(spark, data_dir)).withColumn("topic", F.lit("forecast"))
    rows = weather.union(forecasts).select("topic", "partition", "offset", "message_ts", "value", "bad_fields")
    path = table_path or fresh_location(spark, "quarantine")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def site_day_corrections(spark: SparkSession, data_dir: str, published: TopicSpec | None = None) -> DataFrame:
    """Which published site-days are out of date because blocks were forecast again?

    Compares the first version of every block, which site-days were made from, with its newest one. The site-days
    concerned are computed anew and published to ``published``, by default a new topic.
    """
    decoded = forecast_message_decode(spark, data_dir)
    first, newest = FC.first_arrival(decoded, ["record_key"]), FC.newest_version(decoded, ["record_key"])
    day, value = ["site_id", "date"], F.col("energy_consumption_6h")
    # One row per block and site-day; a version that names another day leaves its side null.
    sides = first.select(*day, "record_key", F.lit(0).alias("side"), "hour_block", value).union(newest.select(*day, "record_key", F.lit(1), "hour_block", value))
    content = F.struct("hour_block", "energy_consumption_6h")
    blocks = sides.groupBy(*day, "record_key").agg(F.max(F.when(F.col("side") == 0, content)).alias("old"), F.max(F.when(F.col("side") == 1, content)).alias("new"))
    days = blocks.groupBy(*day).agg(
        F.count_if(~F.col("old").eqNullSafe(F.col("new"))).alias("changed_blocks"),
        F.sum("old.energy_consumption_6h").alias("published_total"),
        F.sum("new.energy_consumption_6h").alias("corrected_total"),
    )
    changed = days.where("changed_blocks > 0")
    corrected = site_day_rollup(newest.join(changed.select(*day), day, "left_semi"), B.site_building_counts(read_buildings(spark, data_dir)))
    spec = published or TopicSpec("site_daily", path=fresh_location(spark, "site_daily_corrections"))
    write_topic_batch(encode_records(corrected, F.col("record_key"), list(SITE_DAY_COLUMNS)), spec)
    return changed


def missing_forecast_backfill(
    spark: SparkSession, data_dir: str, model_path: str | None = None, published: TopicSpec | None = None
) -> DataFrame:
    """Which building blocks have complete weather but never got a forecast? They are scored and published.

    ``published`` is the topic that the forecasts go to, by default a new one. What it already holds
    counts as received, so a second run over the same topic finds nothing to do.
    """
    spec = published or TopicSpec("block_forecast_messages", path=fresh_location(spark, "forecast_backfill"))
    create_topic(spark, spec)
    received = read_forecast_topic(spark, data_dir).union(spark.read.schema(TOPIC_SCHEMA).parquet(spec.path))
    due = serving_features(spark, data_dir).withColumn("record_key", block_record_key("building_id", "date", "hour_block"))
    missing = due.join(decode_forecast_messages(received).select("record_key").distinct(), "record_key", "left_anti")
    model = PipelineModel.load(model_path or model_in_use(spark, data_dir))
    scored = score_rows(missing.drop("record_key"), model).withColumnRenamed("prediction", "energy_consumption_6h").select(*BUILDING_BLOCK_COLUMNS)
    path = fresh_location(spark, "missing_forecasts")
    scored.write.parquet(path)
    rows = spark.read.schema(scored.schema).parquet(path)
    write_topic_batch(encode_records(rows, F.col("record_key"), list(BUILDING_BLOCK_COLUMNS)), spec)
    return rows
