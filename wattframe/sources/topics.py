"""Topics: keyed JSON records with a partition, an offset and a broker time.

A topic is any DataFrame with ``key, value, partition, offset, timestamp``. With the
Kafka connector on the class path, :class:`TopicSpec` with ``bootstrap`` reads and
writes a Kafka topic; otherwise a topic is a folder of Parquet files, one or more per
published batch, read as a stream with a per-trigger file cap.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattframe.config import WEATHER_MEASURES
from wattframe.schemas import TOPIC_SCHEMA
from wattframe.session import use_utc
from wattframe.sources.tables import stream_source_path


@dataclass(frozen=True)
class TopicSpec:
    """Where a topic lives: a Kafka topic (``bootstrap`` set) or a Parquet folder (``path``)."""

    name: str
    path: str | None = None
    bootstrap: str | None = None
    partitions: int = 16

    @property
    def is_kafka(self) -> bool:
        return self.bootstrap is not None


def kafka_source_options(spec: TopicSpec, live: bool = False, max_per_trigger: int | None = None) -> dict:
    """Source options: ``live`` starts at the latest offset, otherwise at the earliest."""
    opts = {
        "kafka.bootstrap.servers": spec.bootstrap,
        "subscribe": spec.name,
        "startingOffsets": "latest" if live else "earliest",
        "minPartitions": str(spec.partitions),
        "failOnDataLoss": "false",
    }
    if max_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_per_trigger)
    return opts


def read_topic_stream(spark: SparkSession, spec: TopicSpec, max_per_trigger: int | None = None, live: bool = False) -> DataFrame:
    """A streaming topic; ``max_per_trigger`` caps offsets (Kafka) or files (folder) per trigger."""
    use_utc(spark)
    if spec.is_kafka:
        return (
            spark.readStream.format("kafka")
            .options(**kafka_source_options(spec, live, max_per_trigger))
            .load()
            .select("key", "value", "partition", "offset", "timestamp")
        )
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    return reader.parquet(stream_source_path(spec.path))


def _next_offset(spark: SparkSession, path: str) -> int:
    """One more than the greatest offset in a topic folder, 0 for a new one."""
    try:
        last = spark.read.schema(TOPIC_SCHEMA).parquet(path).agg(F.max("offset")).first()[0]
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return 0
        raise
    return 0 if last is None else last + 1


def create_topic(spark: SparkSession, spec: TopicSpec) -> None:
    """Makes the folder of a recorded topic, so that it can be read before the first record; brokers make their own."""
    if not spec.is_kafka:
        spark.createDataFrame([], TOPIC_SCHEMA).write.mode("append").parquet(spec.path)


def write_topic_batch(records: DataFrame, spec: TopicSpec) -> None:
    """Appends ``key``/``value`` (and optional ``partition``) records to a topic.

    Offsets and broker time are assigned on write, as a broker would: offsets go on after
    the greatest one in the topic, so they are unique and rise from batch to batch.
    """
    cols = set(records.columns)
    if spec.is_kafka:
        out = records.select("key", "value", *(["partition"] if "partition" in cols else []))
        out.write.format("kafka").option("kafka.bootstrap.servers", spec.bootstrap).option("topic", spec.name).save()
        return
    part = F.col("partition") if "partition" in cols else F.abs(F.hash("key")) % F.lit(spec.partitions)
    out = records.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        part.cast("int").alias("partition"),
        (F.lit(_next_offset(records.sparkSession, spec.path)) + F.monotonically_increasing_id()).alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )
    out.write.mode("append").parquet(spec.path)


def site_partition(site_id: str | Column, partition_count: int) -> Column:
    """Integer site id as the topic partition; fails the job for an id outside [0, count)."""
    s = F.col(site_id) if isinstance(site_id, str) else site_id
    p = s.try_cast("int")
    ok = s.rlike("^[0-9]+$") & p.isNotNull() & (p < F.lit(partition_count))
    return F.when(ok, p).otherwise(
        F.raise_error(F.concat(F.lit("site id outside [0, "), F.lit(str(partition_count)), F.lit("): "), F.coalesce(s, F.lit("null"))))
    ).cast("int")


def weather_replay_records(
    weather: DataFrame, hours_per_batch: int, partition_count: int, pause_seconds: float
) -> DataFrame:
    """Season-flagged hourly weather as live-topic records in send batches.

    Distinct observation hours are numbered in time order and grouped ``hours_per_batch``
    at a time. Only the distinct hours are ranked in one ordered window (one row per
    hour of the covered period, a few tens of thousands per decade), then joined back.
    ``weather_ts`` is the send time: the job's start plus ``batch * pause_seconds``.
    """
    stamps = weather.select("timestamp").distinct()
    ranked = stamps.withColumn(
        "batch",
        F.floor((F.row_number().over(Window.orderBy("timestamp")) - 1) / F.lit(hours_per_batch)).cast("long"),
    )
    send = F.unix_timestamp(F.current_timestamp()) + F.floor(F.col("batch") * F.lit(pause_seconds)).cast("long")
    return weather.join(ranked, "timestamp", "inner").select(
        F.concat(F.lit("site-"), F.col("site_id")).alias("key"),
        site_partition("site_id", partition_count).alias("partition"),
        "batch",
        "site_id",
        F.date_format("timestamp", "yyyy-MM-dd'T'HH:mm:ss").alias("timestamp"),
        F.col("month").cast("int").alias("month"),
        *[F.when(~F.isnan(m), F.col(m)).alias(m) for m in WEATHER_MEASURES],
        F.col("season_peak").cast("int").alias("season_peak"),
        send.cast("long").alias("weather_ts"),
    )


def weather_message_values(records: DataFrame) -> DataFrame:
    """Records of :func:`weather_replay_records` as topic rows: key, JSON value, partition, batch.

    The JSON carries ``month``, a numeric ``site_id``, ISO ``timestamp``, the six
    measures (null ones left out), ``season_peak`` and ``weather_ts``.
    """
    body = F.to_json(
        F.struct(
            "month",
            F.col("site_id").try_cast("long").alias("site_id"),
            "timestamp",
            *WEATHER_MEASURES,
            F.col("season_peak").cast("double").alias("season_peak"),
            "weather_ts",
        )
    )
    return records.select("key", body.alias("value"), "partition", "batch", "timestamp")


def publish_weather_records(records: DataFrame, topic_path: str, partitions: int = 16) -> None:
    """Publishes replay records to a topic folder in batch order.

    Records are clustered by topic partition and sorted by (batch, observation hour), so
    offsets rise with batch inside every partition. An empty input writes nothing.
    """
    rows = weather_message_values(records).repartition("partition").sortWithinPartitions("batch", "timestamp")
    rows = rows.select("key", "value", "partition")
    spec = TopicSpec("weather", path=topic_path, partitions=partitions)
    write_topic_batch(rows, spec)
