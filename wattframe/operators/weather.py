"""Hourly site weather: gap filling, season months, 6-hour blocks and the live-feed export."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattframe.config import BLOCK_MEASURES, WEATHER_MEASURES
from wattframe.functions.time_blocks import hour_block
from wattframe.operators.joins import one_row, with_one_row

WEATHER_COLUMNS = ("site_id", "timestamp", *WEATHER_MEASURES)

# Measures are averaged as decimals: a double's shortest form fits in 10 decimals here,
# and the decimal mean is exact, so ties round the same on every cluster layout.
EXACT = "decimal(30,10)"
MEAN = "decimal(34,14)"


def impute_weather(weather: DataFrame, decimals: int = 2) -> DataFrame:
    """Fills each missing measure from the site-day mean, else the site mean, else the global mean.

    Rows without a timestamp are dropped and exact repeats collapse (copies merge
    map-side, so a heavily repeated row never lands whole in one task). Means use only
    original values. Every value is rounded half away from zero on its shortest decimal
    form. Means are taken over decimals, so a mean that is exactly a half rounds the same
    way whatever order the partial sums arrive in.

    Plan: the site-day mean is a window over (site, date), at most 24 hours per group; the
    site means are an aggregate joined back on the site (broadcast while small, decided by
    the planner from its size); the global means are a one-row aggregate broadcast to
    every row.
    """
    rows = weather.filter(F.col("timestamp").isNotNull()).select(*WEATHER_COLUMNS).distinct()
    rows = rows.withColumn("_date", F.to_date("timestamp"))
    exact = {m: F.col(m).cast(EXACT) for m in WEATHER_MEASURES}
    site_means = rows.groupBy("site_id").agg(*[F.avg(exact[m]).alias(f"_site_{m}") for m in WEATHER_MEASURES])
    overall = one_row(rows.agg(*[F.avg(exact[m]).alias(f"_all_{m}") for m in WEATHER_MEASURES]))
    day = Window.partitionBy("site_id", "_date")
    filled = with_one_row(rows.join(site_means, "site_id", "left"), overall)
    out = []
    for m in WEATHER_MEASURES:
        value = F.coalesce(
            exact[m],
            F.avg(exact[m]).over(day),
            F.col(f"_site_{m}"),
            F.col(f"_all_{m}"),
        )
        out.append(F.round(value, decimals).cast("double").alias(m))
    return filled.select("site_id", "timestamp", *out)


def exact_mean(column: str):
    """Mean of a measure taken over decimals, returned as a double.

    A double sum depends on the order partial sums arrive in, so a mean that is exactly on
    a boundary (say -10.0) could come out a hair off and move a row across a bin. Measures
    have a few decimals, so the decimal mean is exact.
    """
    exact = F.col(column).try_cast(EXACT)
    # A value too large for the decimal type leaves the plain mean.
    return F.when(F.count(exact) == F.count(column), F.avg(exact).cast("double")).otherwise(F.avg(column))


def site_month_temperature(imputed: DataFrame) -> DataFrame:
    """Mean air temperature per (site, calendar month), years pooled."""
    return (
        imputed.withColumn("month", F.month("timestamp"))
        .groupBy("site_id", "month")
        .agg(F.avg("air_temperature").alias("avg_air_temp"))
    )


def extreme_months(site_months: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` hottest and ``k`` coldest months per site.

    Ties go to the smaller month and a null mean ranks last either way. A site holds at
    most twelve months, so each window group is tiny; Spark limits it inside the sort.
    """
    hot = Window.partitionBy("site_id").orderBy(F.col("avg_air_temp").desc_nulls_last(), F.col("month"))
    cold = Window.partitionBy("site_id").orderBy(F.col("avg_air_temp").asc_nulls_last(), F.col("month"))
    ranked = site_months.select(
        "site_id",
        "month",
        "avg_air_temp",
        F.row_number().over(hot).alias("_hot"),
        F.row_number().over(cold).alias("_cold"),
    )
    kinds = F.explode(
        F.array(
            F.struct(F.lit("hot").alias("kind"), F.col("_hot").alias("rank")),
            F.struct(F.lit("cold").alias("kind"), F.col("_cold").alias("rank")),
        )
    )
    return (
        ranked.select("site_id", "month", "avg_air_temp", kinds.alias("_k"))
        .select("site_id", F.col("_k.kind").alias("kind"), F.col("_k.rank").cast("int").alias("rank"), "month", "avg_air_temp")
        .filter(F.col("rank") <= k)
    )


def peak_months(extremes: DataFrame) -> DataFrame:
    """Distinct union of hot and cold months per site, flagged 1."""
    return extremes.select("site_id", "month").distinct().withColumn("season_peak", F.lit(1))


def flag_seasons(imputed: DataFrame, peaks: DataFrame) -> DataFrame:
    """Adds ``month`` and ``season_peak`` (1 in a peak month of the site, else 0).

    The peak table holds at most six rows per site; the planner broadcasts it while small.
    """
    with_month = imputed.withColumn("month", F.month("timestamp"))
    return (
        with_month.join(peaks, ["site_id", "month"], "left")
        .withColumn("season_peak", F.coalesce(F.col("season_peak"), F.lit(0)).cast("int"))
        .select(*WEATHER_COLUMNS, "month", "season_peak")
    )


def season_flagged_weather(weather: DataFrame) -> DataFrame:
    """Imputed hourly weather with month and peak-season flag: the live feed's input."""
    imputed = impute_weather(weather)
    peaks = peak_months(extreme_months(site_month_temperature(imputed)))
    return flag_seasons(imputed, peaks)


def weather_blocks(hourly: DataFrame, min_hours: int = 1) -> DataFrame:
    """Block means per (site, UTC date, block).

    Serves both paths: training keeps partial blocks (``min_hours=1``) while scoring asks
    for six distinct hours. ``season_peak`` is the maximum, which equals the shared value
    when every hour of a block carries the same flag.
    """
    tagged = hourly.withColumn("date", F.to_date("timestamp")).withColumn("hour_block", hour_block("timestamp"))
    aggs = [
        *[exact_mean(m).alias(a) for m, a in zip(WEATHER_MEASURES, BLOCK_MEASURES)],
        F.max(F.col("season_peak").cast("double")).alias("season_peak"),
    ]
    if min_hours <= 1:
        # Every group has a row; no distinct count (and its extra shuffle) is needed.
        return tagged.groupBy("site_id", "date", "hour_block").agg(*aggs)
    agg = tagged.groupBy("site_id", "date", "hour_block").agg(*aggs, F.count_distinct("timestamp").alias("_hours"))
    return agg.filter(F.col("_hours") >= min_hours).drop("_hours")
