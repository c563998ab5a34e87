"""Exploration reports over the learning table: each returns the table behind a chart."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattframe.config import BLOCK_MEASURES, BUILDING_NUMERICS
from wattframe.operators.quantiles import exact_quantiles

CORRELATION_COLUMNS = (*BUILDING_NUMERICS, *BLOCK_MEASURES, "season_peak", "energy_6h", "log_energy_6h")
QUARTILES = ([0.25, 0.5, 0.75], ["p25", "p50", "p75"])


def long_values(table: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value) pairs, one per row and column, values as doubles."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("n"), F.col(c).cast("double").alias("v")) for c in columns])
    )
    return table.select(pairs.alias("_p")).select(F.col("_p.n").alias("column_name"), F.col("_p.v").alias("value"))


def summary_stats(table: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample standard deviation, min and max per column, plus the row count.

    One pass with partial aggregation over the wide table; the result is reshaped into
    one row per column afterwards.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"_n{i}"),
            F.avg(v).alias(f"_a{i}"),
            F.stddev_samp(v).alias(f"_s{i}"),
            F.min(v).alias(f"_lo{i}"),
            F.max(v).alias(f"_hi{i}"),
        ]
    wide = table.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"_n{i}").alias("non_null"),
                    F.col(f"_a{i}").alias("mean"),
                    F.when(F.col(f"_n{i}") >= 2, F.col(f"_s{i}")).alias("stddev"),
                    F.col(f"_lo{i}").alias("min"),
                    F.col(f"_hi{i}").alias("max"),
                )
                for i, c in enumerate(columns)
            ]
        )
    )
    return wide.select(rows.alias("_r"), "_rows").select("_r.*", F.col("_rows").alias("row_count"))


def quartiles(table: DataFrame, columns: list[str]) -> DataFrame:
    """Exact 25th, 50th and 75th percentiles per column, interpolated linearly."""
    probs, names = QUARTILES
    q = exact_quantiles(long_values(table, columns), ["column_name"], "value", probs, names)
    listed = table.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return listed.join(q, "column_name", "left").select("column_name", *names)


def distinct_values(table: DataFrame, column: str) -> DataFrame:
    return table.select(column).distinct()


def value_counts(table: DataFrame, column: str, count_name: str = "rows") -> DataFrame:
    return table.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))


def energy_by_temperature_bin(rows: DataFrame) -> DataFrame:
    """Box-plot statistics of block energy per 10-degree temperature bin and building use.

    Quartiles are exact; whiskers are the most extreme energies within 1.5 IQR of the
    quartiles, and ``outliers`` counts rows beyond them. The per-group quartiles are a
    small table joined back for the whisker pass (broadcast by the planner while small).
    """
    base = rows.filter(F.col("energy_6h").isNotNull() & F.col("avg_air_temperature_6h").isNotNull()).select(
        (F.floor(F.col("avg_air_temperature_6h") / 10) * 10).cast("int").alias("temp_bin"),
        "primary_use",
        "energy_6h",
    )
    keys = ["temp_bin", "primary_use"]
    q = exact_quantiles(base, keys, "energy_6h", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    q = q.withColumn("_iqr", F.col("q3") - F.col("q1"))
    q = q.withColumn("_lo", F.col("q1") - 1.5 * F.col("_iqr")).withColumn("_hi", F.col("q3") + 1.5 * F.col("_iqr"))
    e = F.col("energy_6h")
    stats = (
        base.join(q, keys, "inner")
        .groupBy(*keys, "q1", "median", "q3")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min(F.when(e >= F.col("_lo"), e)).alias("whisker_low"),
            F.max(F.when(e <= F.col("_hi"), e)).alias("whisker_high"),
            F.sum(((e < F.col("_lo")) | (e > F.col("_hi"))).cast("long")).alias("outliers"),
        )
    )
    return stats.select("temp_bin", "primary_use", "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")


def correlations(table: DataFrame, columns: tuple[str, ...] = CORRELATION_COLUMNS) -> DataFrame:
    """Pearson correlation of every ordered column pair over rows where both are present.

    Each row is unfolded into one (pair, a, b) record per unordered pair with both values
    present, and three small aggregates per pair (co-moment and the two variances) run
    with map-side combining; the reduce side sees one partial row per pair and input
    partition. Each pair is emitted in both orders, so the matrix is exactly symmetric.
    Null when fewer than two rows qualify or either side is constant on them.
    """
    df = table.withColumn("log_energy_6h", F.log1p("energy_6h"))
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    unfolded = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(k).alias("pair"),
                        F.col(columns[i]).cast("double").alias("a"),
                        F.col(columns[j]).cast("double").alias("b"),
                    )
                    for k, (i, j) in enumerate(pairs)
                ]
            )
        ).alias("_p")
    ).select("_p.*")
    moments = (
        unfolded.filter(F.col("a").isNotNull() & F.col("b").isNotNull())
        .groupBy("pair")
        .agg(F.covar_samp("a", "b").alias("c"), F.var_samp("a").alias("va"), F.var_samp("b").alias("vb"))
    )
    names = table.sparkSession.createDataFrame(
        [(k, columns[i], columns[j]) for k, (i, j) in enumerate(pairs)]
        + [(k, columns[j], columns[i]) for k, (i, j) in enumerate(pairs) if i != j],
        "pair int, col_a string, col_b string",
    )
    denom = F.sqrt(F.col("va") * F.col("vb"))
    r = F.try_divide(F.col("c"), F.when(denom > 0, denom))
    r = F.when(r > 1, F.lit(1.0)).when(r < -1, F.lit(-1.0)).otherwise(r)
    return names.join(F.broadcast(moments), "pair", "left").select("col_a", "col_b", r.alias("corr"))


def monthly_profile(table: DataFrame) -> DataFrame:
    """Mean block energy per calendar month, with its English name."""
    return (
        table.groupBy(F.month("date").alias("month"))
        .agg(F.avg("energy_6h").alias("avg_energy_6h"))
        .select(
            "month",
            F.date_format(F.make_date(F.lit(2000), F.col("month"), F.lit(1)), "MMMM").alias("month_name"),
            "avg_energy_6h",
        )
    )


def weekday_profile(table: DataFrame) -> DataFrame:
    """Mean block energy per weekday, 1 for Monday to 7 for Sunday, with its English name."""
    weekday = ((F.dayofweek("date") + 5) % 7 + 1).alias("weekday")
    return (
        table.groupBy(weekday)
        .agg(F.avg("energy_6h").alias("avg_energy_6h"))
        .select(
            "weekday",
            # 2001-01-01 was a Monday.
            F.date_format(F.date_add(F.lit("2001-01-01").cast("date"), F.col("weekday") - 1), "EEEE").alias("weekday_name"),
            "avg_energy_6h",
        )
    )


def daily_series(table: DataFrame, keys: list[str]) -> DataFrame:
    """Daily energy per key (sum of blocks, null if all are null)."""
    return table.groupBy(*keys).agg(F.sum("energy_6h").alias("daily_energy"))
