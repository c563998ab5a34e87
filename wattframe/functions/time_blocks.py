"""Calendar columns: UTC date, hour, 6-hour block label, block bounds, weekend flag."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattframe.config import BLOCK_HOURS, HOUR_BLOCKS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_block_of_hour(hour: str | Column) -> Column:
    """Block label of an hour of day; null for a null or out-of-range hour."""
    h = _col(hour)
    expr = None
    for i, label in enumerate(HOUR_BLOCKS):
        cond = h < (i + 1) * BLOCK_HOURS
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(h >= 0, expr)


def hour_block(ts: str | Column) -> Column:
    """Block label of a timestamp, read in the session time zone (UTC)."""
    return hour_block_of_hour(F.hour(_col(ts)))


def block_start_hour(label: str | Column) -> Column:
    """First hour of a known block label (0, 6, 12 or 18); null for any other label."""
    lab = _col(label)
    expr = None
    for i, name in enumerate(HOUR_BLOCKS):
        cond = lab == F.lit(name)
        hours = F.lit(i * BLOCK_HOURS)
        expr = F.when(cond, hours) if expr is None else expr.when(cond, hours)
    return expr


def block_start(date: str | Column, label: str | Column) -> Column:
    """Timestamp at the first hour of a block of a date (UTC)."""
    return _col(date).cast("timestamp") + F.make_dt_interval(F.lit(0), block_start_hour(label))


def block_end(date: str | Column, label: str | Column) -> Column:
    """Block start plus six hours."""
    return block_start(date, label) + F.make_dt_interval(F.lit(0), F.lit(BLOCK_HOURS))


def block_floor(ts: str | Column) -> Column:
    """Timestamp at the first hour of the block that a timestamp lies in (UTC)."""
    seconds = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(BLOCK_HOURS * 3600)))


def plus_block(ts: str | Column) -> Column:
    return _col(ts) + F.make_dt_interval(F.lit(0), F.lit(BLOCK_HOURS))


def weekend_flag(date: str | Column) -> Column:
    """1.0 on Saturday and Sunday, else 0.0 (Spark numbers Sunday 1 and Saturday 7)."""
    d = _col(date)
    return F.when(d.isNull(), F.lit(None).cast("double")).otherwise(
        F.dayofweek(d).isin(1, 7).cast("double")
    )


def with_calendar(df, ts: str = "ts"):
    """Adds ``date``, ``hour`` and ``hour_block`` of a timestamp column."""
    return (
        df.withColumn("date", F.to_date(F.col(ts)))
        .withColumn("hour", F.hour(F.col(ts)))
        .withColumn("hour_block", hour_block_of_hour(F.col("hour")))
    )


# One bit for each block label, in canonical order, and all of them together.
BLOCK_BITS = {label: 1 << i for i, label in enumerate(HOUR_BLOCKS)}
ALL_BLOCKS = sum(BLOCK_BITS.values())


def block_bit(label: str | Column) -> Column:
    """The bit of a block label; 0 for a null or unknown one."""
    bits = F.create_map(*(F.lit(x) for pair in BLOCK_BITS.items() for x in pair))
    return F.coalesce(bits[_col(label)], F.lit(0))


def blocks_of(bits: Column) -> Column:
    """The labels whose bits are set, in canonical order."""
    return F.filter(F.array(*map(F.lit, HOUR_BLOCKS)), lambda _, i: F.getbit(bits, i) == 1)
