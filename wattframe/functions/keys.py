"""Record keys and id ordering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_text(date: str | Column) -> Column:
    return F.date_format(_col(date), "yyyy-MM-dd")


def block_record_key(entity: str | Column, date: str | Column, label: str | Column) -> Column:
    """``<entity>|yyyy-MM-dd|<block>``: a building or site block. Null if a part is null."""
    return F.concat(_col(entity), F.lit("|"), day_text(date), F.lit("|"), _col(label))


def day_record_key(site: str | Column, date: str | Column) -> Column:
    """``<site>|yyyy-MM-dd``: a site-day."""
    return F.concat(_col(site), F.lit("|"), day_text(date))


def hour_record_key(site: str | Column, ts: str | Column) -> Column:
    """``<site>|yyyy-MM-dd HH:mm:ss``: a site-hour of weather."""
    return F.concat(_col(site), F.lit("|"), F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss"))


def digits_first_order(ident: str | Column) -> list[Column]:
    """Sort keys: ids made only of ASCII digits first, by numeric value, then the rest by text."""
    c = _col(ident)
    is_num = c.rlike("^[0-9]+$")
    return [
        F.when(is_num, F.lit(0)).otherwise(F.lit(1)),
        F.when(is_num, c.cast("decimal(38,0)")),
        c,
    ]
