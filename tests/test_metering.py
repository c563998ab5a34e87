import datetime as dt

import pytest

from tests.helpers import assert_same_rows, duck
from wattframe.operators.outages import zero_stretches
from wattframe.plans import metering, reference_sql
from wattframe.sources.tables import read_meters

JOBS = [
    "meter_hour_blocks",
    "meter_block_energy",
    "meter_zero_stretches",
    "building_dimension",
    "site_building_counts",
    "building_daily_actual",
    "site_daily_actual",
    "site_daily_metered_completeness",
]


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sql(spark, small, odd, name):
    for data_dir in (small, odd):
        got = getattr(metering, name)(spark, data_dir)
        assert_same_rows(got, duck(data_dir, reference_sql(name)))


def test_entry_job_returns_rows_on_smallest_data(spark, tiny):
    df = metering.site_daily_metered_completeness(spark, tiny)
    assert df.count() > 0
    assert [f.name for f in df.schema.fields][-1] == "record_key"


def test_zero_stretches_reach_across_time_slices(spark, small):
    # Made-up readings: a day and an hour of zeros over New Year, one hour less, and zeros that another meter breaks.
    def hourly(building, meter, start, values):
        return [(building, meter, start + dt.timedelta(hours=i), v, f"{building}{meter}{i}") for i, v in enumerate(values)]

    eve = dt.datetime(2022, 12, 31, 12)
    rows = hourly("a", " Steam ", eve, [0.0] * 25 + [3.0]) + hourly("b", None, eve, [0.0] * 24) + hourly("c", "steam", eve, [0.0] * 30)
    rows += [("c", "STEAM", eve + dt.timedelta(hours=9), 1.0, "x"), rows[0], ("b", None, eve + dt.timedelta(hours=40), None, "y")]
    readings = spark.createDataFrame(rows, "building_id string, meter_type string, ts timestamp, value double, row_id string")
    for time_slice in ("hour", "day", "year"):
        found = [tuple(r) for r in zero_stretches(readings, time_slice=time_slice).collect()]
        assert found == [("a", "steam", eve, eve + dt.timedelta(hours=24), 25)]
    by_day = zero_stretches(read_meters(spark, small), time_slice="day")
    assert_same_rows(by_day, metering.meter_zero_stretches(spark, small).toPandas())
