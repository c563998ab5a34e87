"""Physical-plan checks: no Python UDFs, no unpartitioned window over the fact tables,
filters and column pruning pushed into the meter scan."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from wattframe.plans import exploration, learning, metering, topics

JOBS = [
    metering.site_daily_metered_completeness,
    metering.meter_block_energy,
    metering.site_daily_actual,
    learning.training_feature_table,
    exploration.feature_quartiles,
    exploration.feature_correlations,
    topics.site_daily_rollup,
    topics.serving_features,
    topics.forecast_rmsle,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_udfs_and_no_global_windows(spark, tiny, job):
    plan = _plan(job(spark, tiny))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert not unpartitioned_windows(plan)


def unpartitioned_windows(plan: str) -> list[str]:
    """Window specs whose first argument is already an ordering or the frame: no partition key."""
    firsts = re.findall(r"windowspecdefinition\(([^,()]*(?:\([^()]*\))?[^,]*)", plan)
    return [f for f in firsts if f.startswith("specifiedwindowframe") or " ASC " in f or " DESC " in f]


def test_detector_finds_an_unpartitioned_window(spark):
    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert unpartitioned_windows(_plan(df))
    df = spark.range(10).withColumn("r", F.row_number().over(Window.partitionBy("id").orderBy("id")))
    assert not unpartitioned_windows(_plan(df))


def test_meter_scan_reads_only_needed_columns_with_pushed_filters(spark, tiny):
    df = metering.meter_block_energy(spark, tiny)
    plan = _plan(df)
    scan = next(line for line in plan.splitlines() if "meter_readings" in line)
    assert "meter_type" not in scan.split("ReadSchema")[-1]
    assert "IsNotNull(ts)" in scan


def test_block_energy_shuffles_the_readings_once(spark, tiny):
    assert _plan(metering.meter_block_energy(spark, tiny)).count("Exchange hashpartitioning") == 1


def test_outlier_search_builds_only_its_site(spark, tiny):
    plan = _plan(learning.outlier_buildings(spark, tiny))
    assert "InMemoryTableScan" not in plan and "LeftSemi" in plan
