import math

import pytest
from pyspark.sql import functions as F
from wattframe.config import LABEL, MODEL_CATEGORICAL_INPUTS, MODEL_NUMERIC_INPUTS
from wattframe.operators import modeling as ML
from wattframe.plans import learning, training


def test_unseen_and_null_categories_encode_as_zeros(spark):
    train = spark.createDataFrame(
        [("a", "00-06", "1"), ("b", "00-06", "1"), ("c", "06-12", "2")],
        "primary_use string, hour_block string, site_id string",
    )
    from pyspark.ml import Pipeline
    from pyspark.ml.functions import vector_to_array

    model = Pipeline(stages=ML.encoding_stages()).fit(train)
    probe = spark.createDataFrame([("zzz", None, "9")], "primary_use string, hour_block string, site_id string")
    row = model.transform(probe).select(*[vector_to_array(f"{c}_vec").alias(c) for c in ("primary_use", "hour_block", "site_id")]).first()
    assert row["primary_use"] == [0.0, 0.0, 0.0]
    assert row["hour_block"] == [0.0, 0.0]
    assert row["site_id"] == [0.0, 0.0]


def test_model_choice_laws(spark, small):
    scores = {r["model"]: r for r in training.train_energy_model(spark, small).collect()}
    assert set(scores) == {"random_forest", "gbt"}
    assert sum(r["chosen"] for r in scores.values()) == 1
    train, test = training.split_rows(spark, small)
    assert train.agg(F.max("date")).first()[0] < test.agg(F.min("date")).first()[0]
    mean = train.agg(F.avg("energy_6h")).first()[0]
    baseline = test.select(
        F.sqrt(F.avg(F.pow(F.log1p(F.lit(max(mean, 0.0))) - F.log1p("energy_6h"), 2)))
    ).first()[0]
    for r in scores.values():
        assert 0 <= r["test_rmsle"] < baseline


def test_forest_predictions_stay_within_train_labels(spark, small):
    preds = training.train_random_forest(spark, small)
    train, test = training.split_rows(spark, small)
    lo, hi = train.agg(F.min("energy_6h"), F.max("energy_6h")).first()
    p = preds.agg(F.min("prediction"), F.max("prediction"), F.count(F.lit(1))).first()
    assert p[2] == test.count()
    assert lo - 1e-6 <= p[0] and p[1] <= hi + 1e-6


def test_importances_and_roundtrip(spark, small):
    imp = training.feature_importance(spark, small).collect()
    assert len(imp) == 12
    assert abs(sum(r["importance"] for r in imp) - 1.0) < 1e-9
    assert sorted(r["rank"] for r in imp) == list(range(1, 13))
    assert all(r["importance"] >= 0 for r in imp)
    rt = training.model_roundtrip(spark, small)
    assert rt.filter(F.col("prediction") != F.col("reloaded_prediction")).count() == 0
    assert rt.count() > 0


def test_rmsle_golden_cases(spark):
    df = spark.createDataFrame([(-5.0, 0.0)], "prediction double, energy_6h double")
    assert ML.rmsle_of(df) == 0.0
    df = spark.createDataFrame([(0.0, -0.5)], "prediction double, energy_6h double")
    assert math.isclose(ML.rmsle_of(df), math.log(2))
    assert ML.RmsleEvaluator().evaluate(df) == 0.0


def test_tuning_report_laws_on_a_small_grid(spark, tiny):
    grid = {"max_iter": (5, 10), "max_depth": (2,), "step_size": (0.1,), "max_bins": (16,)}
    rows = training.gbt_tuning_report(spark, tiny, grid=grid).collect()
    assert sorted(r["rank"] for r in rows) == [1, 2]
    by_rank = sorted(rows, key=lambda r: r["rank"])
    assert by_rank[0]["cv_rmsle"] <= by_rank[1]["cv_rmsle"]
    assert by_rank[0]["test_rmsle"] is not None and by_rank[0]["test_rmsle"] >= 0
    assert by_rank[1]["test_rmsle"] is None


def test_backtest_grows_month_by_month(spark, tiny):
    rows = sorted(training.monthly_backtest(spark, tiny).collect())
    assert rows and all(r.model_train_rmse <= r.mean_train_rmse and min(r[3:]) >= 0 and all(map(math.isfinite, r[3:])) for r in rows)
    assert all(b.train_rows == a.train_rows + a.test_rows for a, b in zip(rows, rows[1:]))


def test_serving_finds_the_model_that_training_chose(spark, tiny, monkeypatch):
    path = training.choose_model(spark, tiny)[3]
    monkeypatch.setattr(training, "choose_model", None)  # nothing may be fitted from here on
    assert training.model_in_use(spark, tiny) == path


def test_wide_model_rows_are_spread_over_more_partitions(spark):
    numbers = [F.lit(1.0).alias(c) for c in MODEL_NUMERIC_INPUTS]
    rows = spark.range(400).select(*numbers, F.lit("a").alias("hour_block"), F.lit("b").alias("primary_use"), (F.col("id") % 89).cast("string").alias("site_id"))
    # About 100 slots a row: nine numbers, two single values and 89 sites.
    assert 7 <= ML.right_sized(rows, slots_per_partition=5_000).rdd.getNumPartitions() <= 9
    assert ML.right_sized(rows.withColumn("site_id", F.lit("0")), slots_per_partition=5_000).rdd.getNumPartitions() == 1


def test_model_rows_hold_only_what_models_use(spark, tiny):
    rows = training.model_rows(learning.exclude_outlier_buildings(spark, tiny))
    assert set(rows.columns) == {*training.KEY, *MODEL_NUMERIC_INPUTS, *MODEL_CATEGORICAL_INPUTS, LABEL}
