"""Training jobs: encoders, regressors on a date split, model choice, importances and tuning."""

from __future__ import annotations

from collections.abc import Sequence
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattframe.config import LABEL, MODEL_CATEGORICAL_INPUTS, MODEL_NUMERIC_INPUTS
from wattframe.functions.metrics import squared_log_error
from wattframe.operators import modeling as ML
from wattframe.operators.sampling import date_cutoff
from wattframe.plans.learning import exclude_outlier_buildings
from wattframe.session import checkpoint_root, fresh_location
from wattframe.sources.model_record import current_model, promote_model

KEY = ["building_id", "date", "hour_block"]
ENERGY_MODEL = "energy"
# The better of a model and its successor, chosen apart from the model that training puts in use.
PROMOTED_MODEL = "energy_successor"

# The tuning grid, in grid order: rounds, then depth, then step, then bins.
TUNING_GRID = {
    "max_iter": (100, 200),
    "max_depth": (4, 6, 8),
    "step_size": (0.05, 0.1),
    "max_bins": (64, 128),
}


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-ordered index of each value of the three categorical inputs."""
    return ML.category_index(exclude_outlier_buildings(spark, data_dir))


def category_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot arrays of block label, building use and site per learning-table row."""
    return ML.encoded(exclude_outlier_buildings(spark, data_dir))


def feature_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's input vector per learning-table row, with its label."""
    return ML.feature_vectors(exclude_outlier_buildings(spark, data_dir))


def model_rows(table: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The rows of the learning table that a model can learn from, with a label and all inputs.

    They are checkpointed to the shared folder, so iterative fits read them instead of re-running the joins. Only
    keys, inputs and label are kept.
    ``keys``: columns that decide the place and order of the rows.
    """
    ML.ensure_checkpoint_dir(table.sparkSession, checkpoint_root(table.sparkSession))
    columns = dict.fromkeys([*KEY, *MODEL_NUMERIC_INPUTS, *MODEL_CATEGORICAL_INPUTS, LABEL])
    return ML.right_sized(ML.usable_rows(table).select(*columns), keys=keys).checkpoint(eager=True)


def split_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(train, test) model rows on both sides of the cutoff that ``time_split`` reports.

    The cutoff comes from all dates of the table, before rows without a label or an input are dropped.
    """
    table = exclude_outlier_buildings(spark, data_dir)
    cut = date_cutoff(table).first()["cutoff"]
    rows = model_rows(table)
    return rows.filter(F.col("date") <= F.lit(cut)), rows.filter(F.col("date") > F.lit(cut))


def _test_predictions(model: PipelineModel, test: DataFrame) -> DataFrame:
    return ML.predict(model, test).select(*KEY, F.col(LABEL).alias("energy_6h"), "prediction")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default random forest fitted on train dates; one prediction per test row."""
    train, test = split_rows(spark, data_dir)
    return _test_predictions(ML.fit(train, ML.random_forest()), test)


def train_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default boosted trees fitted on train dates; one prediction per test row."""
    train, test = split_rows(spark, data_dir)
    return _test_predictions(ML.fit(train, ML.boosted_trees()), test)


def choose_model(spark: SparkSession, data_dir: str, model_path: str | None = None):
    """Fits both regressors, scores them on the test dates, saves the better one.

    Returns (scores, chosen model, test rows, path). The forest wins a tie. The model goes
    to ``model_path`` (which must not exist yet) or to a new folder below
    ``spark.checkpoint.dir``, and takes the place of the model in use for these tables. Earlier
    models stay in their folders.
    """
    train, test = split_rows(spark, data_dir)
    fitted = {"random_forest": ML.fit(train, ML.random_forest()), "gbt": ML.fit(train, ML.boosted_trees())}
    scores = {name: ML.rmsle_of(ML.predict(m, test)) for name, m in fitted.items()}
    best = min(scores, key=lambda n: (scores[n], 0 if n == "random_forest" else 1))
    # A caller's path must not exist yet: the job never removes what it did not write.
    path = model_path or fresh_location(spark, "energy_model")
    fitted[best].write().save(path)
    promote_model(spark, ENERGY_MODEL, data_dir, path)
    table = spark.createDataFrame(
        [(n, s, n == best) for n, s in scores.items()],
        T.StructType(
            [
                T.StructField("model", T.StringType()),
                T.StructField("test_rmsle", T.DoubleType()),
                T.StructField("chosen", T.BooleanType()),
            ]
        ),
    )
    return table, fitted[best], test, path


def model_in_use(spark: SparkSession, data_dir: str) -> str:
    """The path of the energy model in use for these tables; trains one only where there is none."""
    return current_model(spark, ENERGY_MODEL, data_dir) or choose_model(spark, data_dir)[3]


def train_energy_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Test RMSLE of both regressors and which one was chosen and saved."""
    return choose_model(spark, data_dir, model_path)[0]


def monthly_backtest(spark: SparkSession, data_dir: str, parallelism: int = 4) -> DataFrame:
    """How well would the model have done through the year? Each month is scored by one fitted to all months before it.

    Every month with rows has its own fit of encoders and boosted trees, ``parallelism`` of them at a time, and is
    compared with the mean label of the same train rows as the prediction everywhere.
    """
    rows = model_rows(exclude_outlier_buildings(spark, data_dir)).withColumn("month", F.trunc("date", "month"))
    months = sorted(r["month"] for r in rows.select("month").distinct().collect())
    label, guess = F.col(LABEL), F.col("prediction")

    def judge(month) -> tuple:
        train, test = (rows.where(c).drop("month") for c in (F.col("month") < F.lit(month), F.col("month") == F.lit(month)))
        model = ML.fit(train, ML.boosted_trees())
        mean = F.lit(train.agg(F.avg(LABEL)).first()[0])

        def error(scored: DataFrame, loss) -> tuple:
            return tuple(ML.predict(model, scored).agg(F.count("*"), F.sqrt(F.avg(loss(guess))), F.sqrt(F.avg(loss(mean)))).first())

        train_rows, *rmse = error(train, lambda p: (p - label) ** 2)
        test_rows, *rmsle = error(test, lambda p: squared_log_error(p, label, True))
        return (month, train_rows, test_rows, *rmsle, *rmse)

    with ThreadPool(parallelism) as pool:
        judged = pool.map(inheritable_thread_target(spark)(judge), months[1:])
    errors = ", ".join(f"{c} double" for c in ("model_rmsle", "mean_rmsle", "model_train_rmse", "mean_train_rmse"))
    return spark.createDataFrame(judged, f"month date, train_rows long, test_rows long, {errors}")


def model_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Is a model that knows newer data better than the one in use? The better one goes into use.

    Version 1 is fitted to the first half of the train dates, version 2 to all of them. Both are saved and
    stay loadable; :func:`~wattframe.sources.model_record.current_model` names the one that did better on
    the test dates, version 1 on a tie. Until version 2 has been saved and scored, version 1 stays in use.
    """
    train, test = split_rows(spark, data_dir)
    dates = sorted(r["date"] for r in train.select("date").distinct().collect())
    versions, best = [], None
    for version, last in enumerate((dates[max(1, len(dates) // 2) - 1], dates[-1]), 1):
        known = train.where(F.col("date") <= F.lit(last))
        model, path = ML.fit(known, ML.boosted_trees()), fresh_location(spark, "energy_model")
        model.write().save(path)
        error = ML.RmsleEvaluator().evaluate(ML.predict(model, test))
        if best is None or error < best[0]:
            best = error, version
            promote_model(spark, PROMOTED_MODEL, data_dir, path)
        versions.append((version, last, known.count(), error))
    rows = [(*v, v[0] == best[1]) for v in versions]
    return spark.createDataFrame(rows, "version int, trained_through date, train_rows long, test_rmsle double, current boolean")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importances of the chosen model summed per source input, ranked."""
    _, model, test, _ = choose_model(spark, data_dir)
    pairs = ML.importances_by_source(model, ML.predict(model, test.limit(0)))
    order = sorted(range(len(pairs)), key=lambda i: (-pairs[i][1], i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    rows = [(name, float(v), rank[i]) for i, (name, v) in enumerate(pairs)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def model_roundtrip(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Scores of the chosen model in memory and after saving and loading it again."""
    _, model, test, path = choose_model(spark, data_dir, model_path)
    # The model at ``path`` was written by this run, so saving again may replace it.
    model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    first = ML.predict(model, test).select(*KEY, "prediction")
    again = ML.predict(loaded, test).select(*KEY, F.col("prediction").alias("reloaded_prediction"))
    return first.join(again, KEY, "inner")


def gbt_tuning_report(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    grid: dict | None = None,
    parallelism: int | None = None,
) -> DataFrame:
    """3-fold cross-validated RMSLE of boosted trees over the tuning grid.

    The encoders and the assembler are fitted once on the train dates and the feature
    vectors kept in memory; cross-validation then fits only the boosted trees, ``parallelism``
    grid points at a time (default: the cluster's default parallelism, at most 8). Folds
    split the train dates (seed 2025); the best point is refit on all train rows, scored on
    the test dates and saved together with its encoders.
    """
    grid = grid or TUNING_GRID
    train, test = split_rows(spark, data_dir)
    encoders = Pipeline(stages=[*ML.encoding_stages(), ML.assembler()]).fit(ML.with_double_inputs(train))
    vectors = encoders.transform(ML.with_double_inputs(train)).select("features", LABEL).persist()
    gbt = ML.boosted_trees()
    points = [
        (it, d, s, b)
        for it in grid["max_iter"]
        for d in grid["max_depth"]
        for s in grid["step_size"]
        for b in grid["max_bins"]
    ]
    maps = [{gbt.maxIter: it, gbt.maxDepth: d, gbt.stepSize: s, gbt.maxBins: b} for it, d, s, b in points]
    workers = parallelism or max(1, min(8, spark.sparkContext.defaultParallelism))
    cv = CrossValidator(
        estimator=gbt,
        estimatorParamMaps=maps,
        evaluator=ML.RmsleEvaluator(),
        numFolds=3,
        seed=ML.SEED,
        parallelism=workers,
    )
    try:
        cv_model = cv.fit(vectors)
    finally:
        vectors.unpersist()
    metrics = list(cv_model.avgMetrics)
    order = sorted(range(len(points)), key=lambda i: (metrics[i], i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    best = PipelineModel(stages=[*encoders.stages, cv_model.bestModel])
    test_score = ML.RmsleEvaluator().evaluate(ML.predict(best, test))
    best.write().save(model_path or fresh_location(spark, "tuned_gbt"))
    rows = [
        (it, d, float(s), b, float(metrics[i]), rank[i], float(test_score) if rank[i] == 1 else None)
        for i, (it, d, s, b) in enumerate(points)
    ]
    return spark.createDataFrame(
        rows,
        "max_iter int, max_depth int, step_size double, max_bins int, cv_rmsle double, rank int, test_rmsle double",
    )
