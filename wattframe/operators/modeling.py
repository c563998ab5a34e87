"""Energy models with Spark ML: encoders, regressors, metrics, importances and tuning.

The model predicts raw block energy from nine numeric inputs and three one-hot encoded
categories. Categories are indexed by descending frequency (ties by value); a null or
unseen value takes the extra index and encodes as all zeros.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattframe.config import LABEL, MODEL_CATEGORICAL_INPUTS, MODEL_NUMERIC_INPUTS
from wattframe.functions.metrics import squared_log_error

SEED = 2025
KEY = ("building_id", "date", "hour_block")


def usable_rows(table: DataFrame) -> DataFrame:
    """Rows with a label and every model input present and not NaN."""
    cols = [LABEL, *MODEL_NUMERIC_INPUTS, *MODEL_CATEGORICAL_INPUTS]
    return table.dropna(subset=cols)


def category_index(table: DataFrame, columns: tuple[str, ...] = MODEL_CATEGORICAL_INPUTS) -> DataFrame:
    """Per categorical column, each non-null value with its frequency and index.

    Index 0 is the most frequent value; ties go to the smaller value. Ranking runs over
    the distinct values of one column at a time (the category cardinality), never over
    rows.
    """
    counts = None
    for c in columns:
        part = (
            table.filter(F.col(c).isNotNull())
            .groupBy(F.col(c).alias("value"))
            .agg(F.count(F.lit(1)).alias("frequency"))
            .withColumn("column_name", F.lit(c))
        )
        counts = part if counts is None else counts.unionByName(part)
    w = Window.partitionBy("column_name").orderBy(F.col("frequency").desc(), F.col("value").asc())
    return counts.select(
        "column_name", "value", "frequency", (F.row_number().over(w) - 1).cast("int").alias("category_index")
    )


def encoding_stages(columns: tuple[str, ...] = MODEL_CATEGORICAL_INPUTS) -> list:
    """StringIndexer (null and unseen values kept as an extra index) and one-hot encoding
    that drops that extra slot, so they encode as all zeros."""
    indexer = StringIndexer(
        inputCols=list(columns),
        outputCols=[f"{c}_idx" for c in columns],
        handleInvalid="keep",
        stringOrderType="frequencyDesc",
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in columns],
        outputCols=[f"{c}_vec" for c in columns],
        dropLast=True,
    )
    return [indexer, encoder]


def assembler(without: str | None = None) -> VectorAssembler:
    """Puts all inputs but ``without`` into one vector."""
    inputs = [c for c in MODEL_NUMERIC_INPUTS if c != without]
    inputs += [f"{c}_vec" for c in MODEL_CATEGORICAL_INPUTS if c != without]
    return VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="error")


def with_double_inputs(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c).cast("double").alias(c) if c in MODEL_NUMERIC_INPUTS else F.col(c) for c in df.columns])


def encoded(table: DataFrame) -> DataFrame:
    """Rows with their one-hot vectors as arrays, encoders fitted on the same rows."""
    model = Pipeline(stages=encoding_stages()).fit(table)
    out = model.transform(table)
    return out.select(
        *KEY, *[vector_to_array(f"{c}_vec").alias(f"{c}_vec") for c in MODEL_CATEGORICAL_INPUTS]
    )


def feature_vectors(table: DataFrame) -> DataFrame:
    """The model's input vector per row with its label.

    Encoders are fitted on every row, as for the one-hot table; rows lacking a numeric
    input are dropped before assembling.
    """
    encoders = Pipeline(stages=encoding_stages()).fit(table)
    rows = with_double_inputs(encoders.transform(table).dropna(subset=list(MODEL_NUMERIC_INPUTS)))
    out = assembler().transform(rows)
    return out.select(*KEY, vector_to_array("features").alias("features"), F.col(LABEL).alias("label"))


def random_forest(seed: int = SEED) -> RandomForestRegressor:
    return RandomForestRegressor(
        featuresCol="features", labelCol=LABEL, numTrees=20, maxDepth=5, maxBins=32, seed=seed
    )


def boosted_trees(seed: int = SEED, checkpoint_interval: int = 10) -> GBTRegressor:
    return GBTRegressor(
        featuresCol="features",
        labelCol=LABEL,
        maxIter=20,
        maxDepth=5,
        stepSize=0.1,
        lossType="squared",
        seed=seed,
        checkpointInterval=checkpoint_interval,
    )


def fit(train: DataFrame, regressor) -> PipelineModel:
    """Fits encoders, assembler and ``regressor`` on the train rows."""
    return Pipeline(stages=[*encoding_stages(), assembler(), regressor]).fit(with_double_inputs(train))


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(with_double_inputs(rows))


def rmsle_of(predictions: DataFrame, clip_label: bool = False) -> float:
    """RMSLE of a scored frame; fails on an empty one."""
    row = predictions.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(squared_log_error(F.col("prediction"), F.col(LABEL), clip_label))).alias("e"),
    ).first()
    if row["n"] == 0:
        raise ValueError("cannot score an empty set of predictions")
    return float(row["e"])


class RmsleEvaluator(Evaluator):
    """RMSLE with both prediction and label clipped at 0; smaller is better."""

    predictionCol = Param(Params._dummy(), "predictionCol", "prediction column", TypeConverters.toString)
    labelCol = Param(Params._dummy(), "labelCol", "label column", TypeConverters.toString)

    def __init__(self, predictionCol: str = "prediction", labelCol: str = LABEL):
        super().__init__()
        self._setDefault(predictionCol="prediction", labelCol=LABEL)
        self._set(predictionCol=predictionCol, labelCol=labelCol)

    def _evaluate(self, dataset: DataFrame) -> float:
        p = F.col(self.getOrDefault(self.predictionCol))
        y = F.col(self.getOrDefault(self.labelCol))
        row = dataset.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(squared_log_error(p, y, True))).alias("e")).first()
        if row["n"] == 0:
            raise ValueError("cannot evaluate an empty set of predictions")
        return float(row["e"])

    def isLargerBetter(self) -> bool:
        return False


def importances_by_source(model: PipelineModel, scored: DataFrame) -> list[tuple[str, float]]:
    """Tree importances summed per source column, named from the assembled vector's metadata."""
    meta = scored.schema["features"].metadata["ml_attr"]["attrs"]
    names = {}
    for group in meta.values():
        for a in group:
            names[a["idx"]] = a["name"]
    sources = list(MODEL_NUMERIC_INPUTS) + list(MODEL_CATEGORICAL_INPUTS)
    totals = {s: 0.0 for s in sources}
    imp = model.stages[-1].featureImportances
    for i in range(len(imp)):
        name = names.get(i, "")
        src = next((c for c in MODEL_CATEGORICAL_INPUTS if name.startswith(f"{c}_vec")), name)
        totals[src] = totals.get(src, 0.0) + float(imp[i])
    return [(s, totals[s]) for s in sources]


ROWS_PER_PARTITION = 250_000
# Tree learners keep four bytes for every slot of a row's input vector.
SLOTS_PER_PARTITION = 25_000_000


def right_sized(
    rows: DataFrame,
    rows_per_partition: int = ROWS_PER_PARTITION,
    keys: Sequence[str] = (),
    slots_per_partition: int = SLOTS_PER_PARTITION,
) -> DataFrame:
    """Repartitions model rows to about ``rows_per_partition`` rows per partition, fewer where rows are wide.

    Tree learners run one Spark job per tree level; many tiny partitions turn each into
    scheduling overhead, too few starve the cluster. A row's input vector has a slot for every
    value of a category, so it grows with the number of sites; ``slots_per_partition`` bounds
    what one task reads. Rows and values are counted in one cheap pass. With ``keys``, these alone
    decide the place and order of each row.
    """
    n, *values = rows.agg(F.count("*"), *[F.approx_count_distinct(c) for c in MODEL_CATEGORICAL_INPUTS]).first()
    slots = n * (len(MODEL_NUMERIC_INPUTS) + sum(values))
    dealt = rows.repartition(max(1, -(-n // rows_per_partition), -(-slots // slots_per_partition)), *keys)
    return dealt.sortWithinPartitions(*keys) if keys else dealt


def ensure_checkpoint_dir(spark: SparkSession, root: str) -> None:
    """Points the SparkContext checkpoint folder at the session's shared folder if unset."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
