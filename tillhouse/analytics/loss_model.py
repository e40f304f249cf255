"""Predict loss-making order lines from features available at order time."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    floor,
    isnotnull,
    isnull,
    lit,
    log2,
    posexplode,
    signum,
    try_divide,
)

from tillhouse.operators.layout import union_all
from tillhouse.plans.star import lines_with_attributes
from tillhouse.sources.datasets import export_table
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse import Warehouse

log = logging.getLogger(__name__)

# All features have low cardinality, so the number of combinations does not grow with the number of order lines.
_FEATURES = ("discount", "discount_unknown", "sales_band", "sub_category", "segment")

_SCORE_BINS = 10_000


def build_model_inputs(warehouse: Warehouse) -> DataFrame:
    """Return each order line's features, with its `fact_key`, `year` and `is_loss` label."""
    sales = col("sales").cast("double")
    return lines_with_attributes(warehouse, "year", "sub_category", "segment").select(
        "fact_key",
        "year",
        (col("profit") < 0).alias("is_loss"),
        F.round("discount", 2).cast("double").alias("discount"),
        isnull("discount").alias("discount_unknown"),
        # Bin sales on a signed log2 scale. Free goods (zero) and returns (negative) get their own bins.
        (signum(sales) * ceil(log2(1 + F.abs(sales)))).cast("int").alias("sales_band"),
        "sub_category",
        "segment",
    )


def count_outcomes(inputs: DataFrame) -> DataFrame:
    """Count `losses` and `gains` per year and feature combination in the output of `build_model_inputs`."""
    is_loss = col("is_loss")
    grouped = inputs.groupBy("year", *_FEATURES)
    return grouped.agg(
        count_if(is_loss).alias("losses"), count_if(~is_loss).alias("gains")
    )


def train(outcomes: DataFrame) -> PipelineModel:
    """Fit a weighted logistic regression on the output of `count_outcomes`.

    This gives the same model as training on individual lines, in far less time. Feature hashing keeps the model
    size fixed and handles null and unseen values at scoring time.
    """
    # Add one null-feature example per class as a prior, so that a model can be fitted on any training set.
    prior = outcomes.sparkSession.range(1, numPartitions=1).select(
        lit(1).alias("losses"), lit(1).alias("gains")
    )
    counts = (
        union_all([outcomes, prior])
        .groupBy(*_FEATURES)
        .agg(array(F.sum("gains"), F.sum("losses")).alias("n"))
    )
    examples = counts.select(
        *_FEATURES, posexplode("n").alias("label", "lines")
    ).filter(col("lines") > 0)
    stages = [
        FeatureHasher(
            inputCols=_FEATURES,
            categoricalCols=["sales_band"],
            outputCol="features",
            numFeatures=4_096,
        ),
        LogisticRegression(weightCol="lines", maxIter=20, regParam=1e-4, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(examples)


def score(model: PipelineModel, inputs: DataFrame) -> DataFrame:
    """Return the key, true label and predicted `loss_probability` for each row from `build_model_inputs`."""
    probability = vector_to_array(col("probability"))[1].alias("loss_probability")
    return model.transform(inputs).select("fact_key", "is_loss", probability)


def evaluate_scores(scores: DataFrame) -> DataFrame:
    """Return one row of metrics for predictions with a known label: `lines`, `roc_auc` and `mean_squared_error`."""
    probability = col("loss_probability")
    losses = col("losses")
    gains = col("gains")
    score_bins = (
        scores.filter(isnotnull("is_loss"))
        .groupBy(floor(probability * _SCORE_BINS).alias("step"))
        .agg(
            count_if("is_loss").cast("double").alias("losses"),
            count_if(~col("is_loss")).cast("double").alias("gains"),
            F.sum((probability - col("is_loss").cast("double")) ** 2).alias(
                "squared_error"
            ),
        )
        .withColumn(
            "gains_below", F.sum(gains).over(Window.orderBy("step")) - gains / 2
        )
    )
    return score_bins.agg(
        F.sum(losses + gains).cast("bigint").alias("lines"),
        try_divide(
            F.sum(losses * col("gains_below")), F.sum(losses) * F.sum(gains)
        ).alias("roc_auc"),
        try_divide(F.sum("squared_error"), F.sum(losses + gains)).alias(
            "mean_squared_error"
        ),
    )


def score_latest_year(warehouse: Warehouse, output: str) -> DataFrame:
    """Train on all earlier years and score the latest, saving `model`, `scores` and `quality` under `output`."""
    inputs = build_model_inputs(warehouse)
    outcomes = materialize(count_outcomes(inputs))
    latest_year = lit(outcomes.agg(F.max("year")).first()[0])
    model = train(outcomes.filter(col("year") < latest_year))
    model.write().overwrite().save(f"{output}/model")
    scores = export_table(
        score(model, inputs.filter(col("year") == latest_year)), output, "scores"
    )
    log.info(
        "Loss model on the latest year: %s",
        export_table(evaluate_scores(scores), output, "quality").first().asDict(),
    )
    return scores
