"""Customer segmentation using k-means on recency, frequency and monetary (RFM) metrics."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, datediff, greatest, lit, log1p

from tillhouse.functions.measures import sum_money, zero_if_null
from tillhouse.plans.star import lines_with_attributes
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse import Warehouse

_RFM_COLUMNS = ("recency_days", "orders", "sales")
_FEATURE_COLUMNS = tuple(f"log_{name}" for name in _RFM_COLUMNS)


def compute_rfm_metrics(warehouse: Warehouse) -> DataFrame:
    """Return recency, order count and sales per customer. Recency is in days before the latest order in the data."""
    customers_df = materialize(
        lines_with_attributes(warehouse, "full_date")
        .groupBy("customer_key")
        .agg(
            F.max("full_date").alias("last_order"),
            count_distinct("order_id").alias("orders"),
            zero_if_null(sum_money("sales")).alias("sales"),
        )
    )
    max_order_date = lit(customers_df.agg(F.max("last_order")).first()[0])
    return customers_df.select(
        "customer_key",
        datediff(max_order_date, "last_order").alias("recency_days"),
        "orders",
        "sales",
    )


def _with_log_features(rfm_df: DataFrame) -> DataFrame:
    """Add log-transformed RFM features so that a few very large customers do not form their own clusters."""
    log_features = (
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in _RFM_COLUMNS
    )
    return rfm_df.withColumns(dict(zip(_FEATURE_COLUMNS, log_features)))


def fit(rfm_df: DataFrame, num_clusters: int = 5, seed: int = 1) -> PipelineModel:
    """Log-transform and standardise the output of `compute_rfm_metrics`, then fit a k-means model."""
    stages = [
        VectorAssembler(inputCols=list(_FEATURE_COLUMNS), outputCol="point"),
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
        # The default solver fails when there are fewer distinct points than clusters.
        KMeans(
            k=num_clusters,
            seed=seed,
            tol=0.01,
            maxIter=40,
            solver="row",
            predictionCol="cluster_id",
        ),
    ]
    return Pipeline(stages=stages).fit(_with_log_features(rfm_df))


def assign_clusters(model: PipelineModel, rfm_df: DataFrame) -> DataFrame:
    """Add the `cluster_id` of the nearest centroid. Customers do not have to be in the training data."""
    return model.transform(_with_log_features(rfm_df)).select(
        *rfm_df.columns, "cluster_id"
    )


def cluster_customers(
    warehouse: Warehouse, output_dir: str, num_clusters: int = 5
) -> DataFrame:
    """Return RFM metrics and a cluster for each customer with orders, saving the pipeline to `<output_dir>/model`."""
    rfm_df = compute_rfm_metrics(warehouse)
    if rfm_df.isEmpty():
        return rfm_df.withColumn("cluster_id", lit(0))
    model = fit(rfm_df, num_clusters)
    model.write().overwrite().save(f"{output_dir}/model")
    return assign_clusters(model, rfm_df)
