"""K-means customer clustering on the RFM metrics, for comparison with the rule-based segments."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartpath.functions.columns import divide_or_zero, record
from cartpath.models.fitting import feature_vector
from cartpath.operators.rfm import rfm_segments
from cartpath.plans.literals import constant
from cartpath.plans.scratch import materialize
from cartpath.sources.warehouse import Warehouse

MEASURES = ("Recency", "Frequency", "Monetary")


def _standardize_log_measures(customers: DataFrame) -> dict[str, Column]:
    """Return the z-score of each log-transformed metric, or zero if the metric is constant."""
    logs = {
        name: F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in MEASURES
    }
    moments = {
        name: record(mean=F.avg(x), sd=F.stddev_pop(x)) for name, x in logs.items()
    }
    stats = constant(customers, record(**moments))
    return {
        f"{name.lower()}_z": divide_or_zero(x - stats[name]["mean"], stats[name]["sd"])
        for name, x in logs.items()
    }


def rfm_clusters(
    warehouse: Warehouse, events: DataFrame, clusters: int = 6, starts: int = 2
) -> DataFrame:
    """Assign each recent buyer a ``cluster_no`` using the lowest-cost of ``starts`` k-means runs.

    Cluster centroids and sizes are written to ``rfm_cluster_centres``.
    """
    customer_cols = ["user_id", *MEASURES, "Customer_Segment"]
    customers = rfm_segments(events)
    scaled_features = _standardize_log_measures(customers)
    features_df = materialize(
        customers.select(*customer_cols).withColumns(scaled_features)
    )
    features_df = features_df.select(
        "*", feature_vector([F.col(name) for name in scaled_features])
    )

    if features_df.isEmpty():
        predictions = features_df.withColumn("cluster_no", F.lit(0))
    else:
        models = (
            KMeans(k=clusters, seed=seed, tol=0.01, predictionCol="cluster_no").fit(
                features_df
            )
            for seed in range(starts)
        )
        predictions = min(models, key=lambda m: m.summary.trainingCost).transform(
            features_df
        )

    assignments = warehouse.replace_table("rfm_clusters", predictions.drop("features"))
    warehouse.replace_table(
        "rfm_cluster_centres",
        assignments.groupBy("cluster_no").agg(
            F.count("*").alias("customers"),
            *(F.avg(name).alias(name) for name in scaled_features),
            *(
                F.avg(name).cast("double").alias(f"mean_{name.lower()}")
                for name in MEASURES
            ),
        ),
    )
    return assignments.select(*customer_cols, "cluster_no")
