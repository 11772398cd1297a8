"""Shared training, scoring and evaluation helpers for the supervised models."""

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartpath.functions.columns import zero_if_null
from cartpath.sources.warehouse import Warehouse

# Light regularization keeps coefficients finite when a feature perfectly separates the classes.
REGULARIZATION = 1e-3


def feature_vector(features: list[Column]) -> Column:
    """Assemble numeric and boolean columns into a ``features`` vector, filling nulls with zero."""
    values = F.array(*(zero_if_null(feature.cast("double")) for feature in features))
    return array_to_vector(values).alias("features")


def build_training_data(
    df: DataFrame, features: list[Column], label: Column
) -> DataFrame:
    """Select features and labels, adding one all-zero smoothing row each for labels 0 and 1.

    The two rows are negligible on large datasets, and keep the fit well defined when the input
    is empty or contains only one class.
    """
    smoothing_df = df.sparkSession.range(2, numPartitions=1).select(
        feature_vector([F.lit(0)] * len(features)),
        F.col("id").cast("double").alias("label"),
    )
    observed_df = df.select(
        feature_vector(features), label.cast("double").alias("label")
    )
    return observed_df.union(smoothing_df)


def fit_and_store(
    warehouse: Warehouse, name: str, estimator: Estimator, df: DataFrame
) -> Model:
    """Fit a model, save it to ``models/<name>`` and return the reloaded model."""
    model = estimator.fit(df)
    path = (warehouse.root / "models" / name).path
    model.write().overwrite().save(path)
    return type(model).load(path)


def logistic_regression() -> LogisticRegression:
    """Create a calibrated binary classifier that trains in a few passes over cached blocks."""
    return LogisticRegression(regParam=REGULARIZATION, maxIter=50, tol=1e-4)


def with_probability(
    df: DataFrame, model: Model, features: list[Column], name: str
) -> DataFrame:
    """Add the predicted probability of the positive class as column ``name``."""
    predictions = model.transform(df.select("*", feature_vector(features)))
    return predictions.select(
        *df.columns, vector_to_array("probability")[1].alias(name)
    )


def evaluate_classifier(
    scored_df: DataFrame, label_col: str, probability_col: str
) -> dict:
    """Return the row count, observed positive rate, mean predicted probability and ROC AUC."""
    labelled_df = scored_df.select(
        F.col(label_col).cast("double").alias("label"), probability_col
    )
    [metrics] = labelled_df.agg(
        F.count("*").alias("held_out_rows"),
        F.avg("label").alias("observed_share"),
        F.avg(probability_col).alias("mean_probability"),
    ).collect()
    has_both_classes = 0 < (metrics.observed_share or 0) < 1
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=probability_col)
    roc_auc = evaluator.evaluate(labelled_df) if has_both_classes else None
    return {**metrics.asDict(), "roc_auc": roc_auc}
