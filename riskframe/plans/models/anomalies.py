"""Unsupervised anomaly detection for transfers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, desc, lit, sqrt, stddev_pop, struct

from riskframe.operators.ranking import global_rank
from riskframe.operators.relational import project
from riskframe.plans.features.view import build_feature_view, read_feature_inputs
from riskframe.plans.models.classifier import model_inputs
from riskframe.sources.scratch import materialize


def transfer_anomaly_scores(
    spark: SparkSession, data_dir: str, *, one_in: int = 50
) -> DataFrame:
    """Compute an anomaly score for each transfer and flag the top ``1 / one_in`` fraction as outliers.

    Each model input is standardized using its mean and standard deviation over all transfers. The score
    is the Euclidean norm of the resulting z-scores.
    """
    inputs = model_inputs()
    features = build_feature_view(read_feature_inputs(spark, data_dir))
    encoded = materialize(
        project(features, {"transaction_id": "transaction_id", **inputs})
    )
    stat_exprs = [struct(avg(name), stddev_pop(name)) for name in inputs]
    n_transfers, *input_stats = encoded.agg(count("*"), *stat_exprs).first()

    squared_z_scores = [
        ((col(name) - mean) / stddev) ** 2
        for name, (mean, stddev) in zip(inputs, input_stats, strict=True)
        if stddev
    ]
    scored = encoded.select(
        "transaction_id", sqrt(sum(squared_z_scores, lit(0.0))).alias("anomaly_score")
    )
    ranked = global_rank(
        scored, [desc("anomaly_score"), "transaction_id"], "place", n_rows=n_transfers
    )
    n_outliers = (n_transfers + one_in - 1) // one_in
    return ranked.select(
        *scored.columns, (col("place") <= n_outliers).alias("is_outlier")
    )
