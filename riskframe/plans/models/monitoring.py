"""Monitoring of feature drift and label maturity, to decide when to retrain and on which labels."""

from collections import defaultdict
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    ceil,
    coalesce,
    col,
    count_if,
    create_map,
    explode,
    greatest,
    lit,
    log,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)

from riskframe.functions.times import DAY, to_epoch_seconds
from riskframe.functions.values import nan_to_null
from riskframe.operators.ranking import with_running_totals
from riskframe.operators.relational import explode_rows, alias_columns, union_by_name
from riskframe.plans.features.view import FEATURES
from riskframe.plans.models.classifier import CUTOFF, load_features_and_verdicts
from riskframe.schemas import FRAUD_LABELS, TRANSFERS
from riskframe.sources.scratch import Staged, resolve_output_dir
from riskframe.sources.tables import read_raw, read_table, create_report_df

_BINS = 10
# A value must exceed a bin edge by this much, so floating-point summation order cannot change its bin.
_EDGE_TOLERANCE = 1e-6
_MIN_BIN_FRACTION = 1e-4


def feature_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    features_dir: str | None = None,
    cutoff: date = CUTOFF,
    limit: float = 0.1,
) -> DataFrame:
    """Flag features whose distribution after the cutoff has drifted from the training period.

    ``psi`` is the population stability index. Numeric features are binned by exact training deciles and
    boolean features by value, with a separate bin for nulls.
    """
    features, _ = load_features_and_verdicts(
        spark, data_dir, resolve_output_dir(spark, output_dir), features_dir
    )
    row_exprs = [
        {"feature_name": lit(name), "value": nan_to_null(col(name).cast("double"))}
        for name in FEATURES
    ]
    is_recent = col("created_epoch") >= to_epoch_seconds(cutoff)
    value_counts = Staged(
        features.select("created_epoch", explode_rows(row_exprs))
        .groupBy("feature_name", "value")
        .agg(count_if(~is_recent).alias("train"), count_if(is_recent).alias("recent"))
    )
    bin_edges = _compute_training_deciles(value_counts) | {
        name: [0.5] for name, dtype in features.dtypes if dtype == "boolean"
    }
    edges_by_feature = create_map(
        *[lit(item) for name in bin_edges for item in (name, bin_edges[name])]
    )
    edges_below = F.filter(
        edges_by_feature[col("feature_name")],
        lambda edge: col("value") - edge > _EDGE_TOLERANCE,
    )
    binned_df = value_counts.frame.withColumn(
        "bin", when(col("value").isNotNull(), zeroifnull(array_size(edges_below)))
    )

    zero_counts = [{"feature_name": name, "train": 0, "recent": 0} for name in FEATURES]
    bin_counts = union_by_name(
        [
            binned_df,
            create_report_df(
                spark, zero_counts, "feature_name string, train long, recent long"
            ),
        ]
    )
    bin_counts = bin_counts.groupBy("feature_name", "bin").agg(
        F.sum("train").alias("train"), F.sum("recent").alias("recent")
    )
    feature_window = Window.partitionBy("feature_name")
    shares = {
        f"{period}_share": try_divide(period, F.sum(period).over(feature_window))
        for period in ("train", "recent")
    }
    train_share, recent_share = (
        when(col(name).isNotNull(), greatest(name, lit(_MIN_BIN_FRACTION)))
        for name in shares
    )
    agg_exprs = {
        "n_train": F.sum("train"),
        "n_recent": F.sum("recent"),
        "null_share_train": F.sum(when(col("bin").isNull(), col("train_share"))),
        "null_share_recent": F.sum(when(col("bin").isNull(), col("recent_share"))),
        "psi": F.sum((recent_share - train_share) * log(recent_share / train_share)),
    }
    drift_df = (
        bin_counts.withColumns(shares)
        .groupBy("feature_name")
        .agg(*alias_columns(agg_exprs))
    )
    return drift_df.withColumn("drifted", col("psi") >= limit)


def verdict_delays(
    spark: SparkSession, data_dir: str, *, trusted_share: float = 0.95
) -> DataFrame:
    """Compute the distribution of days from a transfer to its first verdict and to its final label, per class.

    ``n_wrong`` counts transfers whose verdicts at that age still disagree with their final label.
    """
    is_fraud = bool_or("is_fraud")
    first_fraud_ts = F.min(when(col("is_fraud"), col("labelled_at")))
    labels = read_raw(spark, data_dir, FRAUD_LABELS).dropna().groupBy("transaction_id")
    labels = labels.agg(
        is_fraud.alias("is_fraud"),
        F.min("labelled_at").alias("first"),
        first_fraud_ts.alias("fraud"),
    )

    def age_in_days(timestamp: Column) -> Column:
        return greatest(
            ceil((unix_seconds(timestamp) - col("created_epoch")) / DAY), lit(0)
        ).cast("int")

    events = [
        {"age_days": age_in_days(col("first")), "settles": lit(False)},
        {"age_days": age_in_days(coalesce("fraud", "first")), "settles": lit(True)},
    ]
    counts_by_age = (
        read_table(spark, data_dir, TRANSFERS)
        .dropna(subset="created_epoch")
        .join(labels, "transaction_id")
        .select("is_fraud", explode_rows(events))
        .groupBy("is_fraud", "age_days")
        .agg(
            count_if(~col("settles")).alias("n_first"),
            count_if("settles").alias("n_settled"),
        )
    )
    # Window partitions stay small because each has only one row per day of age.
    label_window = Window.partitionBy("is_fraud")
    cumulative_settled = F.sum("n_settled").over(label_window.orderBy("age_days"))
    share = cumulative_settled / F.sum("n_settled").over(label_window)
    n_wrong = (
        F.sum("n_first").over(label_window.orderBy("age_days")) - cumulative_settled
    )
    return counts_by_age.withColumns(
        {"share_settled": share, "n_wrong": n_wrong, "trusted": share >= trusted_share}
    )


def _compute_training_deciles(value_counts: Staged) -> dict[str, list[float]]:
    """Return the ceil(k * m / 10)-th smallest of each feature's m training values. Collects nine rows per feature."""
    train_counts = value_counts.frame.filter(
        col("value").isNotNull() & (col("train") > 0)
    )
    feature_totals = train_counts.groupBy("feature_name").agg(
        F.sum("train").alias("size")
    )
    ranked_df = with_running_totals(
        train_counts, "feature_name", ["value"], n_rows=value_counts.rows, up_to="train"
    )
    ranked_df = ranked_df.join(feature_totals, "feature_name")

    def contains_decile(k: Column) -> Column:
        return (k * col("size")).between(
            _BINS * (col("up_to") - col("train")) + 1, _BINS * col("up_to")
        )

    deciles = explode(F.filter(lit(list(range(1, _BINS))), contains_decile))
    bin_edges = defaultdict(list)
    for name, value, _ in ranked_df.select("feature_name", "value", deciles).collect():
        bin_edges[name].append(value)
    return dict(bin_edges)
