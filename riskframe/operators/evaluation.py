"""Evaluation metrics for binary classifiers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, try_divide, when, zeroifnull

from riskframe.functions.values import ColumnOrName, Names, as_column, as_names
from riskframe.operators.ranking import with_running_totals
from riskframe.operators.relational import alias_columns


def confusion_counts(
    predictions: DataFrame,
    label_col: ColumnOrName,
    prediction_col: ColumnOrName,
    by: Names = (),
    weight: str | None = None,
) -> DataFrame:
    """Count ``tp``, ``fn``, ``fp`` and ``tn``, overall or per group, optionally weighted by the ``weight`` column."""
    actual = as_column(label_col)
    predicted = as_column(prediction_col)
    conditions = {
        "tp": actual & predicted,
        "fn": actual & ~predicted,
        "fp": ~actual & predicted,
        "tn": ~actual & ~predicted,
    }
    row_weight = col(weight) if weight else lit(1)
    counts = {
        name: zeroifnull(F.sum(when(cond, row_weight)))
        for name, cond in conditions.items()
    }
    return predictions.groupBy(*as_names(by)).agg(*alias_columns(counts))


def recall() -> Column:
    """Compute recall from :func:`confusion_counts` output; null if there are no actual positives."""
    return try_divide("tp", col("tp") + col("fn"))


def precision() -> Column:
    """Compute precision from :func:`confusion_counts` output; null if there are no predicted positives."""
    return try_divide("tp", col("tp") + col("fp"))


def false_positive_rate() -> Column:
    """Compute the false positive rate from :func:`confusion_counts` output; null if there are no actual negatives."""
    return try_divide("fp", col("fp") + col("tn"))


def threshold_sweep(
    scored_df: DataFrame, by: Names, label_col: str, level: Column
) -> DataFrame:
    """Compute confusion counts per group and threshold ``level``, predicting positive at or above that level.

    ``level`` must bucket the scores into a bounded number of values. Rows are pre-aggregated, so the
    window processes one row per level. ``positives`` and ``negatives`` count the rows exactly at the level.
    """
    keys = as_names(by)
    level_counts = _count_per_level(scored_df, keys, label_col, level)
    cumulative_window = Window.partitionBy(*keys).orderBy(desc("level"))
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tp = F.sum("positives").over(cumulative_window)
    fp = F.sum("negatives").over(cumulative_window)
    return level_counts.withColumns(
        {
            "tp": tp,
            "fn": F.sum("positives").over(group_window) - tp,
            "fp": fp,
            "tn": F.sum("negatives").over(group_window) - fp,
        }
    )


def compute_auc_metrics(
    scored_df: DataFrame, by: Names, label_col: str, score_col: str
) -> DataFrame:
    """Compute ROC AUC and precision-recall AUC per group. Tied pairs count as half in ROC AUC.

    Every distinct score is a point on the curves. Precision-recall AUC is computed as average precision.
    """
    level_counts = _count_per_level(scored_df, as_names(by), label_col, col(score_col))
    curve_points = with_running_totals(
        level_counts, by, [desc("level")], tp="positives", fp="negatives"
    )
    positives = col("positives").cast("double")
    negatives = col("negatives").cast("double")
    concordant_pairs = F.sum(negatives * (col("tp") - positives / 2))
    weighted_precision_sum = F.sum(positives * precision())
    metrics = {
        "n_positive": F.sum("positives"),
        "n_negative": F.sum("negatives"),
        "area_under_roc": try_divide(
            concordant_pairs, F.sum(positives) * F.sum(negatives)
        ),
        "area_under_pr": try_divide(weighted_precision_sum, F.sum(positives)),
    }
    return curve_points.groupBy(*as_names(by)).agg(*alias_columns(metrics))


def _count_per_level(
    scored_df: DataFrame, keys: list[str], label_col: str, level: Column
) -> DataFrame:
    return scored_df.groupBy(*keys, level.alias("level")).agg(
        count_if(label_col).alias("positives"),
        count_if(~col(label_col)).alias("negatives"),
    )
