"""Point-in-time backtests of the fraud models."""

import logging
from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, zeroifnull

from riskframe.errors import SingleClassError
from riskframe.operators.evaluation import (
    compute_auc_metrics,
    false_positive_rate,
    precision,
    recall,
    threshold_sweep,
)
from riskframe.operators.relational import alias_columns, union_by_name
from riskframe.operators.sampling import SEED
from riskframe.operators.skew import shuffles_sized_for
from riskframe.plans.features.verdicts import with_labels
from riskframe.plans.models import classifier
from riskframe.plans.models.classifier import CUTOFF, filter_by_created_date
from riskframe.session import map_concurrently
from riskframe.sources.scratch import resolve_output_dir
from riskframe.sources.sinks import replace_table
from riskframe.sources.tables import table_path

log = logging.getLogger(__name__)


def fraud_model_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    features_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Score labelled transfers after the cutoff with logistic regression, a random forest and an amount baseline.

    Hyperparameters are tuned on the training set only. ROC AUC and PR AUC for all three scores are
    written to the ``model_comparison`` table.
    """
    output_path = resolve_output_dir(spark, output_dir)
    features, verdicts = classifier.load_features_and_verdicts(
        spark, data_dir, output_path, features_dir
    )
    searches = {
        "linear_score": _build_grid_search(
            classifier.build_logistic_regression(), "regParam", [0.001, 0.03]
        ),
        "tree_score": _build_grid_search(
            classifier.build_random_forest(), "maxDepth", [5, 8]
        ),
    }
    with classifier.build_training_set(features, verdicts, cutoff) as train_set:
        models = map_concurrently(
            spark,
            lambda search: classifier.fit(search, train_set).bestModel,
            searches.values(),
        )

    scored_df = with_labels(filter_by_created_date(features, since=cutoff), verdicts)
    scored_df = scored_df.withColumn("baseline_score", zeroifnull("send_amount"))
    for score_col, model in zip(searches, models, strict=True):
        scored_df = classifier.with_score(scored_df, model, score_col)
    score_cols = ["baseline_score", *searches]
    output_df = scored_df.select("transaction_id", "is_fraud", *score_cols)
    scores_table = replace_table(output_df, table_path(output_path, "compared_scores"))
    unpivoted_df = scores_table.frame.unpivot(
        "is_fraud", score_cols, "score_name", "score"
    )
    with shuffles_sized_for(spark, scores_table.rows * len(score_cols)):
        replace_table(
            compute_auc_metrics(unpivoted_df, "score_name", "is_fraud", "score"),
            table_path(output_path, "model_comparison"),
        )
    return scores_table.frame


def _build_grid_search(
    estimator: Estimator, param_name: str, values: list[float]
) -> TrainValidationSplit:
    grid = ParamGridBuilder().addGrid(estimator.getParam(param_name), values).build()
    return TrainValidationSplit(
        estimator=estimator,
        estimatorParamMaps=grid,
        evaluator=BinaryClassificationEvaluator(),
        parallelism=len(grid),
        seed=SEED,
    )


def fraud_threshold_curve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    features_dir: str | None = None,
    cutoff: date = CUTOFF,
    steps: int = 20,
) -> DataFrame:
    """Compute precision, recall and false positive rate per score threshold, for tuning the alert queue.

    Metrics use the labelled transfers after the cutoff. Thresholds that flag no additional transfers are omitted.
    """
    output_path = resolve_output_dir(spark, output_dir)
    features, verdicts = classifier.load_features_and_verdicts(
        spark, data_dir, output_path, features_dir
    )
    scored_df = with_labels(
        classifier.score_fraud(features, verdicts, cutoff, output_path), verdicts
    )
    sweep_df = threshold_sweep(
        scored_df, [], "is_fraud", floor(col("score") * steps) / steps
    )
    metrics = {
        "hit_rate": precision(),
        "fraud_recall": recall(),
        "false_positive_rate": false_positive_rate(),
    }
    return sweep_df.select(
        col("level").alias("min_score"), "tp", "fp", *alias_columns(metrics)
    )


def fraud_walk_forward(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    features_dir: str | None = None,
    first_month: date = date(2026, 4, 1),
    months: int = 3,
) -> DataFrame:
    """Run a walk-forward backtest, retraining at the start of each month and scoring its labelled transfers.

    ``n_available`` is the size of that month's training set. If the training set does not contain both
    classes, every transfer in the month gets the same constant score. Monthly ROC AUC and PR AUC are
    written to the ``monthly_performance`` table.
    """
    output_path = resolve_output_dir(spark, output_dir)
    features, verdicts = classifier.load_features_and_verdicts(
        spark, data_dir, output_path, features_dir
    )

    def backtest_month(month_offset: int) -> DataFrame:
        start = _month_start(first_month, month_offset)
        end = _month_start(first_month, month_offset + 1)
        month_df = filter_by_created_date(features, start, end)
        with classifier.build_training_set(features, verdicts, start) as train_set:
            try:
                month_df = classifier.with_score(
                    month_df,
                    classifier.fit(classifier.build_logistic_regression(), train_set),
                )
            except SingleClassError as error:
                log.warning("no model for %s: %s", start, error)
                month_df = month_df.withColumn(
                    "score", lit(1.0 if train_set.totals["n_fraud"] else 0.0)
                )
        return month_df.withColumns(
            {
                "test_month": lit(f"{start:%Y-%m}"),
                "n_available": lit(train_set.rows).cast("long"),
            }
        )

    scored_df = with_labels(
        union_by_name(map_concurrently(spark, backtest_month, range(months))), verdicts
    )
    scored_df = scored_df.select(
        "transaction_id", "test_month", "is_fraud", "n_available", "score"
    )
    scores_table = replace_table(scored_df, table_path(output_path, "monthly_scores"))
    with shuffles_sized_for(spark, scores_table.rows):
        auc_df = compute_auc_metrics(
            scores_table.frame, "test_month", "is_fraud", "score"
        )
        replace_table(auc_df, table_path(output_path, "monthly_performance"))
    return scores_table.frame


def _month_start(base_date: date, month_offset: int) -> date:
    year_offset, month_index = divmod(base_date.month - 1 + month_offset, 12)
    return date(base_date.year + year_offset, month_index + 1, 1)
