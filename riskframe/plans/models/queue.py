"""Jobs that build model scores, the analyst alert queue and alert explanations from the raw tables."""

from datetime import date

from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, exp, lit

from riskframe.operators.ranking import top_k_per_group, top_k
from riskframe.operators.relational import explode_rows
from riskframe.operators.skew import shuffles_sized_for
from riskframe.plans.features.view import write_feature_table
from riskframe.plans.ingest.load import store_payment_tables
from riskframe.plans.models import classifier
from riskframe.plans.models.classifier import CUTOFF
from riskframe.plans.quality.rules import AS_OF
from riskframe.plans.quality.validation import validation_report
from riskframe.schemas import FRAUD_LABELS
from riskframe.session import map_concurrently, run_concurrently
from riskframe.sources.scratch import resolve_output_dir
from riskframe.sources.sinks import replace_table
from riskframe.sources.tables import read_payment_tables, read_raw, table_path

QUEUE_LENGTH = 500
MIN_SCORE = 0.5

_ALERT_DETAIL_COLUMNS = ("score", "user_id", "send_amount")


def alert_queue(
    scored_df: DataFrame, min_score: float = MIN_SCORE, k: int = QUEUE_LENGTH
) -> DataFrame:
    """Return the top ``k`` transfers scoring at least ``min_score``, with their rank in ``queue_rank``."""
    return top_k(
        scored_df.filter(col("score") >= min_score),
        [desc("score"), "transaction_id"],
        k,
        "queue_rank",
    )


def fraud_model_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    features_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Train a fraud classifier on the verdicts available at the cutoff and write a score for each later transfer."""
    output_path = resolve_output_dir(spark, output_dir)
    features, verdicts = classifier.load_features_and_verdicts(
        spark, data_dir, output_path, features_dir
    )
    return _write_scores(features, verdicts, cutoff, output_path).select(
        "transaction_id", "score"
    )


def raw_data_to_alert_queue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: date = CUTOFF,
    as_of: date = AS_OF,
    min_score: float = MIN_SCORE,
    k: int = QUEUE_LENGTH,
) -> DataFrame:
    """Run the end-to-end fraud pipeline: load, validate, build features, train, score and queue alerts.

    Every stage overwrites its own output, so rerunning after a failure does not duplicate alerts.
    """
    output_path = resolve_output_dir(spark, output_dir)
    raw_tables = read_payment_tables(spark, data_dir)

    def validate_tables() -> DataFrame:
        return replace_table(
            validation_report(tables, as_of),
            table_path(output_path, "validation_report"),
        ).frame

    def detect_fraud() -> DataFrame:
        features = classifier.with_model_inputs(
            write_feature_table(tables, output_path)
        )
        scored_df = _write_scores(
            features, read_raw(spark, data_dir, FRAUD_LABELS), cutoff, output_path
        )
        alerts = alert_queue(scored_df, min_score, k).select(
            "transaction_id", "queue_rank", *_ALERT_DETAIL_COLUMNS
        )
        return replace_table(alerts, table_path(output_path, "alert_queue")).frame

    with shuffles_sized_for(
        spark, max(map_concurrently(spark, lambda df: df.count(), raw_tables))
    ):
        tables = store_payment_tables(raw_tables, f"{output_path}/tables")
        # The validation report is informational and non-blocking, so detection can run concurrently.
        _, queue_df = run_concurrently(spark, validate_tables, detect_fraud)
    return queue_df


def model_alert_reasons(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    features_dir: str | None = None,
    cutoff: date = CUTOFF,
    reasons: int = 3,
) -> DataFrame:
    """Return the largest positive feature contributions to each queued transfer's score.

    The model is linear, so the attribution is exact. Each input adds ``coefficient * (input - training mean)``
    to the log odds of fraud, which multiplies the odds by ``odds_factor``. ``value`` is the untransformed
    feature value, with 1 for a true flag.
    """
    output_path = resolve_output_dir(spark, output_dir)
    features, verdicts = classifier.load_features_and_verdicts(
        spark, data_dir, output_path, features_dir
    )
    with classifier.build_training_set(features, verdicts, cutoff) as train_set:
        model = classifier.fit(classifier.build_logistic_regression(), train_set)
        train_means = train_set.frame.select(Summarizer.mean(col("features"))).first()[
            0
        ]

    def build_contribution(index: int, name: str) -> dict[str, Column]:
        encoded_value = col("inputs")[index]
        return {
            "feature": lit(name),
            "value": (
                col(name).cast("double") if name in features.columns else encoded_value
            ),
            "log_odds_added": (encoded_value - float(train_means[index]))
            * float(model.coefficients[index]),
        }

    contributions = explode_rows(
        build_contribution(index, name)
        for index, name in enumerate(classifier.model_inputs())
    )
    queue_df = alert_queue(
        classifier.with_score(
            classifier.filter_by_created_date(features, since=cutoff), model
        )
    )
    positive_df = queue_df.select(
        "transaction_id", "queue_rank", "score", contributions
    ).filter(col("log_odds_added") > 0)
    top_reasons = top_k_per_group(
        positive_df,
        "transaction_id",
        [desc("log_odds_added"), "feature"],
        reasons,
        "reason_rank",
    )
    explanations = top_reasons.withColumn("odds_factor", exp("log_odds_added"))
    return replace_table(explanations, table_path(output_path, "alert_reasons")).frame


def _write_scores(
    features: DataFrame, verdicts: DataFrame, cutoff: date, output_path: str
) -> DataFrame:
    scored_df = classifier.score_fraud(features, verdicts, cutoff, output_path)
    output_df = scored_df.select("transaction_id", *_ALERT_DETAIL_COLUMNS)
    return replace_table(output_df, table_path(output_path, "fraud_scores")).frame
