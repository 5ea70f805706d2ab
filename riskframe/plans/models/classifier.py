"""Fraud classifier training and scoring on the feature table."""

from datetime import date

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, greatest, least, lit, log1p

from riskframe.errors import SingleClassError
from riskframe.functions.values import null_to_false, nan_to_null
from riskframe.operators.sampling import SEED
from riskframe.plans.features import signals
from riskframe.plans.features.verdicts import with_labels
from riskframe.plans.features.view import (
    read_feature_inputs,
    read_feature_table,
    write_feature_table,
)
from riskframe.schemas import FRAUD_LABELS
from riskframe.sources.scratch import Staged
from riskframe.sources.tables import filter_date_range, read_raw

# Models train on data available before this date and score transfers created on or after it.
CUTOFF = date(2026, 5, 1)

_NUMERIC_FEATURES = (
    "send_amount",
    "amount_vs_prior_avg",
    "txns_prior_1h",
    "txns_prior_12h",
    "amount_sent_prior_1h",
    "amount_sent_prior_12h",
    "failed_logins_prior_1h",
    "failed_logins_prior_12h",
    "seconds_since_login",
    "recipient_age_seconds",
    "recipient_txns_30d",
    "distinct_senders_to_date",
)
_BOOLEAN_FEATURES = (
    "new_device",
    "ip_residence_mismatch",
    "ip_login_mismatch",
    "is_night",
    "near_threshold",
)
_MAX_FEATURE_VALUE = 1e12


def model_inputs() -> dict[str, Column]:
    """Return the model input expressions by name. All are finite, and none leaks the transfer's own outcome.

    Counts, amounts and ages are heavy-tailed, so they are log-transformed. Missing values are imputed
    as 0, with a separate indicator where missingness is informative.
    """

    def log_transform(name: str) -> Column:
        value = greatest(nan_to_null(name), lit(0.0))
        return log1p(least(value, lit(_MAX_FEATURE_VALUE)))

    flags = {name: col(name) for name in _BOOLEAN_FEATURES} | {
        "tiny_amount": signals.tiny_amount(),
        "young_recipient": signals.young_recipient(),
        "unregistered_recipient": ~null_to_false(col("recipient_age_seconds") >= 0),
        "no_prior_average": col("amount_vs_prior_avg").isNull(),
        "no_prior_login": col("seconds_since_login").isNull(),
    }
    numeric_inputs = {name: log_transform(name) for name in _NUMERIC_FEATURES}
    return numeric_inputs | {
        name: null_to_false(flag).cast("double") for name, flag in flags.items()
    }


def with_model_inputs(features: DataFrame) -> DataFrame:
    """Add the ``inputs`` array column required for training and scoring."""
    return features.withColumn("inputs", array(*model_inputs().values()))


def load_features_and_verdicts(
    spark: SparkSession, data_dir: str, output_path: str, features_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    """Load the feature table, with model inputs added, and the fraud verdicts.

    ``features_dir`` is the output directory of an earlier job that wrote the feature table. If it is not set,
    the features are rebuilt in ``output_path``, which accounts for most of a model job's cost.
    """
    if features_dir:
        features = read_feature_table(spark, features_dir)
    else:
        features = write_feature_table(
            read_feature_inputs(spark, data_dir), output_path
        )
    return with_model_inputs(features), read_raw(spark, data_dir, FRAUD_LABELS)


def filter_by_created_date(
    features: DataFrame, since: date | None = None, before: date | None = None
) -> DataFrame:
    return filter_date_range(features, "created_epoch", since, before)


def build_training_set(
    features: DataFrame, verdicts: DataFrame, cutoff: date
) -> Staged:
    """Build a training set using only transfers and verdicts from before the cutoff."""
    labelled_df = with_labels(
        filter_by_created_date(features, before=cutoff), verdicts, cutoff
    )
    train_df = labelled_df.select(
        _feature_vector(), col("is_fraud").cast("double").alias("label")
    )
    return Staged(train_df, n_fraud=count_if(col("label") == 1))


def build_logistic_regression() -> LogisticRegression:
    return LogisticRegression(regParam=0.003, tol=1e-4)


def build_random_forest() -> RandomForestClassifier:
    return RandomForestClassifier(numTrees=30, minInstancesPerNode=3, seed=SEED)


def fit(estimator: Estimator, train_set: Staged) -> Model:
    """Fit a model on the output of :func:`build_training_set`, which must contain both classes."""
    if not 0 < train_set.totals["n_fraud"] < train_set.rows:
        raise SingleClassError(
            f"{train_set.totals['n_fraud']} of the {train_set.rows} training transfers are fraud"
        )
    # Train in a separate session: a fitted model's training session is serialised into scoring tasks, and
    # Spark 4.1 cannot serialise a session that has ever observed metrics.
    return estimator.fit(train_set.read_with(train_set.frame.sparkSession.newSession()))


def with_score(
    features: DataFrame, model: Model, score_col: str = "score"
) -> DataFrame:
    """Add the predicted fraud probability as ``score_col``."""
    scored_df = model.transform(features.select("*", _feature_vector()))
    return scored_df.select(
        *features.columns, vector_to_array(col("probability"))[1].alias(score_col)
    )


def fit_and_save_model(
    features: DataFrame, verdicts: DataFrame, cutoff: date, output_path: str
) -> None:
    """Fit a model on the data available at the cutoff and save it, overwriting any existing model."""
    with build_training_set(features, verdicts, cutoff) as train_set:
        fit(build_logistic_regression(), train_set).write().overwrite().save(
            f"{output_path}/fraud_model"
        )


def load_model(output_path: str) -> LogisticRegressionModel:
    return LogisticRegressionModel.load(f"{output_path}/fraud_model")


def score_fraud(
    features: DataFrame, verdicts: DataFrame, cutoff: date, output_path: str
) -> DataFrame:
    """Fit and save a model, then reload it to score transfers created on or after the cutoff."""
    fit_and_save_model(features, verdicts, cutoff, output_path)
    return with_score(
        filter_by_created_date(features, since=cutoff), load_model(output_path)
    )


def _feature_vector() -> Column:
    return array_to_vector(col("inputs")).alias("features")
