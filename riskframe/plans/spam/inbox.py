"""Batch inference on unlabelled messages with the Naive Bayes model.

Each job accepts ``model_dir``, the output directory of a previous ``fit_word_model`` run, and trains a new
model only if it is not provided.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, unix_seconds

from riskframe.functions.text import normalize_text
from riskframe.functions.times import date_string
from riskframe.operators import bayes
from riskframe.plans.spam.training import (
    fit_reporting_model,
    load_model,
    fit_and_reload_model,
    train_model,
)
from riskframe.schemas import SMS_INBOX
from riskframe.sources.scratch import resolve_output_dir
from riskframe.sources.sinks import replace_table
from riskframe.sources.tables import read_raw, table_path


def read_inbox(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """Read deduplicated inbox messages with normalised ``text``. Rows sharing an ID are assumed identical."""
    messages = (
        read_raw(spark, data_dir, SMS_INBOX)
        .select("message_id", *extra_columns, "body")
        .distinct()
    )
    return messages.withColumn("text", normalize_text("body")).drop("body")


def score_inbox(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None
) -> DataFrame:
    """Classify inbox messages with a saved model and write the predictions."""
    resolved_dir = resolve_output_dir(spark, output_dir)
    model = (
        load_model(spark, model_dir)
        if model_dir
        else fit_and_reload_model(spark, data_dir, resolved_dir)
    )
    predictions = bayes.predict(read_inbox(spark, data_dir), model).drop("n_words")
    return replace_table(
        predictions, table_path(resolved_dir, "inbox_predictions")
    ).frame


def explain_inbox_words(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Explain each inbox prediction with the class likelihoods and likelihood ratio of its in-vocabulary words."""
    model = load_model(spark, model_dir) if model_dir else train_model(spark, data_dir)
    return bayes.explain_tokens(read_inbox(spark, data_dir), model)


def vocabulary_coverage(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Report daily vocabulary coverage of incoming messages, to detect when the model needs retraining."""
    model = (
        load_model(spark, model_dir)
        if model_dir
        else fit_reporting_model(spark, data_dir)
    )
    word_counts = bayes.count_known_words(
        read_inbox(spark, data_dir, "received_at"), model
    )
    return (
        word_counts.groupBy(
            date_string(unix_seconds("received_at")).alias("received_date")
        )
        .agg(
            count("*").alias("n_messages"),
            F.sum("n_words").alias("n_words"),
            F.sum("n_known").alias("n_known"),
            count_if(col("n_known") == 0).alias("n_prior_only"),
        )
        .withColumn("known_share", try_divide("n_known", "n_words"))
    )
