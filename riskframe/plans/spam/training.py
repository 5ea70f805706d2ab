"""Training, evaluation and inspection of the Naive Bayes spam model."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    explode,
    floor,
    lit,
    regexp_extract,
    regexp_replace,
    sequence,
    substring_index,
    when,
)

from riskframe.operators import bayes
from riskframe.operators.bayes import WordModel
from riskframe.operators.evaluation import confusion_counts, false_positive_rate, recall
from riskframe.operators.ranking import top_k_per_group
from riskframe.operators.sampling import SEED, TRAIN_FRACTION, fold_number
from riskframe.plans.spam.corpus import read_messages, read_split, split_corpus
from riskframe.schemas import SMS_MESSAGES
from riskframe.sources.csv import MESSAGE_COLUMNS, MESSAGE_ENCODING, read_records
from riskframe.sources.scratch import materialize, resolve_output_dir
from riskframe.sources.sinks import replace_table
from riskframe.sources.tables import read_raw, table_path

log = logging.getLogger(__name__)


def classify_corpus(
    raw_df: DataFrame, seed: int = SEED, fraction: float = TRAIN_FRACTION
) -> tuple[WordModel, DataFrame]:
    """Clean, shuffle and split raw labelled messages, fit the model, and predict on the test set."""
    train_df, test_df = split_corpus(raw_df, seed, fraction)
    model = bayes.fit(train_df)
    return model, bayes.predict(test_df, model)


def train_model(spark: SparkSession, data_dir: str, seed: int = SEED) -> WordModel:
    train_df, _ = read_split(spark, data_dir, seed)
    return bayes.fit(train_df)


def fit_reporting_model(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> WordModel:
    """Fit a model for vocabulary reports. Single-class training data gives an empty vocabulary, not an error."""
    train_df, _ = read_split(spark, data_dir, seed)
    return bayes.compute_word_likelihoods(bayes.aggregate_training_counts(train_df))


def fit_and_reload_model(
    spark: SparkSession, data_dir: str, model_dir: str, seed: int = SEED
) -> WordModel:
    """Fit the model, save it to ``model_dir`` (overwriting any existing model), and reload it."""
    train_model(spark, data_dir, seed).save(model_path(model_dir))
    return load_model(spark, model_dir)


def load_model(spark: SparkSession, model_dir: str) -> WordModel:
    return WordModel.load(spark, model_path(model_dir))


def model_path(model_dir: str) -> str:
    return table_path(model_dir, "word_model")


def fit_word_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = SEED,
) -> DataFrame:
    """Fit the word likelihoods and the spam prior, and save them for later scoring."""
    model = fit_and_reload_model(
        spark, data_dir, resolve_output_dir(spark, output_dir), seed
    )
    return model.words.select(
        "word", "spam_prob", "non_spam_prob", lit(model.prior()).alias("spam_prior")
    )


def classify_message_corpus(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = SEED,
) -> DataFrame:
    """Classify the test set, write the predictions, and log the spam prior, recall and false-positive rate."""
    model, predictions = classify_corpus(read_raw(spark, data_dir, SMS_MESSAGES), seed)
    return _store_and_report(model, predictions, resolve_output_dir(spark, output_dir))


def classify_message_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = SEED,
    encoding: str = MESSAGE_ENCODING,
    file_id_pattern: str = "(.*)",
) -> DataFrame:
    """Train the classifier from CSV files of labelled messages and write predictions for the test set.

    ``data_dir`` is a file of any size or a directory of files. Records are keyed by ``file_id`` and ``record_no``.
    ``file_id_pattern`` extracts ``file_id`` from the file's URI, and the result must be unique per file.
    """
    records = read_records(spark, [data_dir], MESSAGE_COLUMNS, encoding)
    message_id = concat_ws(
        ":", regexp_extract("file_id", file_id_pattern, 1), "record_no"
    ).alias("message_id")
    model, predictions = classify_corpus(
        materialize(records.select(message_id, *MESSAGE_COLUMNS)), seed
    )
    predictions_with_source = predictions.select(
        regexp_replace("message_id", r":\d+\z", "").alias("file_id"),
        substring_index("message_id", ":", -1).cast("long").alias("record_no"),
        *predictions.drop("message_id").columns,
    )
    return _store_and_report(
        model, predictions_with_source, resolve_output_dir(spark, output_dir)
    )


def spam_holdout_metrics(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Compute the confusion matrix, spam recall and false-positive rate on the test set."""
    model, predictions = classify_corpus(read_raw(spark, data_dir, SMS_MESSAGES), seed)
    train_stats = lit(model.n_messages).cast("long").alias("n_train"), lit(
        model.prior()
    ).alias("spam_prior")
    return _with_rates(confusion_counts(predictions, "spam", "predicted_spam")).select(
        *train_stats, "*"
    )


def spam_cross_validation(
    spark: SparkSession, data_dir: str, *, folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Run k-fold cross-validation and report recall and false-positive rate per fold."""
    messages = read_messages(spark, data_dir).withColumn(
        "fold", fold_number("message_id", folds, seed)
    )
    return _with_rates(
        confusion_counts(
            bayes.cross_val_predict(messages, folds),
            "spam",
            "predicted_spam",
            by="fold",
        )
    )


def spam_threshold_curve(
    spark: SparkSession, data_dir: str, *, max_margin: int = 10, seed: int = SEED
) -> DataFrame:
    """Compute recall and false-positive rate at each integer log-odds threshold (``margin``)."""
    _, predictions = classify_corpus(read_raw(spark, data_dir, SMS_MESSAGES), seed)
    log_odds_bin = floor(col("spam_score") - col("non_spam_score"))
    # Pre-aggregate by log-odds bin, so only a few rows are replicated for every margin.
    bin_counts = predictions.groupBy("spam", log_odds_bin.alias("lead")).count()
    exploded = bin_counts.withColumn(
        "margin", explode(sequence(lit(-max_margin), lit(max_margin)))
    )
    counts = confusion_counts(
        exploded, "spam", col("lead") >= col("margin"), by="margin", weight="count"
    )
    return _with_rates(counts).drop("fn", "tn")


def most_telling_words(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 25,
    min_occurrences: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Return the ``k`` most discriminative words for each class, ranked by likelihood ratio."""
    spam = col("spam_count")
    non_spam = col("non_spam_count")
    indicates_spam = col("spam_prob") > col("non_spam_prob")
    ranking_columns = {
        "leaning": when(indicates_spam, "spam").otherwise("non_spam"),
        "n_occurrences": spam + non_spam,
        # Same ordering as the likelihood ratio, but uses a single division so that equal fractions tie exactly.
        "_pull": when(indicates_spam, spam / non_spam).otherwise(non_spam / spam),
    }
    words = fit_reporting_model(spark, data_dir, seed).words.withColumns(
        ranking_columns
    )
    is_discriminative = (col("word") != "") & (col("spam_prob") != col("non_spam_prob"))
    words = words.filter(is_discriminative & (col("n_occurrences") >= min_occurrences))
    ranked = top_k_per_group(
        words, "leaning", [desc("_pull"), desc("n_occurrences"), "word"], k, "word_rank"
    )
    return ranked.select(
        "leaning",
        "word_rank",
        "word",
        "n_occurrences",
        bayes.likelihood_ratio().alias("ratio"),
    )


def _store_and_report(
    model: WordModel, predictions: DataFrame, output_dir: str
) -> DataFrame:
    saved_df = replace_table(
        predictions.drop("n_words", "n_known"),
        table_path(output_dir, "held_out_predictions"),
    ).frame
    rates = _with_rates(confusion_counts(saved_df, "spam", "predicted_spam")).first()
    log.info(
        "spam prior %s, recall %s, false-positive rate %s",
        model.prior(),
        rates.spam_recall,
        rates.false_positive_rate,
    )
    return saved_df


def _with_rates(counts: DataFrame) -> DataFrame:
    return counts.withColumns(
        {"spam_recall": recall(), "false_positive_rate": false_positive_rate()}
    )
