"""Preprocessing for labelled messages: cleaning, shuffling, train/test splitting and word counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from riskframe.functions.text import (
    binarize_label,
    normalize_text,
    split_on_space,
    split_on_whitespace,
)
from riskframe.operators import bayes
from riskframe.operators.ranking import top_k_per_group
from riskframe.operators.relational import project, repartition_if_small
from riskframe.operators.sampling import (
    SEED,
    TRAIN_FRACTION,
    shuffle,
    shuffle_order,
    exact_train_test_split,
    train_size,
)
from riskframe.schemas import SMS_MESSAGES
from riskframe.sources.tables import read_raw


def clean_raw_messages(raw_df: DataFrame) -> DataFrame:
    """Return ``(message_id, spam, text)`` from raw messages with the label in ``v1`` and the text in ``v2``."""
    return project(
        raw_df,
        {
            "message_id": "message_id",
            "spam": binarize_label("v1"),
            "text": normalize_text("v2"),
        },
    )


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_raw_messages(
        repartition_if_small(read_raw(spark, data_dir, SMS_MESSAGES), "message_id")
    )


def split_corpus(
    raw_df: DataFrame, seed: int = SEED, fraction: float = TRAIN_FRACTION
) -> tuple[DataFrame, DataFrame]:
    """Split raw messages into cleaned training and test sets."""
    train_df, test_df = exact_train_test_split(raw_df, "message_id", fraction, seed)
    return clean_raw_messages(
        repartition_if_small(train_df, "message_id")
    ), clean_raw_messages(repartition_if_small(test_df, "message_id"))


def read_split(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> tuple[DataFrame, DataFrame]:
    return split_corpus(read_raw(spark, data_dir, SMS_MESSAGES), seed)


def clean_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message with a boolean label, normalised text, and its training and scoring tokens."""
    token_columns = {
        "training_words": split_on_space("text"),
        "scoring_words": split_on_whitespace("text"),
    }
    return read_messages(spark, data_dir).withColumns(token_columns)


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    *,
    fraction: float = TRAIN_FRACTION,
    seed: int = SEED
) -> DataFrame:
    """Shuffle the messages deterministically and assign exactly the first ``fraction`` to the training set."""
    ids = read_raw(spark, data_dir, SMS_MESSAGES).select("message_id")
    is_train = col("shuffle_rank") <= train_size(ids.count(), fraction)
    return shuffle(ids, "message_id", seed).withColumn(
        "split_name", when(is_train, "train").otherwise("test")
    )


def class_examples(
    spark: SparkSession, data_dir: str, *, n: int = 5, seed: int = SEED
) -> DataFrame:
    """Sample up to ``n`` cleaned messages per class for manual review."""
    labelled = read_raw(spark, data_dir, SMS_MESSAGES).withColumn(
        "spam", binarize_label("v1")
    )
    sampled = top_k_per_group(
        labelled, "spam", shuffle_order("message_id", seed), n, "example_rank"
    )
    return sampled.select(
        "spam", "example_rank", "message_id", normalize_text("v2").alias("text")
    )


def class_word_counts(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Count word occurrences per class in the training set, and flag words that appear in both classes."""
    train_df, _ = read_split(spark, data_dir, seed)
    return bayes.class_token_counts(train_df).withColumn(
        "in_both", bayes.in_both_classes()
    )
