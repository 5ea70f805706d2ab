"""An unsmoothed binary Naive Bayes text classifier, stored and applied as DataFrames.

Input DataFrames have a unique ``message_id``, cleaned ``text`` and, for training, the boolean label
``spam``. A word's likelihood is its share of all word occurrences in a class. The vocabulary only includes
words seen in both classes, so no likelihood is zero. MLlib's ``NaiveBayes`` would normalize over
in-vocabulary words only and therefore produce different scores.
"""

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    explode,
    explode_outer,
    lit,
    log,
    posexplode,
    when,
    zeroifnull,
)

from riskframe.errors import SingleClassError
from riskframe.functions.text import split_on_space, split_on_whitespace
from riskframe.operators.lexicon import Lexicon
from riskframe.operators.relational import explode_rows, project
from riskframe.sources.scratch import Staged
from riskframe.sources.sinks import replace_table

CLASSES = ("spam", "non_spam")

_SAVED_MODEL_SCHEMA = "word string, spam_count long, non_spam_count long, spam_prob double, non_spam_prob double"


@dataclass(frozen=True)
class WordModel:
    """The vocabulary with its counts and likelihoods, and the number of training messages per class."""

    words: DataFrame
    messages: dict[str, int]

    @property
    def n_messages(self) -> int:
        return sum(self.messages.values())

    @cached_property
    def log_likelihoods(self) -> Lexicon:
        """The log-likelihood lookup table, cached to avoid sizing and staging it for every micro-batch."""
        return _build_log_likelihood_lexicon(self.words, ["word"])

    def prior(self, label: str = "spam") -> float:
        """Return the fraction of training messages in the given class."""
        return self.messages[label] / self.n_messages

    def save(self, path: str) -> None:
        """Overwrite the model at ``path``. A metadata row with a null word stores the message counts and priors."""
        counts = {
            f"{label}_count": lit(self.messages[label]).cast("long")
            for label in CLASSES
        }
        priors = {f"{label}_prob": lit(self.prior(label)) for label in CLASSES}
        metadata_df = project(
            self.words.sparkSession.range(1, numPartitions=1), counts | priors
        )
        replace_table(
            self.words.unionByName(metadata_df, allowMissingColumns=True), path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "WordModel":
        model_df = spark.read.schema(_SAVED_MODEL_SCHEMA).parquet(path)
        metadata = model_df.filter(col("word").isNull()).first()
        return cls(
            model_df.filter(col("word").isNotNull()),
            {label: metadata[f"{label}_count"] for label in CLASSES},
        )


def in_both_classes() -> Column:
    return (col("spam_count") > 0) & (col("non_spam_count") > 0)


def aggregate_training_counts(train_df: DataFrame) -> DataFrame:
    """Count occurrences per word and class. An extra row with a null word holds the message counts.

    The counts are additive, so this also works on a streaming DataFrame.
    """
    return (
        _explode_training_words(train_df)
        .groupBy("word")
        .agg(*[count_if(in_class(c)).alias(f"{c}_count") for c in CLASSES])
    )


def class_token_counts(train_df: DataFrame) -> DataFrame:
    """Return per-class word counts as ``(word, spam_count, non_spam_count)``."""
    return aggregate_training_counts(train_df).filter(col("word").isNotNull())


def compute_word_likelihoods(counts: DataFrame) -> WordModel:
    """Build a model from :func:`aggregate_training_counts`, computing totals before dropping single-class words."""
    is_word = col("word").isNotNull()
    vocab = Staged(
        counts,
        keep=is_word & in_both_classes(),
        **_total_aggregates([f"{c}_count" for c in CLASSES]),
    )
    likelihoods = {
        f"{c}_prob": col(f"{c}_count") / vocab.totals[f"words_{c}_count"]
        for c in CLASSES
    }
    return WordModel(
        vocab.frame.withColumns(likelihoods),
        {c: vocab.totals[f"messages_{c}_count"] for c in CLASSES},
    )


def fit(train_df: DataFrame) -> WordModel:
    """Fit the model in one pass over the training text."""
    model = compute_word_likelihoods(aggregate_training_counts(train_df))
    _require_both_classes(model.messages)
    return model


def lookup_tokens(messages: DataFrame, model: WordModel) -> DataFrame:
    """Return one row per in-vocabulary token, with its 1-based position ``word_no`` among all the message's words."""
    words = posexplode(split_on_whitespace("text")).alias("word_no", "word")
    tokens_df = messages.select("message_id", words).withColumn(
        "word_no", col("word_no") + 1
    )
    return Lexicon(
        model.words.select("word", _frequency(), "spam_prob", "non_spam_prob")
    ).attach(tokens_df)


def compute_log_scores(messages: DataFrame, model: WordModel) -> DataFrame:
    """Replace ``text`` with ``n_words``, ``n_known``, ``spam_score`` and ``non_spam_score``.

    Each score is the class's log prior plus the log likelihood of every in-vocabulary token.
    """
    return _score(
        messages,
        model.log_likelihoods,
        {c: lit(math.log(model.prior(c))) for c in CLASSES},
    )


def count_known_words(messages: DataFrame, model: WordModel) -> DataFrame:
    """Replace ``text`` with ``n_words`` and ``n_known``. Priors are not used, so this works with any model."""
    return _sum_word_scores(messages, model.log_likelihoods).drop(
        *[f"{c}_score" for c in CLASSES]
    )


def predict(messages: DataFrame, model: WordModel) -> DataFrame:
    """Score messages with :func:`compute_log_scores` and add ``predicted_spam``. Ties are classified as spam."""
    return _with_prediction(compute_log_scores(messages, model))


def explain_tokens(messages: DataFrame, model: WordModel) -> DataFrame:
    """Add each word's likelihood ``ratio`` and its message's class scores to the output of :func:`lookup_tokens`."""
    message_window = Window.partitionBy("message_id")
    scores = {
        f"{c}_score": F.sum(log(f"{c}_prob")).over(message_window)
        + math.log(model.prior(c))
        for c in CLASSES
    }
    return lookup_tokens(messages, model).withColumns(
        {"ratio": likelihood_ratio(), **scores}
    )


def likelihood_ratio() -> Column:
    return col("spam_prob") / col("non_spam_prob")


def cross_val_predict(messages: DataFrame, n_folds: int) -> DataFrame:
    """Return out-of-fold :func:`predict` results, using the fold assignments in the ``fold`` column.

    Words are counted once. Each fold's model uses the overall counts minus the held-out fold's, so the cost
    barely grows with the number of folds.
    """
    conditions = {
        f"{c}_{fold}": in_class(c) & (col("fold") == fold)
        for c in CLASSES
        for fold in range(n_folds)
    }
    word_counts = (
        _explode_training_words(messages)
        .groupBy("word")
        .agg(*[count_if(cond).alias(name) for name, cond in conditions.items()])
    )

    def training_columns(label: str, fold: int | None) -> list[str]:
        return [
            f"{label}_{train_fold}"
            for train_fold in range(n_folds)
            if train_fold != fold
        ]

    def counts_excluding(fold: int | None) -> dict[str, Column]:
        return {
            f"{c}_count": sum(map(col, training_columns(c, fold)), lit(0))
            for c in CLASSES
        }

    in_vocab = col("word").isNotNull() & in_both_classes()
    counts = Staged(
        word_counts.withColumns(counts_excluding(None)),
        keep=in_vocab,
        **_total_aggregates(list(conditions)),
    )

    def training_totals(kind: str, fold: int) -> dict[str, int]:
        return {
            c: sum(
                counts.totals[f"{kind}_{column}"]
                for column in training_columns(c, fold)
            )
            for c in CLASSES
        }

    def training_total_expr(kind: str, label: str) -> Column:
        return lit(
            [float(training_totals(kind, fold)[label]) for fold in range(n_folds)]
        )[col("fold")]

    for fold in range(n_folds):
        if any(counts.totals[f"messages_{c}_{fold}"] for c in CLASSES):
            _require_both_classes(training_totals("messages", fold))

    fold_models = (
        counts.frame.select(
            "word",
            explode_rows(
                {"fold": lit(fold), **counts_excluding(fold)} for fold in range(n_folds)
            ),
        )
        .filter(in_both_classes())
        .withColumns(
            {
                f"{c}_prob": col(f"{c}_count") / training_total_expr("words", c)
                for c in CLASSES
            }
        )
    )
    n_train = training_total_expr("messages", "spam") + training_total_expr(
        "messages", "non_spam"
    )
    log_priors = {c: log(training_total_expr("messages", c) / n_train) for c in CLASSES}
    return _with_prediction(
        _score(
            messages,
            _build_log_likelihood_lexicon(fold_models, ["word", "fold"]),
            log_priors,
        )
    )


def in_class(label: str) -> Column:
    return col("spam") if label == "spam" else ~col("spam")


def _explode_training_words(train_df: DataFrame) -> DataFrame:
    """Explode each message into one row per word, plus a null-word row used to count messages."""
    return train_df.withColumn(
        "word", explode(concat(split_on_space("text"), array(lit(None).cast("string"))))
    )


def _total_aggregates(count_columns: list[str]) -> dict[str, Column]:
    conditions = {"words": col("word").isNotNull(), "messages": col("word").isNull()}
    return {
        f"{kind}_{column}": zeroifnull(F.sum(when(cond, col(column))))
        for kind, cond in conditions.items()
        for column in count_columns
    }


def _require_both_classes(message_counts: dict[str, int]) -> None:
    if not all(message_counts.values()):
        raise SingleClassError(
            f"training needs messages of both classes, but has {message_counts}"
        )


def _build_log_likelihood_lexicon(words: DataFrame, join_keys: list[str]) -> Lexicon:
    return Lexicon(
        words.select(
            *join_keys,
            _frequency(),
            *[log(f"{c}_prob").alias(f"{c}_score") for c in CLASSES],
        ),
        join_keys,
    )


def _sum_word_scores(messages: DataFrame, log_likelihoods: Lexicon) -> DataFrame:
    return log_likelihoods.totals(
        messages.withColumn("word", explode_outer(split_on_whitespace("text"))).drop(
            "text"
        )
    )


def _score(
    messages: DataFrame, log_likelihoods: Lexicon, log_priors: dict[str, Column]
) -> DataFrame:
    scores = {f"{c}_score": col(f"{c}_score") + log_priors[c] for c in CLASSES}
    return _sum_word_scores(messages, log_likelihoods).withColumns(scores)


def _frequency() -> Column:
    return (col("spam_count") + col("non_spam_count")).alias("frequency")


def _with_prediction(scored_df: DataFrame) -> DataFrame:
    return scored_df.withColumn(
        "predicted_spam", col("spam_score") >= col("non_spam_score")
    )
