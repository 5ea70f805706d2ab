"""A tuned challenger to the unsmoothed Naive Bayes model.

It differs in three ways. Counts are smoothed, so a word seen in only one class still contributes weaker evidence.
Messages are length-normalised: all words are used, but their total weight is capped at ``max_words``. The
decision threshold maximises spam recall subject to a maximum false-positive rate.
"""

import sys
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode_outer,
    floor,
    greatest,
    least,
    lit,
    log,
    rint,
    size,
    struct,
    when,
)

from riskframe.errors import SingleClassError
from riskframe.functions.text import split_on_whitespace
from riskframe.operators.bayes import CLASSES, in_class
from riskframe.operators.evaluation import false_positive_rate, recall, threshold_sweep
from riskframe.operators.lexicon import Lexicon
from riskframe.operators.ranking import top_k_per_group
from riskframe.operators.relational import explode_rows, alias_columns
from riskframe.operators.sampling import SEED, fold_number
from riskframe.plans.spam.corpus import read_split
from riskframe.sources.scratch import Staged, materialize, resolve_output_dir
from riskframe.sources.sinks import replace_table
from riskframe.sources.tables import create_report_df, table_path

# (smoothing, one_class_weight) pairs. With less smoothing, words seen in only one class are less reliable.
_SMOOTHING_GRID = ((0.1, 0.1), (2.0, 0.1), (2.0, 0.3), (8.0, 1.0))
# The last value exceeds any message length, so it disables length normalisation.
_MAX_WORDS_GRID = (30, 2**31 - 1)
_FOLDS = 10
_THRESHOLD_STEP = 0.05
# Evidence is stored as fixed-point integers (millionths), so scores do not depend on summation order.
_EVIDENCE_UNIT = 1e-6
_EVIDENCE_SCHEMA = "word string, frequency long, evidence long"
_TRIAL_SCHEMA = (
    "place int, smoothing double, one_class_weight double, max_words int, threshold double, spam_recall double, "
    "false_positive_rate double"
)


class Hyperparameters(NamedTuple):
    """Model hyperparameters. ``smoothing`` is a per-word pseudocount, split in proportion to class size.

    Most words seen in only one class are sampling noise, so their evidence is scaled by ``one_class_weight``.
    """

    smoothing: float
    one_class_weight: float
    max_words: int


PARAM_GRID = tuple(
    Hyperparameters(*smoothing, max_words)
    for max_words in _MAX_WORDS_GRID
    for smoothing in _SMOOTHING_GRID
)


def tuned_spam_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_false_positive_rate: float = 0.025,
    seed: int = SEED,
) -> DataFrame:
    """Tune a smoothed classifier on the training set, save it, and classify the test set."""
    model_dir = f"{resolve_output_dir(spark, output_dir)}/tuned_model"
    train_df, test_df = read_split(spark, data_dir, seed)
    tune(train_df, model_dir, max_false_positive_rate, seed)
    return classify(test_df, model_dir)


def tune(
    train_df: DataFrame,
    model_dir: str,
    max_false_positive_rate: float,
    seed: int = SEED,
) -> None:
    """Cross-validate ``PARAM_GRID``, then save the ranked ``trials`` and the best model's ``evidence`` table."""
    spark = train_df.sparkSession
    words = _explode_words(
        train_df.withColumn("fold", fold_number("message_id", _FOLDS, seed))
    )
    weighted_counts = {
        f"{label}_{max_words}": F.sum(
            when(in_class(label), _word_weight(max_words)).otherwise(0.0)
        )
        for label in CLASSES
        for max_words in _MAX_WORDS_GRID
    }
    fold_counts = (
        words.dropna(subset="word")
        .groupBy("word", "fold")
        .agg(*alias_columns(weighted_counts), count("*").alias("frequency"))
    )
    with Staged(
        fold_counts, **{name: F.sum(name) for name in weighted_counts}
    ) as counts:
        if not all(counts.totals.values()):
            raise SingleClassError("training needs words from messages of both classes")
        trials = _cross_validate_grid(words, counts, max_false_positive_rate)
        best_params = Hyperparameters(*map(trials[0].get, Hyperparameters._fields))
        word_counts = counts.frame.groupBy("word").agg(
            *[F.sum(name).alias(name) for name in (*weighted_counts, "frequency")]
        )
        evidence = word_counts.select(
            "word",
            "frequency",
            _log_likelihood_ratio(best_params, counts.totals).alias("evidence"),
        )
        replace_table(evidence, table_path(model_dir, "evidence"))
    replace_table(
        create_report_df(spark, trials, _TRIAL_SCHEMA), table_path(model_dir, "trials")
    )


def classify(messages: DataFrame, model_dir: str) -> DataFrame:
    """Apply the model saved in ``model_dir``, replacing ``text`` with ``score`` and ``predicted_spam``."""
    spark = messages.sparkSession
    best_trial = (
        spark.read.schema(_TRIAL_SCHEMA)
        .parquet(table_path(model_dir, "trials"))
        .filter(col("place") == 1)
        .first()
    )
    evidence = spark.read.schema(_EVIDENCE_SCHEMA).parquet(
        table_path(model_dir, "evidence")
    )
    scored = _compute_scores(
        _explode_words(messages), evidence, ["word"], {"evidence": best_trial.max_words}
    )
    return scored.withColumnRenamed("evidence", "score").withColumn(
        "predicted_spam", col("score") >= best_trial.threshold
    )


def _cross_validate_grid(
    words: DataFrame, counts: Staged, max_false_positive_rate: float
) -> list[dict[str, float]]:
    """Return one trial per parameter set at its best threshold, ranked best first, using out-of-fold scores."""
    out_of_fold_counts = {
        name: F.sum(name).over(Window.partitionBy("word")) - col(name)
        for name in counts.totals
    }
    params_by_column = {f"setting_{i}": params for i, params in enumerate(PARAM_GRID)}
    evidence = [
        _log_likelihood_ratio(params, counts.totals).alias(name)
        for name, params in params_by_column.items()
    ]
    evidence = materialize(
        counts.frame.withColumns(out_of_fold_counts).select(
            "word", "fold", "frequency", *evidence
        )
    )
    scored = _compute_scores(
        words,
        evidence,
        ["word", "fold"],
        {name: params.max_words for name, params in params_by_column.items()},
    )
    scored = scored.select(
        "spam",
        explode_rows(
            {"setting": lit(name), "score": name} for name in params_by_column
        ),
    )

    sweep = threshold_sweep(
        scored,
        "setting",
        "spam",
        floor(col("score") / _THRESHOLD_STEP) * _THRESHOLD_STEP,
    )
    feasible_thresholds = sweep.filter(false_positive_rate() <= max_false_positive_rate)
    metric_exprs = {
        "threshold": "level",
        "spam_recall": recall(),
        "false_positive_rate": false_positive_rate(),
    }
    best_thresholds = top_k_per_group(
        feasible_thresholds, "setting", [desc("tp"), "fp"], 1, "place"
    )
    metrics = {
        name: row.asDict()
        for name, row in best_thresholds.select(
            "setting", struct(*alias_columns(metric_exprs))
        ).collect()
    }

    all_negative_metrics = {
        "threshold": sys.float_info.max,
        "spam_recall": 0.0,
        "false_positive_rate": 0.0,
    }
    trials = [
        params._asdict() | metrics.get(name, all_negative_metrics)
        for name, params in params_by_column.items()
    ]
    trials.sort(key=lambda trial: (-trial["spam_recall"], trial["false_positive_rate"]))
    return [trial | {"place": rank} for rank, trial in enumerate(trials, start=1)]


def _explode_words(messages: DataFrame) -> DataFrame:
    tokenized = messages.withColumn("words", split_on_whitespace("text")).withColumn(
        "n_words", size("words")
    )
    return tokenized.withColumn("word", explode_outer("words")).drop("text", "words")


def _word_weight(max_words: int) -> Column:
    return max_words / greatest("n_words", lit(max_words))


def _log_likelihood_ratio(params: Hyperparameters, totals: dict[str, float]) -> Column:
    """Return a word's smoothed log-likelihood ratio in units of ``_EVIDENCE_UNIT``, or 0 for an unseen word."""
    count_columns = [f"{label}_{params.max_words}" for label in CLASSES]
    total_count = sum(totals[name] for name in count_columns)
    spam, non_spam = (
        log(col(name) * (total_count / totals[name]) + params.smoothing)
        for name in count_columns
    )
    weight = when(least(*count_columns) > 0, 1.0).otherwise(params.one_class_weight)
    return rint(weight * (spam - non_spam) / _EVIDENCE_UNIT).cast("long")


def _compute_scores(
    words: DataFrame,
    evidence: DataFrame,
    join_keys: list[str],
    max_words: dict[str, int],
) -> DataFrame:
    """Compute each message's length-normalised sum of every evidence column named in ``max_words``."""
    scores = {
        name: col(name) * _EVIDENCE_UNIT * _word_weight(limit)
        for name, limit in max_words.items()
    }
    return (
        Lexicon(evidence, join_keys)
        .totals(words.drop("n_words"))
        .withColumns(scores)
        .drop("n_words", "n_known")
    )
