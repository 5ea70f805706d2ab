"""Streaming jobs for SMS messages: spam routing and incremental training on labelled messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, try_divide, when
from pyspark.sql.types import StructType

from riskframe.functions.text import normalize_text
from riskframe.operators import bayes
from riskframe.plans.spam.corpus import clean_raw_messages
from riskframe.plans.spam.training import load_model, model_path, fit_and_reload_model
from riskframe.schemas import SMS_INBOX, SMS_MESSAGES
from riskframe.sources.keyed import KeyedTable
from riskframe.sources.paths import is_committed
from riskframe.sources.scratch import Staged, resolve_output_dir
from riskframe.sources.sinks import replace_partitions
from riskframe.sources.tables import read_or_empty, table_path
from riskframe.streaming.runtime import (
    AVAILABLE_NOW,
    Pace,
    build_foreach_batch_writer,
    deduplicate_stream,
    read_stream,
    run,
)

_ROUTING_SCHEMA = (
    "message_id long, spam_score double, non_spam_score double, folder string"
)
# Keys cannot be null, so the message counts row is stored under a sentinel that is never a valid word.
_MESSAGE_COUNTS_KEY = " "


def stream_route_inbox(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Classify incoming messages and write each exactly once to the ``folder=spam`` or ``folder=inbox`` partition.

    Without a ``model_dir``, the first run fits a model and saves it with the output for later runs.
    """
    output_root = resolve_output_dir(spark, output_dir)
    path = table_path(output_root, "routed_messages")
    has_saved_model = model_dir or is_committed(spark, model_path(output_root))
    model = (
        load_model(spark, model_dir or output_root)
        if has_saved_model
        else fit_and_reload_model(spark, data_dir, output_root)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Staged(batch_df) as staged:
            messages = staged.read_with(spark)
            predictions = bayes.predict(
                messages.select("message_id", normalize_text("body").alias("text")),
                model,
            )
            partition_cols = {
                "folder": when(col("predicted_spam"), "spam").otherwise("inbox"),
                "batch": lit(batch_id),
            }
            replace_partitions(
                messages.join(predictions, "message_id").withColumns(partition_cols),
                path,
                *partition_cols,
            )

    unique_messages = deduplicate_stream(
        read_stream(spark, data_dir, SMS_INBOX, pace), "message_id"
    )
    run(
        spark,
        pace,
        build_foreach_batch_writer(
            unique_messages, write_batch, output_root, "routed_messages"
        ),
    )
    return read_or_empty(spark, StructType.fromDDL(_ROUTING_SCHEMA), path)


def stream_word_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert word counts as labelled messages arrive and return the resulting model.

    Words seen in only one class are counted too, so a word has its full history once it enters the vocabulary.
    """
    output_root = resolve_output_dir(spark, output_dir)
    counts = bayes.aggregate_training_counts(
        clean_raw_messages(read_stream(spark, data_dir, SMS_MESSAGES, pace))
    ).fillna(_MESSAGE_COUNTS_KEY, "word")
    counts_table = KeyedTable(
        spark, f"{output_root}/word_counts", counts.schema, ("word",)
    )
    run(
        spark,
        pace,
        build_foreach_batch_writer(
            counts, counts_table.merge, output_root, "word_counts"
        ),
    )

    model = bayes.compute_word_likelihoods(
        counts_table.read().withColumn("word", nullif("word", lit(_MESSAGE_COUNTS_KEY)))
    )
    prior = try_divide(lit(model.messages["spam"]), lit(model.n_messages))
    return model.words.withColumn("spam_prior", prior)
