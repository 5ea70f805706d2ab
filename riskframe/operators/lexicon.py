"""Word lookups against a table that may be too large to broadcast."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    lit,
    octet_length,
    when,
    xxhash64,
    zeroifnull,
)

from riskframe.operators.relational import alias_columns, union_by_name
from riskframe.sources.scratch import materialize

BROADCAST_BYTES_CONFIG_KEY = "spark.riskframe.lexiconBroadcastBytes"

_DEFAULT_BROADCAST_BYTES = 64 << 20
_BYTES_PER_FIELD = 16
_MAX_COMMON_WORD_LENGTH = 64


class Lexicon:
    """A word lookup table with join keys ``on``, a ``frequency`` column and non-null numeric value columns.

    If its measured size is within the broadcast threshold, lookups need no shuffle. Otherwise only the most
    frequent words are broadcast, up to the threshold. These cover nearly all of any text, so the shuffle join
    handles a small fraction of the words and none of the table's hot keys. Words must not contain spaces.
    """

    def __init__(self, frame: DataFrame, on: Sequence[str] = ("word",)) -> None:
        self._on = list(on)
        self._all = frame.drop("frequency")
        self._values = [name for name in self._all.columns if name not in on]

        max_bytes = int(
            frame.sparkSession.conf.get(
                BROADCAST_BYTES_CONFIG_KEY, str(_DEFAULT_BROADCAST_BYTES)
            )
        )
        fixed_bytes = _BYTES_PER_FIELD * len(self._all.columns)
        self._fits = (
            frame.agg(F.sum(octet_length("word") + fixed_bytes)).first()[0] or 0
        ) <= max_bytes
        common_words = self._all
        if not self._fits:
            short_words = frame.filter(
                octet_length("word") <= _MAX_COMMON_WORD_LENGTH
            ).orderBy(desc("frequency"))
            common_words = materialize(
                short_words.limit(
                    max_bytes // (_MAX_COMMON_WORD_LENGTH + fixed_bytes)
                ).drop("frequency")
            )
        self._common = broadcast(common_words)

    def attach(self, words: DataFrame) -> DataFrame:
        """Inner join ``words`` to the lexicon, adding its value columns."""
        matched_dfs = [words.join(self._common, self._on)]
        if not self._fits:
            matched_dfs.append(
                words.join(self._common, self._on, "left_anti").join(
                    self._all, self._on
                )
            )
        return union_by_name(matched_dfs).select(*words.columns, *self._values)

    def totals(self, words: DataFrame) -> DataFrame:
        """Return ``n_words``, ``n_known`` and each value column's sum per document (0 if no words match).

        A document is identified by all columns except ``word``. Null words are not counted.
        """
        doc_keys = [name for name in words.columns if name != "word"]
        is_known = col(self._values[0]).isNotNull()
        aggs = {name: zeroifnull(F.sum(name)) for name in self._values}
        aggs = {"n_words": count("word"), "n_known": count_if(is_known), **aggs}
        joined_df = words.join(self._common, self._on, "left")
        if self._fits:
            return joined_df.groupBy(*doc_keys).agg(*alias_columns(aggs))

        # Pre-aggregate each document to one row per rare word plus one for all other words. That row gets a
        # per-document placeholder key that matches no word, because null keys would all shuffle to one task.
        placeholder = concat(lit(" "), xxhash64(*doc_keys).cast("string"))
        rare_word = coalesce(when(~is_known, col("word")), placeholder).alias("word")
        partial_df = joined_df.groupBy(*doc_keys, rare_word).agg(
            *alias_columns({f"_{name}": aggs[name] for name in aggs})
        )
        final_aggs = {name: F.sum(f"_{name}") for name in aggs}
        for name, value in {
            "n_known": is_known.cast("int"),
            **{name: col(name) for name in self._values},
        }.items():
            final_aggs[name] += zeroifnull(F.sum(value * col("_n_words")))
        return (
            partial_df.join(self._all, self._on, "left")
            .groupBy(*doc_keys)
            .agg(*alias_columns(final_aggs))
        )
