"""Language identification using unigram subword models, marginalised over segmentations.

Each language is modelled as a probability distribution over the pieces of one fixed public vocabulary. A text's
likelihood is the sum over all its segmentations, computed with the forward algorithm. No piece spans two
words, so the sum factorises over words, and each distinct word is scored once. The distributions are
fitted by expectation maximisation (EM), as in Kudo, "Subword Regularization" (2018).
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, get, lit, pmod, xxhash64

from riskframe.errors import DataError
from riskframe.llm.lattice import PieceTrie, build_lattices
from riskframe.llm.ragged import Ragged
from riskframe.llm.tasks import (
    Columns,
    arrow_column,
    select_document_texts,
    map_partitions,
    text_or_empty,
)
from riskframe.llm.tokenizer_files import read_ranks
from riskframe.llm.words import WordCache, Words, split_words
from riskframe.operators.relational import repartition_if_small
from riskframe.sources.scratch import Staged

UNDETERMINED = "und"
DOCS_PER_LANGUAGE = 2000
MAX_LANGUAGES = 256
MIN_SCORE = 0.65

# Each fitted distribution is interpolated with the mean over all languages, so that one loanword cannot decide
# the prediction, and with the uniform distribution, so that an unseen piece does not favour any language.
_POOLED_SMOOTHING_WEIGHT = 0.01
_UNIFORM_SMOOTHING_WEIGHT = 0.001
# Digits and ASCII punctuation carry no language signal, so they are mapped to spaces.
_LETTERS_ONLY = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)],
    np.uint8,
)


class LanguageModel:
    """Per-language piece distributions. ``log_probs`` has one row per piece and one column per language."""

    def __init__(
        self,
        trie: PieceTrie,
        languages: list[str],
        log_probs: np.ndarray,
        log_priors: np.ndarray,
    ) -> None:
        self.languages = languages
        self.log_probs = log_probs
        self.log_priors = log_priors
        self._word_scores = WordCache(partial(_score_words, trie, log_probs))

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log-likelihoods with one row per text and one column per language."""
        words = _split_alphabetic_words(texts)
        scores = (
            self._word_scores(words.distinct)
            .flatten()
            .to_numpy()
            .reshape(-1, len(self.languages))
        )
        return np.column_stack(
            [words.codes.lookup(column).sums() for column in scores.T]
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred`` and its posterior probability ``score`` for each text."""
        best_index = np.zeros(len(texts), np.int64)
        score = np.zeros(len(texts))
        if self.languages:
            log_joint = self.log_likelihoods(texts) + self.log_priors
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            best_index = np.where(
                has_letter, log_joint.argmax(axis=1), len(self.languages)
            )
            score = has_letter / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED])
        return pa.StructArray.from_arrays(
            [labels.take(best_index), score], ["lang_pred", "score"]
        )


def fit_language_model(
    docs: DataFrame,
    vocabulary_path: str,
    docs_per_language: int = DOCS_PER_LANGUAGE,
    iterations: int = 3,
) -> LanguageModel:
    """Fit a model on ``text`` and the label ``lang``, using the vocabulary in a ``.tiktoken`` file.

    A language with more than ``docs_per_language`` documents is downsampled to about that many by hashing
    the id. Unlabelled rows are ignored; if there are no labels, the model has no languages. Raises
    ``DataError`` if there are more than ``MAX_LANGUAGES`` distinct labels.
    """
    trie = PieceTrie(read_ranks(vocabulary_path))
    labelled = docs.select("doc_id", "text", col("lang").cast("string")).filter(
        col("lang").isNotNull()
    )
    doc_counts = dict(
        sorted(labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise DataError(f"lang has more than {MAX_LANGUAGES} different values")
    log_probs = np.full((trie.size, len(doc_counts)), -np.log(trie.size))
    if doc_counts:
        language_index = (array_position(lit(list(doc_counts)), col("lang")) - 1).cast(
            "int"
        )
        hash_bucket = pmod(
            xxhash64("doc_id"), get(lit(list(doc_counts.values())), language_index)
        )
        sample = select_document_texts(
            labelled.filter(hash_bucket < docs_per_language),
            language_index.alias("language"),
        )
        partial_counts = map_partitions(
            sample, _count_words, "language int, word string, count long"
        )
        with Staged(
            partial_counts.groupBy("language", "word").agg(
                F.sum("count").alias("count")
            )
        ) as word_counts:
            for _ in range(iterations):
                log_probs = _run_em_step(
                    repartition_if_small(word_counts.frame, "word"), trie, log_probs
                )
    prior_counts = np.array(list(doc_counts.values()), float)
    return LanguageModel(
        trie, list(doc_counts), log_probs, np.log(prior_counts / prior_counts.sum())
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, lang_pred, score)`` for each row, based only on its full text and without a shuffle.

    ``score`` is the posterior probability of ``lang_pred``. Ties resolve to the first language in sort order.
    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
    Duplicate rows are preserved, other columns are ignored, and empty input produces empty output.
    """
    predicted = select_document_texts(docs).select(
        "doc_id", _prediction_column(docs, model).alias("prediction")
    )
    return predicted.select("doc_id", "prediction.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Return the documents classified as one of ``languages`` with at least ``min_score``, preserving all columns.

    ``languages`` defaults to all languages in the model. Texts without letters are always dropped. If the
    model has no languages, all other texts are kept.
    """
    if not model.languages:
        return docs.filter(text_or_empty().rlike(r"\p{L}"))
    prediction = _prediction_column(docs, model)
    allowed_languages = [
        name
        for name in (model.languages if languages is None else languages)
        if name != UNDETERMINED
    ]
    return docs.filter(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )


def _prediction_column(docs: DataFrame, model: LanguageModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return arrow_column(
        lambda texts: broadcast_model.value.predict(texts),
        text_or_empty(),
        "lang_pred string, score double",
    )


def _score_words(
    trie: PieceTrie, log_probs: np.ndarray, words: pa.Array
) -> pa.FixedSizeListArray:
    scores = np.empty((len(words), log_probs.shape[1]), np.float32)
    for chunk, lattice in build_lattices(trie, words):
        scores[chunk] = lattice.log_likelihoods(log_probs)
    return pa.FixedSizeListArray.from_arrays(scores.ravel(), log_probs.shape[1])


def _split_alphabetic_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words, each prefixed with the space that marks a word start in the vocabulary."""
    words = split_words(
        Ragged.from_binary(texts).lookup(_LETTERS_ONLY).to_binary().view(pa.string())
    )
    prefixed = pc.binary_join_element_wise(
        "", pc.utf8_lower(words.distinct), " "
    ).dictionary_encode()
    return Words(prefixed.dictionary, words.codes.lookup(prefixed.indices.to_numpy()))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for language, batch in _split_batches_by_language(batches):
        words = _split_alphabetic_words(batch["text"])
        yield {
            "language": np.full(len(words.distinct), language),
            "word": words.distinct,
            "count": words.counts(),
        }


def _run_em_step(
    words: DataFrame, trie: PieceTrie, log_probs: np.ndarray
) -> np.ndarray:
    """Run one EM iteration. At most one row per piece and language is collected to the driver."""
    broadcast_model = words.sparkSession.sparkContext.broadcast((trie, log_probs))
    partial_counts = map_partitions(
        words,
        partial(_compute_expected_counts, broadcast_model),
        "language int, piece int, count double",
    )
    expected = (
        partial_counts.groupBy("language", "piece")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    broadcast_model.destroy()
    counts = np.full(log_probs.shape, np.finfo(float).eps)
    counts[expected["piece"].to_numpy(), expected["language"].to_numpy()] += expected[
        "count"
    ].to_numpy()
    probs = counts / counts.sum(axis=0)
    smoothing = (
        _POOLED_SMOOTHING_WEIGHT * probs.mean(axis=1, keepdims=True)
        + _UNIFORM_SMOOTHING_WEIGHT / trie.size
    )
    return np.log(
        (1 - _POOLED_SMOOTHING_WEIGHT - _UNIFORM_SMOOTHING_WEIGHT) * probs + smoothing
    )


def _compute_expected_counts(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    trie, log_probs = shared.value
    for language, batch in _split_batches_by_language(batches):
        expected = np.zeros(trie.size)
        language_log_probs = np.ascontiguousarray(log_probs[:, language])
        for chunk, lattice in build_lattices(trie, batch["word"]):
            weights = (
                lattice.arc_posteriors(language_log_probs)
                * batch["count"].to_numpy()[chunk][lattice.words]
            )
            expected += np.bincount(lattice.pieces, weights, trie.size)
        seen_pieces = np.flatnonzero(expected)
        yield {
            "language": np.full(len(seen_pieces), language),
            "piece": seen_pieces,
            "count": expected[seen_pieces],
        }


def _split_batches_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for language in batch["language"].unique():
            yield language.as_py(), batch.filter(pc.equal(batch["language"], language))
