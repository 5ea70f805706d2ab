"""Spam filtering of text messages."""

from riskframe.plans.spam.challenger import tuned_spam_classifier
from riskframe.plans.spam.corpus import (
    class_examples,
    class_word_counts,
    clean_messages,
    train_test_split,
)
from riskframe.plans.spam.inbox import (
    explain_inbox_words,
    score_inbox,
    vocabulary_coverage,
)
from riskframe.plans.spam.training import (
    classify_message_corpus,
    classify_message_exports,
    fit_word_model,
    most_telling_words,
    spam_cross_validation,
    spam_holdout_metrics,
    spam_threshold_curve,
)

__all__ = [
    "class_examples",
    "class_word_counts",
    "classify_message_corpus",
    "classify_message_exports",
    "clean_messages",
    "explain_inbox_words",
    "fit_word_model",
    "most_telling_words",
    "score_inbox",
    "spam_cross_validation",
    "spam_holdout_metrics",
    "spam_threshold_curve",
    "train_test_split",
    "tuned_spam_classifier",
    "vocabulary_coverage",
]
