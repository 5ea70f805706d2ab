"""Normalization and tokenization of message text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
)

from riskframe.functions.values import ColumnOrName, as_column

# Without the Unicode flag this class matches exactly the 32 ASCII punctuation marks.
_ASCII_PUNCTUATION = r"\p{Punct}+"
# Matches a run of anything except Unicode whitespace and the four ASCII separator control characters.
_WORD_PATTERN = r"(?U)[^\s\x1c-\x1f]+"


def binarize_label(label: ColumnOrName, positive: str = "spam") -> Column:
    """Return true if the label equals ``positive``, including case and whitespace. Null maps to false."""
    return as_column(label).eqNullSafe(positive)


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase the text and remove ASCII punctuation, preserving digits, whitespace and other symbols."""
    return regexp_replace(lower(text), _ASCII_PUNCTUATION, "")


def split_on_space(text: ColumnOrName) -> Column:
    """Tokenize for training: split on each space, keeping empty tokens. Null gives an empty array."""
    return _coalesce_empty_array(split(text, " ", -1))


def split_on_whitespace(text: ColumnOrName) -> Column:
    """Tokenize for scoring: split on runs of whitespace, dropping empty tokens. Null gives an empty array."""
    return _coalesce_empty_array(regexp_extract_all(text, lit(_WORD_PATTERN), 0))


def _coalesce_empty_array(tokens: Column) -> Column:
    return coalesce(tokens, array().cast("array<string>"))
