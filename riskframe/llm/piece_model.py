"""SentencePiece wrapper that exposes pre-tokenization, so pieces can be counted once per distinct word."""

import re

import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from riskframe.llm.words import map_strings

# Normalization replaces every space with this marker.
_SPACE_MARKER = "▁"
_PRE_TOKEN_PATTERN = re.compile(f"{_SPACE_MARKER}*[^{_SPACE_MARKER}]+|{_SPACE_MARKER}+")
_SENTINEL_PREFIX = "a"


class PieceModel:
    """Apply a SentencePiece ``.model`` file in two stages: text to pre-tokens, then pre-tokens to pieces.

    A pre-token is a normalized word including its leading spaces. Raises ``ValueError`` if any piece in the
    vocabulary crosses a word boundary, because such a model does not support pre-tokenization.
    """

    def __init__(self, path: str) -> None:
        self._model = SentencePieceProcessor(model_file=path)
        for piece in self._model.id_to_piece(list(range(len(self._model)))):
            if not _PRE_TOKEN_PATTERN.fullmatch(piece):
                raise ValueError(f"the piece {piece} of {path} spans several words")
        self._lead_pieces = len(self._model.encode(_SENTINEL_PREFIX))

    def split(self, text: str) -> list[str]:
        return _PRE_TOKEN_PATTERN.findall(self._model.normalize(text))

    def split_all(self, texts: pa.Array) -> pa.ListArray:
        return map_strings(self.split, texts, pa.list_(pa.string()))

    def count_pieces(self, pre_tokens: pa.Array) -> pa.Array:
        return map_strings(self._count, pre_tokens, pa.int32())

    def _count(self, pre_token: str) -> int:
        """Count a pre-token's pieces, using a sentinel prefix so the model does not add or strip leading spaces."""
        if pre_token.startswith(_SPACE_MARKER):
            return (
                len(self._model.encode(_SENTINEL_PREFIX + pre_token))
                - self._lead_pieces
            )
        return len(self._model.encode(pre_token))
