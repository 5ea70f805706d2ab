"""Load public tokenizers. Each file is read once on the driver and broadcast, so executors need no local copy."""

import base64
import os
import re
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from riskframe.llm.ragged import Ragged
from riskframe.llm.words import ChunkMapper, map_strings

_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_WORD_PATTERN = re.compile(f" ?[{_LATIN_LETTERS}]+")
# Chunk boundaries never fall inside a string matching this pattern, or inside the whitespace before it.
_SPECIAL_TOKEN_PATTERN = re.compile(r"[<\[][^\s.,]+")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return str(Path(folder) / name)


def read_ranks(path: str) -> list[bytes]:
    """Read a ``.tiktoken`` file's tokens in rank order. All 256 single bytes are required so any text can be encoded."""
    entries = sorted(
        (int(rank), token)
        for token, rank in map(bytes.split, Path(path).read_bytes().splitlines())
    )
    tokens = [base64.b64decode(token) for _, token in entries]
    if [rank for rank, _ in entries] != list(range(len(entries))) or sum(
        len(token) == 1 for token in tokens
    ) != 256:
        raise ValueError(
            f"{path} must rank its tokens from 0 without gaps, and hold all 256 single bytes"
        )
    return tokens


class PreTokenizer:
    """Wrapper for the pre-tokenization and subword tokenization stages of a ``tokenizers`` JSON file.

    An added token is one pre-token and is never split into subwords, matching the library's default. No
    truncation, padding or post-processing is applied.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        added_tokens = self.tokenizer.get_added_tokens_decoder()
        has_normalizer = self.tokenizer.normalizer is not None
        for token in added_tokens.values():
            is_context_dependent = (
                token.single_word
                or token.lstrip
                or token.rstrip
                or (token.normalized and has_normalizer)
            )
            if is_context_dependent or not _SPECIAL_TOKEN_PATTERN.fullmatch(
                token.content
            ):
                raise ValueError(
                    f"the added token {token.content} of {path} must be a literal marker such as <|end|>"
                )
        self._added_ids = {
            token.content: token_id for token_id, token in added_tokens.items()
        }
        added_pattern = "|".join(
            map(re.escape, sorted(self._added_ids, key=len, reverse=True))
        )
        self._added = re.compile(f"({added_pattern or '(?!)'})")
        self._spelling = self._plain_spelling()

    def split(self, text: str) -> list[str]:
        if self._spelling and _PLAIN_WORD_PATTERN.fullmatch(text):
            return [text.translate(self._spelling)]
        return self._split_by_library(text)

    def split_all(self, texts: pa.Array) -> pa.ListArray:
        return map_strings(self.split, texts, pa.list_(pa.string()))

    def count_pieces(self, pre_tokens: pa.Array) -> pa.Array:
        tokenize = self.tokenizer.model.tokenize
        return map_strings(
            lambda word: 1 if word in self._added_ids else len(tokenize(word)),
            pre_tokens,
            pa.int32(),
        )

    def encode_all(self, texts: pa.Array, id_type: np.dtype) -> pa.ListArray:
        tokenize = self.tokenizer.model.tokenize
        added_ids = self._added_ids

        def encode(text: str) -> list[int]:
            ids = []
            for word in self.split(text):
                ids += (
                    [added_ids[word]]
                    if word in added_ids
                    else [token.id for token in tokenize(word)]
                )
            return ids

        return map_strings(encode, texts, pa.list_(pa.from_numpy_dtype(id_type)))

    def _split_by_library(self, text: str) -> list[str]:
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        words = []
        for part in filter(None, self._added.split(text)):
            if part in self._added_ids:
                words.append(part)
                continue
            normalized = part if normalizer is None else normalizer.normalize_str(part)
            words += (
                [normalized]
                if pre_tokenizer is None
                else [word for word, _ in pre_tokenizer.pre_tokenize_str(normalized)]
            )
        return words

    def _plain_spelling(self) -> dict[int, str] | None:
        """Build a translation table if a run of Latin letters maps to one pre-token, character by character.

        This fast path covers most words and is ten times faster than the library, which tracks offsets.
        """
        translation = {
            ord(letter): "".join(self._split_by_library(letter))
            for letter in f" {_LATIN_LETTERS}"
        }
        probes = [_LATIN_LETTERS, f" {_LATIN_LETTERS[::-1]}"]
        matches_library = all(
            self._split_by_library(probe) == [probe.translate(translation)]
            for probe in probes
        )
        return (
            translation
            if matches_library
            and not any(map(_PLAIN_WORD_PATTERN.fullmatch, self._added_ids))
            else None
        )


class Encoder:
    """Encode texts as token ids followed by ``end_id``, calling ``tokenizers`` once per distinct word."""

    def __init__(self, path: str, end_id: int) -> None:
        tokenizer = PreTokenizer(path)
        self._end_id = end_id
        self.id_type = np.min_scalar_type(
            max(end_id, *tokenizer.tokenizer.get_vocab().values())
        )
        self._by_chunk = ChunkMapper(
            partial(tokenizer.encode_all, id_type=self.id_type)
        )

    def __call__(self, texts: pa.Array) -> Ragged:
        return self._by_chunk.numbers(texts).append_to_each(self._end_id)
