"""Split text batches into dictionary-encoded words, so that expensive operations run once per distinct word."""

from collections.abc import Callable
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskframe.llm.ragged import Ragged, lengths_to_bounds, list_bounds

_ASCII_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
# In UTF-8, every non-ASCII whitespace character starts with one of these four bytes.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_STARTS_WORD = np.array(
    [
        byte not in _UNICODE_SPACE_LEAD_BYTES if byte > 127 else chr(byte).isalnum()
        for byte in range(256)
    ]
)
_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])

# Covers every boundary type in ``split_chunks``, in each context that pre-tokenizer patterns distinguish.
_PROBE_TEXT = " It's A.M., isn't\tit?\n\n\nYes.\r\nNo,x 12 3.5\n4  (a)\n- é\u00a0 b \u0301c e.g.\n'd ...\n\n end. "


class Words(NamedTuple):
    """A dictionary-encoded batch of texts: the distinct words, and one row of word indices per text."""

    distinct: pa.Array
    codes: Ragged

    @classmethod
    def encode(cls, occurrences: pa.Array, bounds: np.ndarray) -> Self:
        encoded = occurrences.dictionary_encode()
        return cls(encoded.dictionary, Ragged(encoded.indices.to_numpy(), bounds))

    def counts(self) -> np.ndarray:
        """Count the occurrences of each distinct word in the batch."""
        return np.bincount(self.codes.values, minlength=len(self.distinct))

    def frequencies(self) -> tuple[Ragged, np.ndarray]:
        """Return each text's distinct word codes and their term frequencies."""
        vocab_size = max(len(self.distinct), 1)
        pair_keys, counts = np.unique(
            self.codes.owners() * vocab_size + self.codes.values, return_counts=True
        )
        return (
            Ragged(
                pair_keys % vocab_size,
                np.searchsorted(pair_keys, np.arange(self.codes.rows + 1) * vocab_size),
            ),
            counts,
        )

    def refine(self, parts: pa.ListArray) -> "Words":
        """Replace each distinct word with its list of ``parts``."""
        encoded_parts = Words.encode(parts.flatten(), list_bounds(parts))
        return Words(encoded_parts.distinct, self.codes.expand(encoded_parts.codes))


def lowercase_words(texts: pa.Array) -> pa.ListArray:
    """Lowercase A-Z and split on ASCII whitespace, dropping empty strings."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    non_empty = pc.binary_length(parts.flatten()).to_numpy() > 0
    bounds = pa.array(lengths_to_bounds(non_empty)[list_bounds(parts)], pa.int32())
    return pa.ListArray.from_arrays(bounds, parts.flatten().filter(non_empty))


def split_words(texts: pa.Array) -> Words:
    """Split each text with ``lowercase_words`` and dictionary-encode the result."""
    word_lists = lowercase_words(texts)
    return Words.encode(word_lists.flatten(), list_bounds(word_lists))


def split_chunks(texts: pa.Array) -> Words:
    """Split texts losslessly at boundaries shared by common pre-tokenizers.

    Splits occur before the last whitespace character preceding a word, and between a letter and a period or comma.
    """
    data, text_bounds = Ragged.from_binary(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    space_offsets = np.flatnonzero(data[:-1] <= ord(" "))
    is_boundary[space_offsets] = (
        _ASCII_SPACE[data[space_offsets]] & _STARTS_WORD[data[space_offsets + 1]]
    )
    is_boundary[text_bounds[text_bounds > 0] - 1] = False
    punctuation_offsets = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    is_boundary[punctuation_offsets] = _ASCII_LETTER[data[punctuation_offsets - 1]]
    is_boundary[text_bounds] = True
    chunk_bounds = np.flatnonzero(is_boundary)
    return Words.encode(
        Ragged(data, chunk_bounds).to_binary().view(pa.string()),
        np.searchsorted(chunk_bounds, text_bounds),
    )


class WordCache:
    """A memory-bounded cache for a function of distinct words, with least-frequently-used (LFU) eviction.

    The function should not be a method of the cache's owner. That reference cycle would keep the cache alive
    in a reused worker after its job has ended.
    """

    def __init__(
        self, function: Callable[[pa.Array], pa.Array], max_bytes: int = 48 << 20
    ) -> None:
        self._function = function
        self._max_bytes = max_bytes
        self._known: pa.RecordBatch | None = None
        self._uses = np.zeros(0, np.int32)

    def __call__(self, words: pa.Array) -> pa.Array:
        cache_indices = np.full(len(words), -1)
        cached_batches = []
        if self._known is not None:
            input_indices = (
                pc.index_in(self._known["word"], words).fill_null(-1).to_numpy()
            )
            hit_indices = np.flatnonzero(input_indices >= 0)
            cache_indices[input_indices[hit_indices]] = hit_indices
            self._uses[hit_indices] += 1
            cached_batches = [self._known]
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._uses) + np.arange(len(new_words))
        new_entries = pa.record_batch(
            {"word": new_words, "result": self._function(new_words)}
        )
        self._known = pa.concat_batches([*cached_batches, new_entries])
        self._uses = np.pad(self._uses, (0, len(new_words)))
        results = self._known["result"].take(cache_indices)
        while self._known.nbytes > self._max_bytes and len(self._uses):
            retained_indices = np.sort(
                np.argsort(-self._uses, kind="stable")[: len(self._uses) * 2 // 3]
            )
            self._known, self._uses = (
                self._known.take(retained_indices),
                self._uses[retained_indices] // 2,
            )
        return results


class ChunkMapper:
    """Apply a text-to-list function, such as a tokenizer, once per distinct text chunk.

    The concatenated per-chunk results must equal the result for the whole text. This is checked on a probe
    text, and functions that fail the check are applied to whole texts instead.
    """

    def __init__(self, function: Callable[[pa.Array], pa.ListArray]) -> None:
        probe = pa.array([_PROBE_TEXT])
        chunks = split_chunks(probe)
        self._separable = (
            function(chunks.distinct).take(chunks.codes.values).flatten()
            == function(probe).flatten()
        )
        self._memo = WordCache(function)

    def words(self, texts: pa.Array) -> Words:
        """Return the per-text results of a function that produces strings."""
        chunks = self._split(texts)
        return chunks.refine(self._memo(chunks.distinct))

    def numbers(self, texts: pa.Array) -> Ragged:
        """Return the per-text results of a function that produces numbers."""
        chunks = self._split(texts)
        return chunks.codes.expand(Ragged.from_lists(self._memo(chunks.distinct)))

    def _split(self, texts: pa.Array) -> Words:
        return (
            split_chunks(texts)
            if self._separable
            else Words.encode(texts, np.arange(len(texts) + 1))
        )


def map_strings(
    function: Callable[[str], object], words: pa.Array, result_type: pa.DataType
) -> pa.Array:
    """Apply a function to each string, in batches to limit the number of live Python objects."""
    batch_size = 4096
    batches = (
        words[start : start + batch_size].to_numpy(zero_copy_only=False)
        for start in range(0, len(words), batch_size)
    )
    results = [pa.array(list(map(function, batch)), result_type) for batch in batches]
    return pa.chunked_array(results, result_type).combine_chunks()
