"""Splitting many texts into words at once, so that each distinct word is worked on once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Distinct words worked on at a time.
CHUNK_WORDS = 50_000


@dataclass
class Words:
    """The words of some texts: ``distinct`` ones, and ``at``, each text's words as places in it, end to end.

    ``counts`` has the number of words of each text.
    """

    distinct: list[str]
    at: np.ndarray
    counts: np.ndarray

    def rows(self, compute: Callable[[list[str]], np.ndarray]) -> np.ndarray:
        """The row that ``compute`` makes for each distinct word."""
        parts = [compute(self.distinct[i : i + CHUNK_WORDS]) for i in range(0, len(self.distinct), CHUNK_WORDS)]
        return np.concatenate(parts or [compute([""])[:0]])

    def totals(self, values: np.ndarray) -> np.ndarray:
        """The sum over each text's words of a value or row per word."""
        ends = np.cumsum(self.counts)
        sums = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
        return sums[ends] - sums[ends - self.counts]


def coded_words(trimmed: pa.Array, lists: pa.Array) -> Words:
    """Words from texts without outer white space and their lists of words."""
    words = lists.flatten()
    coded = words.filter(pc.not_equal(words, "")).dictionary_encode()
    counts = pc.if_else(pc.equal(trimmed, ""), 0, pc.list_value_length(lists))  # "" is split into one empty word
    return Words(
        coded.dictionary.to_pylist(),
        coded.indices.to_numpy(zero_copy_only=False),
        counts.to_numpy(zero_copy_only=False).astype(np.int64),
    )


def words_of(texts: pa.Array) -> Words:
    """Words between white space; null and empty texts have none."""
    trimmed = pc.utf8_trim_whitespace(pc.fill_null(texts, ""))
    return coded_words(trimmed, pc.utf8_split_whitespace(trimmed))


def ascii_words_of(texts: pa.Array) -> Words:
    """Words between ASCII white space, A to Z in lower case."""
    trimmed = pc.ascii_lower(pc.ascii_trim_whitespace(pc.fill_null(texts, "")))
    return coded_words(trimmed, pc.ascii_split_whitespace(trimmed))
