"""A per-task cache that avoids re-encoding repeated words."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from holdfast.llm.support.ragged import Ragged
from holdfast.llm.support.texts import Words, lookup_word_indices

MAX_MEMO_BYTES = 48 * 2**20


class WordEncodingCache:
    """Caches the token ids that `encode` returns per word. It is cleared when full, which does not affect results."""

    def __init__(self, encode: Callable[[pa.Array], Ragged]):
        self._encode = encode
        self._forget()

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_binary()), Ragged(
            np.empty(0, np.int32), np.zeros(1, np.int64)
        )

    def ids(self, words: Words) -> Ragged:
        """Return the concatenated token ids of the words in each text."""
        if (
            self._words.nbytes + self._ids.values.nbytes + self._ids.bounds.nbytes
            > MAX_MEMO_BYTES
        ):
            self._forget()
        indices = lookup_word_indices(words.vocabulary, self._words)
        new_words = words.vocabulary.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = self._ids.followed_by(self._encode(new_words))
        return words.codes.substituted(self._ids.take(indices))
