"""Text encoding with a Hugging Face ``tokenizers`` JSON file."""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from holdfast.llm.support.ragged import Ragged, lengths_to_bounds
from holdfast.llm.support.texts import split_words
from holdfast.llm.tokens.memo import WordEncodingCache

# Words are encoded in batches of this size, each followed by a marker word, to avoid one tokenizer call per word.
WORDS_PER_CALL = 128
MARKER = "\x01"
# A tokenizer is assumed to discard whitespace if it encodes this text identically as a whole and word by word.
PROBE_TEXT = " It's  two\twords,\nand\x0b12\x0cmore\r\n. . "


def _encode_each(tokenizer: Tokenizer, texts: list[str]) -> Ragged:
    ids = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
    return Ragged(
        np.fromiter(chain.from_iterable(ids), np.int32),
        lengths_to_bounds(np.fromiter(map(len, ids), np.int64)),
    )


def _encode_words(tokenizer: Tokenizer, marker_id: int, words: pa.Array) -> Ragged:
    """Return each word's token ids. If a word itself produces the marker id, its batch is re-encoded word by word."""
    words = words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
    parts = [np.empty(0, np.int32)]
    for start in range(0, len(words), WORDS_PER_CALL):
        batch = words[start : start + WORDS_PER_CALL]
        ids = _encode_each(tokenizer, [f" {MARKER} ".join([*batch, ""])]).values
        if np.count_nonzero(ids == marker_id) == len(batch):
            parts.append(np.where(ids == marker_id, -1, ids))
        else:
            parts.append(_encode_each(tokenizer, batch).closed_with(-1).values)
    ids = np.concatenate(parts)
    return Ragged(ids, np.append(0, np.flatnonzero(ids < 0))).where(ids >= 0)


class JsonTokenizer:
    """A tokenizer definition that is serialised to executors. Encodes without special tokens or truncation."""

    def __init__(self, file: Path):
        self._definition = file.read_text(encoding="utf-8")

    def encoder(self) -> Callable[[pa.Array], Ragged]:
        """Build a per-task function from texts to token ids. It caches words if the tokenizer discards whitespace."""
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        text_ids, word_ids, marker_ids = (
            _encode_each(tokenizer, texts).values
            for texts in ([PROBE_TEXT], PROBE_TEXT.split(), [MARKER])
        )
        if len(marker_ids) != 1 or not np.array_equal(text_ids, word_ids):
            return lambda texts: _encode_each(tokenizer, texts.to_pylist())
        cache = WordEncodingCache(
            lambda words: _encode_words(tokenizer, marker_ids[0], words)
        )
        return lambda texts: cache.ids(split_words(texts, lower=False))
