"""Executor-side text utilities: size-limited Arrow batches and vectorised word splitting."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.llm.support.ragged import Ragged, lengths_to_bounds

BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# The two sets of word separator bytes. Non-ASCII characters are always part of a word.
WHITESPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
# With long texts, Spark's default batch size costs several 64 MB copies per task, outside the JVM heap.
SMALL_BATCH_CONFIG = {"spark.sql.execution.arrow.maxBytesPerBatch": "3m"}


class Words(NamedTuple):
    """The words in a batch of texts, dictionary-encoded so that each distinct word is processed only once."""

    vocabulary: pa.LargeBinaryArray
    codes: Ragged  # vocabulary index of each word, one sequence per text


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most `max_bytes` of text. An oversized text gets its own slice and is never split."""
    for batch in batches:
        bounds = lengths_to_bounds(byte_lengths(batch[column]))
        start = 0
        while start < batch.num_rows:
            end = max(
                start + 1,
                np.searchsorted(bounds, bounds[start] + max_bytes, "right") - 1,
            )
            yield batch.slice(start, end - start)
            start = end


def with_memory_release(transform: BatchTransform) -> BatchTransform:
    """Wrap a transform to release unused memory to the OS, since later stages reuse its Python worker."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in transform(batches):
            yield batch
            pa.default_memory_pool().release_unused()
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return wrapper


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each text, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating null as empty."""
    return [
        text or b""
        for text in texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    ]


def binary_array(
    content: bytes | np.ndarray, bounds: np.ndarray
) -> pa.LargeBinaryArray:
    """Build a zero-copy Arrow binary array from a byte buffer and its offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(content),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def byte_sequences(texts: pa.Array) -> Ragged:
    """Return the bytes of each text as a ragged array. Texts must be non-null."""
    texts = texts.cast(pa.large_binary())
    _, offsets, content = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return Ragged(
        np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def code_points(texts: pa.Array) -> Ragged:
    """Return the Unicode code points of each text. Texts must be non-null, valid UTF-8."""
    content = byte_sequences(texts)
    codepoints = np.frombuffer(str(content.values, "utf-8").encode("utf-32-le"), "<u4")
    continuation_offsets = np.flatnonzero((content.values & 0xC0) == 0x80)
    return Ragged(
        codepoints,
        content.bounds - np.searchsorted(continuation_offsets, content.bounds),
    )


def dictionary_encode_words(
    words: pa.LargeBinaryArray, text_bounds: np.ndarray
) -> Words:
    """Dictionary-encode the words of consecutive texts, assigning codes in order of first occurrence."""
    encoded = words.dictionary_encode()
    return Words(encoded.dictionary, Ragged(encoded.indices.to_numpy(), text_bounds))


def lookup_word_indices(distinct_words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's index in `vocabulary`, or -1. Only the smaller side, `distinct_words`, is indexed."""
    matches = pc.index_in(vocabulary, value_set=distinct_words).fill_null(-1).to_numpy()
    indices = np.full(len(distinct_words), -1)
    indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
    return indices


def find_word_boundaries(
    content: bytes, separators: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of the words in a text."""
    translation_table = bytes(code not in separators for code in range(256))
    in_word = np.frombuffer(b"\0" + content.translate(translation_table) + b"\0", bool)
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    return boundaries[::2], boundaries[1::2]


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = True
) -> Words:
    """Split texts into words on `separators`, which must include the space. `lower` lowercases ASCII only."""
    content = b" ".join(as_bytes(texts))
    starts, ends = find_word_boundaries(content, separators)
    word_bytes = content.translate(
        bytes(range(256)).lower() if lower else None, separators
    )
    text_bounds = np.searchsorted(starts, lengths_to_bounds(byte_lengths(texts) + 1))
    return dictionary_encode_words(
        binary_array(word_bytes, lengths_to_bounds(ends - starts)), text_bounds
    )
