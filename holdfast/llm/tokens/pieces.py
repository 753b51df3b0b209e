"""Text encoding with a SentencePiece BPE model. The library only loads the model; merges run on NumPy arrays."""

from __future__ import annotations

from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from holdfast.errors import InvalidDataError
from holdfast.llm.support.ragged import Ragged, lengths_to_bounds
from holdfast.llm.support.texts import (
    Words,
    as_bytes,
    binary_array,
    code_points,
    dictionary_encode_words,
)
from holdfast.llm.tokens.merging import MergeTable, pair_keys

# SentencePiece's symbol for a space. It is also treated as a space in input text.
SPACE_MARK = "▁"
# This text encodes differently if a model normalises input, trims spaces or lacks byte fallback.
PROBE_TEXT = "  The ﬁrst\tＡ① é  2024 \U000e0067<s>\n "


def pre_tokenize(texts: pa.Array) -> Words:
    """Prefix each text with a space and split it before every run of spaces. No piece spans these boundaries."""
    prefixed = [
        b" " + text.replace(SPACE_MARK.encode(), b" ") if text else b""
        for text in as_bytes(texts)
    ]
    content = b"".join(prefixed)
    text_bounds = lengths_to_bounds(np.fromiter(map(len, prefixed), np.int64))
    is_space = np.frombuffer(content, np.uint8) == ord(" ")
    is_boundary = np.zeros(len(content) + 1, bool)
    np.greater(is_space[1:], is_space[:-1], out=is_boundary[1:-1])
    is_boundary[text_bounds] = True
    word_bounds = np.flatnonzero(is_boundary)
    return dictionary_encode_words(
        binary_array(content, word_bounds), np.searchsorted(word_bounds, text_bounds)
    )


class PieceEncoder:
    """Produces the same token ids as SentencePiece for BPE models with byte fallback and no normalisation.

    Other models are rejected at load time. An encoder holds about 2 MB of arrays and is serialised to executors.
    """

    def __init__(self, model_file: Path):
        model = sentencepiece.SentencePieceProcessor(model_file=str(model_file))
        self.size = model.get_piece_size()
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        normal_ids = [
            piece_id
            for piece_id in range(self.size)
            if not any(check(piece_id) for check in reserved_checks)
        ]
        vocab = {
            model.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
            for piece_id in normal_ids
        }
        ranks = np.unique(
            [-model.get_score(piece_id) for piece_id in range(self.size)],
            return_inverse=True,
        )[1]
        self._merges = MergeTable(
            {
                (vocab[piece[:split]], vocab[piece[split:]]): (
                    ranks[piece_id],
                    piece_id,
                )
                for piece, piece_id in vocab.items()
                for split in range(1, len(piece))
                if piece[:split] in vocab and piece[split:] in vocab
            }
        )
        char_ids = {
            ord(piece): piece_id for piece, piece_id in vocab.items() if len(piece) == 1
        }
        # Out-of-vocabulary characters map to the sentinel symbol `size`, which never merges.
        self._symbols = np.full(max(char_ids) + 2, self.size, np.int32)
        self._symbols[list(char_ids)] = list(char_ids.values())
        char_bigrams = {pair for piece in vocab for pair in pairwise(map(ord, piece))}
        self._joinable = pd.Index(pair_keys(*np.array(sorted(char_bigrams)).T))
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        self.starts_word = np.zeros(self.size, bool)
        self.starts_word[
            [piece_id for piece, piece_id in vocab.items() if piece[0] == " "]
        ] = True

        spans_words = any(" " in piece.lstrip(" ") for piece in vocab)
        if spans_words or self.encode(
            pa.array([PROBE_TEXT])
        ).values.tolist() != model.encode(PROBE_TEXT):
            raise InvalidDataError(
                f"{model_file} is not a BPE model with byte fallback and no normalisation."
            )

    def encode_pre_tokens(self, words: pa.Array) -> Ragged:
        """Return the token ids of each pre-token."""
        chars = code_points(words)
        # Split between characters that are not adjacent in any piece, since they never merge. This keeps sequences
        # short for scripts written without spaces.
        is_boundary = np.ones(len(chars.values) + 1, bool)
        is_boundary[1:-1] = (
            self._joinable.get_indexer(pair_keys(chars.values[:-1], chars.values[1:]))
            < 0
        )
        is_boundary[chars.bounds] = True
        merged = self._merges.merge(
            Ragged(
                self._symbols.take(chars.values, mode="clip"),
                np.flatnonzero(is_boundary),
            )
        )
        return self._spelled_out(
            Ragged(merged, chars.bounds).where(merged >= 0),
            chars.values[merged == self.size],
        )

    def _spelled_out(self, tokens: Ragged, unknown_chars: np.ndarray) -> Ragged:
        """Apply byte fallback: replace each out-of-vocabulary character with the token ids of its UTF-8 bytes."""
        widths = np.ones(len(tokens.values), np.int64)
        widths[tokens.values == self.size] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], unknown_chars, "right"
        )
        ids = np.repeat(tokens.values, widths)
        ids[ids == self.size] = self._byte_ids[
            np.frombuffer(str(unknown_chars, "utf-32-le").encode(), np.uint8)
        ]
        return Ragged(ids, lengths_to_bounds(widths)[tokens.bounds])

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text, without BOS or EOS tokens. Null is treated as empty."""
        words = pre_tokenize(texts)
        return words.codes.substituted(self.encode_pre_tokens(words.vocabulary))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens that `encode` produces for each text."""
        words = pre_tokenize(texts)
        tokens_per_word = self.encode_pre_tokens(words.vocabulary).lengths
        return Ragged(tokens_per_word[words.codes.values], words.codes.bounds).sums(
            np.int64
        )
