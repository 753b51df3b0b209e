"""Tokenizer file lookup. Only the driver reads these files; executors receive their contents with the job."""

from __future__ import annotations

import os
from pathlib import Path

from holdfast.errors import MissingInputError

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
PIECE_MODEL = "piece_bpe_32k.model"
WORD_MODEL = "word_bpe_49k.json"


def resolve_tokenizer_path(name: str) -> Path:
    """Resolve a tokenizer file from an absolute path or a name relative to TOKENIZER_DIR."""
    path = Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), name)
    if not path.is_file():
        raise MissingInputError(
            f"Found no tokenizer at {path}. Give its full path or set {TOKENIZER_DIR_ENV_VAR}."
        )
    return path
