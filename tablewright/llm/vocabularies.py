"""Path resolution for tokenizer vocabulary files."""

from __future__ import annotations

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def resolve_vocabulary_path(path: str | None, default_name: str) -> Path:
    """Return ``path``, or ``default_name`` in ``TOKENIZER_DIR``. Only the driver needs the file."""
    if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"Give the path of a vocabulary file, or set {TOKENIZER_DIR_ENV_VAR}."
        )
    return Path(path or Path(os.environ[TOKENIZER_DIR_ENV_VAR], default_name))
