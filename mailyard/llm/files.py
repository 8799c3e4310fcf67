"""Small side files (vocabularies, models) for the operators."""

from __future__ import annotations

import os
from pathlib import Path


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def read_bytes(path: str, max_bytes: int = 64 << 20) -> bytes:
    """The driver's copy of a side file; larger ones are refused, since tasks get a copy each."""
    if os.path.getsize(path) > max_bytes:
        raise ValueError(f"{path} is larger than {max_bytes} bytes")
    return Path(path).read_bytes()
