"""Tokenizer file loading. The driver reads the files and ships their contents, so executors need no local copy."""

from __future__ import annotations

import os
from pathlib import Path


def read_vocabulary(path: str | None, default_name: str) -> str:
    """Read the tokenizer file at ``path``, or ``default_name`` under ``TOKENIZER_DIR`` if no path is given."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"give the path of {default_name}, or name its folder in TOKENIZER_DIR"
            )
        path = os.path.join(os.environ["TOKENIZER_DIR"], default_name)
    return Path(path).read_text(encoding="utf-8")
