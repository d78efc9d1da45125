"""Helpers that several test modules import."""

from __future__ import annotations

import os


def data_dir(name: str) -> str:
    """Folder of one table set under ``TEST_DATA_DIR`` (sf0.001, sf0.01, sf0.1, odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
