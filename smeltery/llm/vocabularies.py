"""Locate and read tokenizer files. Their contents are broadcast, so executors need no local copy."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import SparkSession

from smeltery.locations import Location

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_VOCABULARY_CHARACTERS = 64 << 20


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return f"{directory.rstrip('/')}/{name}"


def read_vocabulary(spark: SparkSession, path: str) -> str:
    """Read a tokenizer file from a local path or any URI that Spark can open."""
    text = (
        Location(spark, path).read_text()
        if "://" in path
        else Path(path).read_text(encoding="utf-8")
    )
    if len(text) > MAX_VOCABULARY_CHARACTERS:
        raise ValueError(f"{path} is too large to broadcast")
    return text
