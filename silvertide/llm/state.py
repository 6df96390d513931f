"""Intermediate results that outlive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from silvertide.plans.storage import checkpoint_root


def checkpointed(frame: DataFrame) -> DataFrame:
    """``frame``, written once to the checkpoint folder that the session names."""
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def set_aside(frame: DataFrame, *used: str) -> tuple[DataFrame, dict[str, str]]:
    """``frame`` with all columns but the used ones renamed, so that none is named like a column
    that an operator adds, and the names to give back with ``withColumnsRenamed``."""
    prefix = "aside_"
    while any(name.startswith(prefix) for name in frame.columns):
        prefix += "_"
    names = {name: f"{prefix}{i}" for i, name in enumerate(frame.columns) if name not in used}
    return frame.withColumnsRenamed(names), {new: name for name, new in names.items()}
