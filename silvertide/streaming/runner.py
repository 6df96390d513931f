"""Starting the foreachBatch streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

AVAILABLE_NOW = "available_now"
EVERY_15_MINUTES = "15 minutes"


def start(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
          trigger: str = AVAILABLE_NOW, name: str | None = None) -> StreamingQuery:
    """Start a foreachBatch query; ``trigger`` is 'available_now' or an interval."""
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if trigger == AVAILABLE_NOW else writer.trigger(processingTime=trigger)
    return writer.start()
