"""Starting and finishing streams."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
          trigger: dict | None = None, output_mode: str = "append", name: str | None = None) -> StreamingQuery:
    """Start ``stream`` with ``process(batch_df, batch_id)`` per micro-batch.

    The default trigger processes what is available now and stops; pass e.g.
    ``{"processingTime": "1 minute"}`` for a long-running job.
    """
    writer = (stream.writeStream.foreachBatch(process).outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"availableNow": True})))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def run_to_end(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
               output_mode: str = "append", max_seconds: float | None = None) -> None:
    """Process everything available, then stop; raises if the stream failed."""
    query = start(stream, process, checkpoint, None, output_mode)
    finished = query.awaitTermination(max_seconds) if max_seconds else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError(f"stream did not finish within {max_seconds} s")
    if query.exception():
        raise RuntimeError(str(query.exception()))
