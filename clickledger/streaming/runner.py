"""Running streams to completion and handing on their micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop; progress is checkpointed.

    A later call with the same checkpoint resumes after the last committed
    micro-batch.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def persisted(apply: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Wrap ``apply`` for ``foreachBatch`` so that a batch it reads several times is computed once."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            apply(batch, batch_id)
        finally:
            batch.unpersist()

    return handle
