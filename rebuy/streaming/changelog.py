"""Exactly-once delivery of streaming aggregates into a store table.

A streaming aggregation in update mode emits, per micro-batch, the new value of
every group that changed. ``ChangelogSink`` appends those rows, tagged with the
batch id, to a store table; a batch that was already published (the stream
restarted after the write but before its checkpoint commit) is skipped. The
current value of each group is the row of its latest batch.

Aggregates that can be merged again need no streaming state: the sink aggregates each
batch on its own, and a reader merges the stored rows. A batch then costs what its own
rows cost, however many groups came before it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rebuy.sources.store import TableStore

BATCH_COL = "batch_id"


class ChangelogSink:
    """``merge`` aggregates each batch before it is stored."""

    def __init__(self, store: TableStore, name: str, merge: Callable[[DataFrame], DataFrame] | None = None):
        self.store = store
        self.name = name
        self.merge = merge

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.store.exists(self.name) and batch_id in self.store.tags(self.name):
            return
        if self.merge:
            batch = self.merge(batch)
        self.store.append(self.name, batch.withColumn(BATCH_COL, F.lit(batch_id).cast("long")), tag=batch_id)


def current_values(changelog: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each group's row from its latest batch (NULL keys are groups too)."""
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH_COL).desc())
    return (changelog.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1)
            .drop("__rank", BATCH_COL))


def run_until_caught_up(stream: DataFrame, sink: Callable, checkpoint: str,
                        output_mode: str = "update") -> StreamingQuery:
    """Process everything the source has now, in micro-batches, then stop. Offsets
    and any aggregation state live under ``checkpoint``, so a later run resumes."""
    query = (stream.writeStream.outputMode(output_mode)
             .option("checkpointLocation", checkpoint)
             .foreachBatch(sink)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return query
