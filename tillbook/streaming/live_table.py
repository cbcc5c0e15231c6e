"""A streaming query paired with the output table it maintains."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillbook.operators.merge import ChangeLog
from tillbook.sources.scratch import materialized
from tillbook.sources.stored import Store


@dataclass(frozen=True)
class LiveTable:
    """A table maintained by a streaming query that resumes from its checkpoint in `store`.

    `read` returns the table's current contents.
    """

    store: Store
    name: str
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, **trigger) -> StreamingQuery:
        """Start the query with an optional trigger, such as `processingTime="5 minutes"`."""
        checkpoint_path = self.store.join(f"checkpoints/{self.name}")
        writer = self.writer.option("checkpointLocation", checkpoint_path)
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query and return the table."""
        self.start(availableNow=True).awaitTermination()
        return self.read()


def create_append_table(store: Store, name: str, df: DataFrame) -> LiveTable:
    """Create an append-only live table using Spark's exactly-once file sink."""
    path = store.join(f"live/{name}")
    writer = df.writeStream.format("parquet").option("path", path)
    reader = store.spark.read.schema(df.schema)
    return LiveTable(store, name, writer, lambda: reader.parquet(path))


def create_upsert_table(
    store: Store, name: str, aggregate: DataFrame, keys: Sequence[str]
) -> LiveTable:
    """Create a live table that upserts the results of a streaming aggregation by `keys`."""
    change_log = ChangeLog(store, f"live/{name}", aggregate, keys)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        with materialized(store.spark, batch, name) as updates:
            change_log.add(updates, batch_id)

    writer = aggregate.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return LiveTable(store, name, writer, change_log.read)
