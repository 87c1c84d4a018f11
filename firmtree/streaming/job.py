"""Shared streaming infrastructure: checkpointing, deduplication and idempotent sinks.

No job sets a watermark, because late rows must never be dropped. State rows are therefore kept
small, and are stored in RocksDB unless the caller's session configures its own state store.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from firmtree.filesystem import exists
from firmtree.scratch import materialize, scratch_scope
from firmtree.session import STATE_STORE_SETTINGS, with_defaults


class StreamJob(ABC):
    """Base class for streaming jobs that keep their checkpoint and tables under one ``folder``.

    A job restarted on the same folder resumes from its checkpoint.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations, whose state Spark checkpoints."""
        return stream

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current output."""

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start the job with a Spark trigger such as ``processingTime="1 minute"``."""
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.store_batch)
        )
        # A streaming query retains the configuration that it was started with.
        with with_defaults(stream.sparkSession, STATE_STORE_SETTINGS):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Materialize a micro-batch, read it back in the job's session, and ``store`` it.

        The stream's session has adaptive query execution disabled, so it cannot split skewed joins.
        """
        with scratch_scope(self.spark):
            self.store(materialize(batch, reader=self.spark), batch_id)


class AppendTable:
    """A Parquet table partitioned by batch, so that a replay overwrites its own partition."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self._spark = spark
        self._folder = folder
        self._schema = StructType.fromDDL(schema)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` to the partition for ``batch_id``."""
        writer = df.select(*self._schema.names).write.mode("overwrite")
        writer.parquet(f"{self._folder}/batch={batch_id}")

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        paths = [self._folder] if exists(self._spark, self._folder) else []
        return (
            self._spark.read.schema(self._schema)
            .parquet(*paths)
            .select(*self._schema.names)
        )


def deduplicate_stream(stream: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate on ``id_column``, however late duplicates arrive. The state holds only the ids.

    Streaming ``dropDuplicates`` shuffles all duplicates of an id to one task, so each Arrow batch
    is first deduplicated locally, before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[id_column].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        [id_column]
    )
