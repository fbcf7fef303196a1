"""Base class for streaming jobs, with a state directory, checkpoint recovery and backfill."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lpad
from pyspark.sql.streaming import StreamingQuery

from estate_audit.operators.relational import conform_to_schema, compute_range_bucket
from estate_audit.schemas import Export, to_ddl
from estate_audit.storage import files

# Input bytes per core in each micro-batch.
TASK_BYTES = 128 * 2**20


class StreamJob(ABC):
    """A streaming query and the tables it maintains.

    The checkpoint and tables share one directory. Writes are idempotent by batch ID, so a job
    restarted on that directory resumes without data loss or duplicates.
    """

    export: ClassVar[Export]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. A partially or fully written batch may be replayed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def read_inbox(self, inbox_dir: str, **options: Any) -> DataFrame:
        """Stream the Parquet files arriving under ``inbox_dir`` in size-limited micro-batches."""
        batch_bytes = self.spark.sparkContext.defaultParallelism * TASK_BYTES
        defaults = {"recursiveFileLookup": True, "maxBytesPerTrigger": batch_bytes}
        reader = self.spark.readStream.schema(to_ddl(self.export.columns))
        return reader.options(**defaults | options).parquet(inbox_dir)

    def start(self, stream_df: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start or resume the query. By default, it processes all available data and stops."""
        writer = conform_to_schema(
            stream_df, self.export.columns
        ).writeStream.foreachBatch(self.apply)
        triggered_writer = writer.trigger(**(trigger or {"availableNow": True}))
        return triggered_writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def backfill(self, records_df: DataFrame, num_deliveries: int = 3) -> DataFrame:
        """Replay stored records through the job in arrival order and return its result.

        The records are range-partitioned into deliveries that are moved to the inbox one at a time.
        The query stops after each and resumes for the next. An interrupted backfill can be rerun.
        """
        spark = self.spark
        pending_dir = f"{self.folder}/waiting"
        inbox_dir = f"{self.folder}/inbox"
        if not files.exists(spark, pending_dir):
            conformed_df = conform_to_schema(records_df, self.export.columns)
            delivery_id = compute_range_bucket(
                conformed_df, self.export.order, num_deliveries
            )
            bucketed_df = conformed_df.withColumn("delivery", lpad(delivery_id, 9, "0"))
            with files.atomic_output(spark, pending_dir) as staging_path:
                bucketed_df.write.partitionBy("delivery").parquet(staging_path)

        if files.exists(spark, inbox_dir):
            self.start(self.read_inbox(inbox_dir)).awaitTermination()
        for delivery in files.children(spark, pending_dir):
            files.move_into_place(
                spark, f"{pending_dir}/{delivery}", f"{inbox_dir}/{delivery}"
            )
            self.start(self.read_inbox(inbox_dir)).awaitTermination()
        return self.result()
