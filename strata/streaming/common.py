"""Stream sources, sinks and run helpers shared by the streaming jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from strata.operators.merge import anti_join_null_safe
from strata.sources.storage import Workspace
from strata.sources.tables import SCREENING_SCHEMA

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_IN_MEMORY = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a provider of its own."""
    if spark.conf.get(_PROVIDER, _IN_MEMORY) == _IN_MEMORY:
        spark.conf.set(_PROVIDER, ROCKSDB)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def screening_stream(spark: SparkSession, base: str, table: str = "screenings",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Screening rows as a file stream with the declared schema."""
    return table_stream(spark, base, table, SCREENING_SCHEMA, max_files_per_trigger)


def table_stream(spark: SparkSession, base: str, table: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """An input table as a file stream.

    ``base/<table>.parquet`` may be a folder that deliveries land in (each new file is
    picked up by the next run) or a single file in ``base``.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder = f"{base.rstrip('/')}/{table}.parquet"
    if _is_dir(spark, folder):
        return reader.parquet(folder)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(base)


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop; progress is kept in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_to_table(stream: DataFrame, ws: Workspace, table: str, checkpoint: str) -> DataFrame:
    """Append a stream to a Parquet table through the exactly-once file sink; return the table.

    Reading the sink folder back goes through its commit log, so only committed files count.
    """
    run_available(stream.writeStream.format("parquet").option("path", ws.path(table)).outputMode("append"),
                  ws.path(checkpoint))
    return ws.read(table)


class ResultTable:
    """A small result table replaced on each micro-batch: every version is a new folder and a
    ledger names the newest, so a reader never sees a half-written version."""

    def __init__(self, ws: Workspace, name: str):
        self.ws = ws
        self.name = name
        self.ledger = f"{name}_versions"

    def current(self) -> DataFrame | None:
        if not self.ws.exists(self.ledger):
            return None
        latest = self.ws.read(self.ledger).orderBy(F.desc("batch_id"), F.desc("written_at")).first()
        return self.ws.read(f"{self.name}/{latest['folder']}")

    def replace(self, df: DataFrame, batch_id: int) -> None:
        folder = f"batch-{batch_id:08d}-{uuid.uuid4().hex[:8]}"
        self.ws.write(df, f"{self.name}/{folder}")
        spark = df.sparkSession
        entry = spark.createDataFrame([(int(batch_id), folder)], "batch_id LONG, folder STRING")
        self.ws.write(entry.withColumn("written_at", F.current_timestamp()).coalesce(1), self.ledger, mode="append")

    def upsert(self, changed: DataFrame, keys: Sequence[str], batch_id: int) -> None:
        """Replace rows whose ``keys`` (NULL equal to NULL) appear in ``changed``; keep the rest."""
        current = self.current()
        merged = changed if current is None else anti_join_null_safe(current, changed, keys).unionByName(changed)
        self.replace(merged, batch_id)


def upsert_each_batch(table: ResultTable, keys: Sequence[str],
                      finish: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function merging each batch's changed groups into ``table``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        table.upsert(finish(batch), keys, batch_id)

    return write
