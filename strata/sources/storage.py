"""Layer tables on shared storage.

A :class:`Workspace` is one folder holding the tables a job writes (raw, clean,
dimensions, fact, quarantine, state).  Tables are Parquet datasets addressed by
path, which works the same on local disk, HDFS or an object store and needs no
metastore.  Overwrites replace rows and schema.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strata.session import fresh_workspace_root


def write_table(df: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet",
                partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a table at ``path``; ``overwrite`` replaces rows and schema."""
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType | None = None) -> DataFrame:
    """Read a table written by :func:`write_table`.  With its schema given, a table of which no
    file was ever written, such as an empty partitioned one, reads as empty."""
    reader = spark.read.format(fmt)
    return (reader.schema(schema) if schema is not None else reader).load(path)


@dataclass(frozen=True)
class Workspace:
    """A folder of layer tables.  ``Workspace.fresh(spark)`` makes a new one below the
    session's checkpoint folder, so runs never share or clobber each other's files."""

    spark: SparkSession
    root: str
    fmt: str = "parquet"

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "run") -> "Workspace":
        return cls(spark, fresh_workspace_root(spark, label))

    def path(self, name: str) -> str:
        if "://" in self.root:
            return f"{self.root.rstrip('/')}/{name}"
        return os.path.join(self.root, name)

    def write(self, df: DataFrame, name: str, mode: str = "overwrite",
              partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as table ``name`` and return the table read back from storage."""
        write_table(df, self.path(name), mode=mode, fmt=self.fmt, partition_by=partition_by)
        return self.read(name, df.schema)

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        return read_table(self.spark, self.path(name), fmt=self.fmt, schema=schema)

    def exists(self, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        jsc = self.spark.sparkContext._jsc
        p = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = p.getFileSystem(jsc.hadoopConfiguration())
        return bool(fs.exists(p))


def name_table(ws: Workspace, table: str, schema: str) -> DataFrame:
    """Give a stored table the name ``schema.table`` in the session's catalog, creating the schema if
    absent, and return it read by that name.  A table that had the name before keeps its files."""
    spark, name = ws.spark, f"`{schema}`.`{table}`"
    place = lambda folder: "LOCATION '" + ws.path(folder).replace("\\", "\\\\").replace("'", "\\'") + "'"
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}` {place(f'_{schema}')}")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} USING {ws.fmt} {place(table)}")
    return spark.table(name)
