"""Shared helpers: reading inputs and staging intermediate tables on shared storage."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import fresh_workspace_root

#: The white space that separates words: space, tab, line feed, vertical tab, form feed, return.
BLANKS = r"[\x20\x09-\x0D]+"


def read_input(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def whole_text(column: str = "text") -> Column:
    """The text, with NULL read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def small_batches(batches: Iterator[pa.RecordBatch], most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The rows in batches of at most ``most`` bytes, or single rows, so that a worker's memory stays bounded."""
    for batch in batches:
        if batch.num_rows < 2 or batch.nbytes <= most:
            yield batch
        else:
            half = batch.num_rows // 2
            yield from small_batches((batch.slice(0, half), batch.slice(half)), most)


class Stage:
    """A fresh folder on shared storage for the tables that one run writes between its steps.

    A written table cuts the lineage: it is computed once, and a lost executor costs no more
    than the tasks it was running.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = fresh_workspace_root(spark, label)
        self._written = 0

    def folder(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def write(self, df: DataFrame, name: str = "table") -> DataFrame:
        """Write ``df`` and return the stored table, read with the schema it was written with."""
        self._written += 1
        path = self.folder(f"{self._written:03d}-{name}")
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
