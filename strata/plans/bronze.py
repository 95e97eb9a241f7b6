"""Raw layer: land delivered export rows untouched, stamped with the run's ingest time."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.csv import read_csv, sanitize_names
from strata.sources.storage import Workspace
from strata.sources.tables import InputTables, SCREENING_COLUMNS

log = logging.getLogger(__name__)

RAW_TABLE = "raw"


def run_start() -> dt.datetime:
    """The run's start instant (UTC), used as one timestamp for every row the run writes."""
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


def stamp(df: DataFrame, column: str, ts: dt.datetime) -> DataFrame:
    """Add a constant timestamp column."""
    return df.withColumn(column, F.lit(ts).cast("timestamp"))


@dataclass
class LandingReport:
    rows: int
    schema: str


def land_raw(screenings: DataFrame, ws: Workspace, ingested_at: dt.datetime,
             table: str = RAW_TABLE) -> tuple[DataFrame, LandingReport]:
    """Write the delivered rows, repeats and values untouched, plus ``_ingested_at``;
    the previous raw table is replaced, rows and schema.  Returns the stored table."""
    return land_raw_columns(screenings.select(SCREENING_COLUMNS), ws, ingested_at, table)


def land_csv(spark: SparkSession, path: str, ws: Workspace, table: str = RAW_TABLE,
             null_value: str = "") -> DataFrame:
    """Land headed CSV exports in the raw table: types inferred, header names made storable
    (``Class/ASD`` becomes ``class_asd``), values untouched, each row stamped with the run's
    ingest time and the name of the file it came from.  Returns the stored table."""
    rows = sanitize_names(read_csv(spark, path, null_value=null_value))
    rows = rows.withColumn("_source_file", F.col("_metadata.file_name"))
    stored, _ = land_raw_columns(rows, ws, run_start(), table)
    return stored


def land_raw_columns(rows: DataFrame, ws: Workspace, ingested_at: dt.datetime,
                     table: str = RAW_TABLE) -> tuple[DataFrame, LandingReport]:
    stored = ws.write(stamp(rows, "_ingested_at", ingested_at), table)
    report = LandingReport(rows=stored.count(), schema=stored.schema.simpleString())
    log.info("raw table %s: %d rows, schema %s", ws.path(table), report.rows, report.schema)
    return stored, report


def bronze_ingest(spark: SparkSession, base: str, ws: Workspace | None = None) -> DataFrame:
    """Land every delivered export row in the raw table with the run's ingest time."""
    ws = ws or Workspace.fresh(spark, "bronze")
    stored, _ = land_raw(InputTables(spark, base).screenings, ws, run_start())
    return stored
