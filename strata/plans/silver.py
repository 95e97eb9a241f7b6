"""Clean layer: clean, type, rename and deduplicate raw rows, with run metrics."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import integer_text, is_sentinel
from strata.plans.bronze import run_start, stamp
from strata.plans.screening import CLEAN_COLUMNS, clean_screenings
from strata.sources.storage import Workspace
from strata.sources.tables import InputTables

log = logging.getLogger(__name__)

CLEAN_TABLE = "clean"


@dataclass
class CleanReport:
    input_rows: int
    clean_rows: int
    removed_as_duplicates: int
    age_not_integer: int


def write_clean(raw: DataFrame, ws: Workspace, processed_at: dt.datetime,
                table: str = CLEAN_TABLE) -> tuple[DataFrame, CleanReport]:
    """Clean ``raw`` into the clean table (replacing it), stamped with ``_processed_at``.

    The report's input figures come from one aggregate over the raw ``age`` column alone
    (a pruned scan); the clean row count comes from the written files.
    """
    stored = ws.write(stamp(clean_screenings(raw), "_processed_at", processed_at), table)
    age = F.col("age")
    metrics = raw.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(age.isNotNull() & ~is_sentinel(age) & integer_text(age).isNull()).alias("age_not_integer"),
    ).first()
    clean_rows = stored.count()
    report = CleanReport(
        input_rows=metrics["input_rows"],
        clean_rows=clean_rows,
        removed_as_duplicates=metrics["input_rows"] - clean_rows,
        age_not_integer=metrics["age_not_integer"],
    )
    log.info("clean table %s: %s", ws.path(table), report)
    return stored, report


def silver_clean(spark: SparkSession, base: str, ws: Workspace | None = None) -> DataFrame:
    """Clean all delivered screenings into the clean table and return its rows."""
    ws = ws or Workspace.fresh(spark, "silver")
    stored, _ = write_clean(InputTables(spark, base).screenings, ws, run_start())
    return stored.select(CLEAN_COLUMNS)
