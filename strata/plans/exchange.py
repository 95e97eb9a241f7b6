"""Exchanging screening answers as headed CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.bronze import land_csv
from strata.plans.uploads import STANDARD_HEADER
from strata.sources.csv import write_csv
from strata.sources.storage import Workspace
from strata.sources.tables import SCREENING_ANSWER_COLUMNS, InputTables

#: Written for NULL, so that empty answers stay empty strings on the way.
NULL_TOKEN = "\\N"


def write_exports(answers: DataFrame, path: str) -> None:
    """Write answers as CSV files with the header that sites use (``Class/ASD`` included)."""
    write_csv(answers.select(*[F.col(c).alias(h) for c, h in zip(SCREENING_ANSWER_COLUMNS, STANDARD_HEADER)]), path,
              null_value=NULL_TOKEN)


def csv_ingest(spark: SparkSession, base: str, ws: Workspace | None = None) -> DataFrame:
    """Hand all answers on as CSV exports, and land those files in a raw table as their receiver would.

    What comes back equals what was sent: column types, NULLs, empty answers, quotes and padding."""
    ws = ws or Workspace.fresh(spark, "csv")
    write_exports(InputTables(spark, base).screenings, ws.path("exports"))
    return land_csv(spark, ws.path("exports"), ws, null_value=NULL_TOKEN).select(SCREENING_ANSWER_COLUMNS)


# A DuckDB statement for the same result.
CSV_INGEST_SQL = f"SELECT {', '.join(SCREENING_ANSWER_COLUMNS)} FROM screenings"
