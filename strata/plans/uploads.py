"""Web uploads: header checks, parsing uploaded CSV text into raw rows, and cleaning
export and upload rows together."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.plans.bronze import run_start, stamp
from strata.plans.incremental import LedgeredTable
from strata.plans.screening import CLEAN_COLUMNS, clean_rows, dedup_clean
from strata.sources.storage import Workspace
from strata.sources.tables import ITEM_COLUMNS, InputTables, SCREENING_ANSWER_COLUMNS
from strata.sources.upload_text import header_profile, parse_lines, parsed_rows, rejected_lines

# The export header as the sites write it, in the standard order.
STANDARD_HEADER = [f"A{i}_Score" for i in range(1, 11)] + [
    "age", "gender", "ethnicity", "jundice", "austim", "contry_of_res", "used_app_before",
    "result", "age_desc", "relation", "Class/ASD"]
# Spellings of the outcome header.
OUTCOME_HEADERS = ["Class/ASD", "Class_ASD"]

INT_ANSWERS = ITEM_COLUMNS + ["result"]
UPLOAD_ROW_COLUMNS = ["source_file", "line_no", *SCREENING_ANSWER_COLUMNS]


def upload_header_check(spark: SparkSession, base: str) -> DataFrame:
    """Each uploaded file's header and line endings, to catch schema drift before parsing."""
    return header_profile(InputTables(spark, base).upload_lines, STANDARD_HEADER,
                          {"Class_ASD": "Class/ASD"}, OUTCOME_HEADERS)


def parse_uploads(lines: DataFrame, ws: Workspace | None = None) -> tuple[DataFrame, DataFrame]:
    """Uploaded lines to raw screening rows (by each file's header) and rejected lines.

    With a workspace, the parsed lines are staged there first, so each line is split once
    and both outputs read the staged table.
    """
    parsed = parse_lines(lines, SCREENING_ANSWER_COLUMNS, INT_ANSWERS)
    if ws is not None:
        parsed = ws.write(parsed, "parsed_upload_lines")
    return parsed_rows(parsed, SCREENING_ANSWER_COLUMNS), rejected_lines(parsed)


def upload_text_ingest(spark: SparkSession, base: str, ws: Workspace | None = None) -> DataFrame:
    """Parse uploaded CSV text into raw rows: quarantine lines that do not parse, add the
    parsed rows (stamped with the ingest time) to the raw upload table, return its rows.

    Files are committed to a ledger after their rows are written, so another run in the same
    workspace takes only files that it has not loaded before."""
    ws = ws or Workspace.fresh(spark, "uploads")
    lines, started = InputTables(spark, base).upload_lines, run_start()
    ledger = LedgeredTable(ws, "raw_uploads", T.StructType())
    lines = ws.write(lines.join(ledger.ledger().select("source_file").distinct(), "source_file", "left_anti"),
                     "new_upload_lines")
    rows, rejects = parse_uploads(lines, ws)
    rows = stamp(rows, "_ingested_at", started)
    batch_id = f"{started:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    files = lines.select("source_file").distinct().withColumn("received_at", F.lit(None).cast("timestamp"))
    rejected = LedgeredTable(ws, "upload_quarantine", rejects.schema)
    rejected.write_batch(rejects, batch_id)
    rejected.commit(files, batch_id, started)
    loaded = LedgeredTable(ws, "raw_uploads", rows.schema)
    loaded.write_batch(rows, batch_id)
    loaded.commit(files, batch_id, started)
    return loaded.committed().select(UPLOAD_ROW_COLUMNS)


def all_channels_clean(spark: SparkSession, base: str, ws: Workspace | None = None) -> DataFrame:
    """Clean export rows and parsed upload rows together into one deduplicated clean table."""
    ws = ws or Workspace.fresh(spark, "channels")
    t = InputTables(spark, base)
    parsed, rejects = parse_uploads(t.upload_lines, ws)
    ws.write(rejects, "upload_quarantine")
    uploads = parsed.withColumn("taken_at", F.lit(None).cast("timestamp"))
    answers = ["taken_at", *SCREENING_ANSWER_COLUMNS]
    both = t.screenings.select(*answers).unionByName(uploads.select(*answers))
    combined = dedup_clean(clean_rows(both))
    stored = ws.write(stamp(combined, "_processed_at", run_start()), "clean_all_channels")
    return stored.select(CLEAN_COLUMNS)


UPLOAD_HEADER_CHECK_SQL = """
WITH h AS (
  SELECT source_file, max(CASE WHEN line_no = 1 THEN line END) AS header,
         count(*) FILTER (WHERE line_no > 1) AS data_lines
  FROM upload_lines GROUP BY source_file),
f AS (SELECT *, string_split(regexp_replace(regexp_replace(header, '^' || chr(65279), ''), '\\r$', ''), ',') AS names
      FROM h)
SELECT source_file,
       starts_with(header, chr(65279)) AS has_bom,
       ends_with(header, chr(13)) AS crlf,
       CASE WHEN header IS NULL THEN NULL
            WHEN list_contains(names, 'Class/ASD') THEN 'Class/ASD'
            WHEN list_contains(names, 'Class_ASD') THEN 'Class_ASD' END AS outcome_header,
       CASE WHEN header IS NOT NULL THEN
         list_transform(names, lambda x: CASE WHEN x = 'Class_ASD' THEN 'Class/ASD' ELSE x END)
         = ['A1_Score', 'A2_Score', 'A3_Score', 'A4_Score', 'A5_Score', 'A6_Score', 'A7_Score',
            'A8_Score', 'A9_Score', 'A10_Score', 'age', 'gender', 'ethnicity', 'jundice', 'austim',
            'contry_of_res', 'used_app_before', 'result', 'age_desc', 'relation', 'Class/ASD'] END
         AS standard_order,
       data_lines
FROM f
"""
