"""What delivered lines said at any time: their history, and how early figures were restated.

A line is a (file, line number).  Its deliveries in order of landing are its versions, and each
holds until the next one lands.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.booleans import parse_yes_no
from strata.functions.calendar import utc_date, utc_month_start
from strata.operators.cleaning import together
from strata.plans.corrections import COMPARED_COLUMNS
from strata.sources.storage import Workspace
from strata.sources.tables import DELIVERY_COLUMNS, InputTables

log = logging.getLogger(__name__)

LINE = ["source_file", "line_no"]
HISTORY_TABLE = "line_history"


def line_versions(rows: DataFrame) -> DataFrame:
    """Every state that a line has had: ``source_file, line_no, valid_from, valid_to`` and its values.

    A delivery that repeats the state before it only continues it.  ``valid_to`` is NULL for the
    state that still holds.  Both windows use one shuffle by line.
    """
    landed = Window.partitionBy(*LINE).orderBy("received_at")
    values = F.struct(*COMPARED_COLUMNS)
    changed = (F.row_number().over(landed) == 1) | ~values.eqNullSafe(F.lag(values).over(landed))
    states = together(rows, LINE).dropDuplicates(DELIVERY_COLUMNS).withColumn("changed", changed).where("changed")
    return states.select(*LINE, F.col("received_at").alias("valid_from"),
                         F.lead("received_at").over(landed).alias("valid_to"), *COMPARED_COLUMNS)


def lines_as_of(history: DataFrame, moment: dt.datetime | Column) -> DataFrame:
    """The lines as they stood at ``moment``, one row each; lines that had not landed yet are absent."""
    at = moment if isinstance(moment, Column) else F.lit(moment).cast("timestamp")
    holds = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(holds).drop("valid_from", "valid_to")


def line_history_as_of(spark: SparkSession, base: str, ws: Workspace | None = None) -> DataFrame:
    """Store the history of all delivered lines; :func:`lines_as_of` reads any past state from it."""
    ws = ws or Workspace.fresh(spark, "history")
    stored = ws.write(line_versions(InputTables(spark, base).screenings), HISTORY_TABLE)
    log.info("stored %d states of lines in %s", stored.count(), ws.path(HISTORY_TABLE))
    return stored


def rate_restatements(spark: SparkSession, base: str) -> DataFrame:
    """Each test month's count and positive rate, as it stood at the start of every month.

    Each version of a line adds itself in the first month that starts after it landed, and takes itself
    away again in the first that starts after the next version did.  So rows are read once and summed
    up, however many months are looked back from.
    """
    rows = together(InputTables(spark, base).screenings, LINE).dropDuplicates(DELIVERY_COLUMNS)
    next_month = lambda c: F.add_months(utc_month_start(c), 1)
    landed = Window.partitionBy(*LINE).orderBy("received_at")
    versions = rows.select(next_month("received_at").alias("since"),
                           next_month(F.lead("received_at").over(landed)).alias("until"),
                           utc_month_start("taken_at").alias("test_month"),
                           F.coalesce(parse_yes_no("class_asd"), F.lit(False)).cast("long").alias("positive"))
    change = lambda month, sign: F.struct(F.col(month).alias("as_of"), F.lit(sign).cast("long").alias("lines"),
                                          (F.col("positive") * sign).alias("positives"))
    changes = (versions.where("test_month IS NOT NULL AND since IS DISTINCT FROM until")
               .select("test_month", F.inline(F.array(change("since", 1), change("until", -1))))
               .where("as_of IS NOT NULL").groupBy("test_month", "as_of")
               .agg(F.sum("lines").alias("lines"), F.sum("positives").alias("positives")))
    # From here on there is one row per pair of months.
    last = rows.agg(next_month(F.max("received_at")).alias("last")).scalar()
    months = changes.groupBy("test_month").agg(F.min("as_of").alias("first")).select(
        "test_month", F.explode(F.sequence("first", last, F.expr("INTERVAL 1 MONTH"))).alias("as_of"))
    so_far = Window.partitionBy("test_month").orderBy("as_of")
    figures = months.join(changes, ["test_month", "as_of"], "left").select(
        "test_month", "as_of", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(name)
                                 for c, name in (("lines", "total"), ("positives", "positives"))])
    return figures.where("total > 0").withColumn("pct_positive", F.lit(100.0) * F.col("positives") / F.col("total"))


# DuckDB statements for the same results.
_VALUES = ", ".join(f"'{c}': {c}" for c in COMPARED_COLUMNS)
LINE_HISTORY_AS_OF_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM screenings),
v AS (SELECT *, lag(received_at) OVER w IS NULL OR {{{_VALUES}}} IS DISTINCT FROM lag({{{_VALUES}}}) OVER w AS changed
      FROM r WINDOW w AS (PARTITION BY source_file, line_no ORDER BY received_at))
SELECT source_file, line_no, received_at AS valid_from,
       lead(received_at) OVER (PARTITION BY source_file, line_no ORDER BY received_at) AS valid_to,
       {', '.join(COMPARED_COLUMNS)} FROM v WHERE changed
"""

RATE_RESTATEMENTS_SQL = """
WITH r AS (SELECT DISTINCT source_file, line_no, received_at AT TIME ZONE 'UTC' AS landed, taken_at AT TIME ZONE 'UTC' AS taken,
                  coalesce(lower(class_asd) IN ('yes', 'y', '1'), false) AS positive FROM screenings),
m AS (SELECT unnest(generate_series(date_trunc('month', min(landed)) + INTERVAL 1 MONTH,
                                    date_trunc('month', max(landed)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS t FROM r),
s AS (SELECT t, arg_max({'taken': taken, 'positive': positive}, landed) AS v FROM m JOIN r ON landed < t GROUP BY t, source_file, line_no)
SELECT CAST(date_trunc('month', v.taken) AS DATE) AS test_month, CAST(t AS DATE) AS as_of, count(*) AS total,
       count(*) FILTER (WHERE v.positive) AS positives, 100.0::DOUBLE * count(*) FILTER (WHERE v.positive) / count(*) AS pct_positive
FROM s WHERE v.taken IS NOT NULL GROUP BY 1, 2
"""
