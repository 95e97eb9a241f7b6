"""Weeks in which a sending site's error rate shifted."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.calendar import utc_date
from strata.operators.cleaning import drop_duplicates
from strata.plans.deliveries import DELIVERY
from strata.plans.quality import invalid_row_rules
from strata.sources.tables import DELIVERY_COLUMNS, InputTables

#: What each span costs, so that a shift has to explain more than chance would.
SPAN_COST = 10.0


def _misfit(bad: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Twice the negative log-likelihood of ``bad`` among ``rows`` at their own rate."""
    log = lambda part: np.where(part > 0, part * np.log(np.where(part > 0, part, 1) / rows), 0.0)
    return -2 * (log(bad) + log(rows - bad))


def cheapest_spans(rows: np.ndarray, bad: np.ndarray) -> list[int]:
    """Where the spans of the cheapest cut into successive weeks start."""
    all_rows, all_bad = np.append(0, np.cumsum(rows)), np.append(0, np.cumsum(bad))
    best, start = [0.0], [0]
    for end in range(1, len(rows) + 1):
        costs = np.array(best) + SPAN_COST + _misfit(all_bad[end] - all_bad[:end], all_rows[end] - all_rows[:end])
        start.append(int(costs.argmin()))
        best.append(float(costs.min()))
    found, end = [], len(rows)
    while end:
        end = start[end]
        found.append(end)
    return found[::-1]


def _site_spans(weeks: pd.DataFrame) -> pd.DataFrame:
    """A site's weeks, a few hundred rows at most, summed up by span."""
    weeks = weeks.sort_values("week").reset_index(drop=True)
    starts = cheapest_spans(weeks["rows"].to_numpy(), weeks["bad_rows"].to_numpy())
    span = np.searchsorted(starts, weeks.index, side="right")
    return weeks.groupby(span).agg(site_code=("site_code", lambda s: s.iloc[0]), first_week=("week", "min"),
                                   last_week=("week", "max"), rows=("rows", "sum"), bad_rows=("bad_rows", "sum"))


def quality_breakpoints(spark: SparkSession, base: str) -> DataFrame:
    """Per sending site, the spans of weeks with a steady share of invalid rows, and the change between them."""
    tables = InputTables(spark, base)
    rows = drop_duplicates(tables.screenings, keys=DELIVERY_COLUMNS)
    invalid = reduce(lambda a, b: a | b, (F.coalesce(rule, F.lit(False)) for rule in invalid_row_rules(rows).values()))
    delivered = rows.groupBy(*DELIVERY).agg(F.count(F.lit(1)).alias("rows"), F.count_if(invalid).alias("bad_rows"))
    sites = tables.upload_files.select("site_code", *DELIVERY).distinct()
    weeks = (delivered.join(sites, DELIVERY, "left")
             .groupBy("site_code", F.trunc(utc_date("received_at"), "week").alias("week"))
             .agg(F.sum("rows").alias("rows"), F.sum("bad_rows").alias("bad_rows")))
    spans = weeks.groupBy("site_code").applyInPandas(
        _site_spans, "site_code string, first_week date, last_week date, rows long, bad_rows long")
    spans = spans.withColumn("bad_pct", F.lit(100.0) * F.col("bad_rows") / F.col("rows"))
    before = F.lag("bad_pct").over(Window.partitionBy("site_code").orderBy("first_week"))
    return spans.withColumn("change", F.col("bad_pct") - before)
