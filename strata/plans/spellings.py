"""One common form for all spellings of a category."""

from __future__ import annotations

import logging
import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.quality import distinct_values, value_counts
from strata.plans.bronze import run_start
from strata.plans.screening import CLEAN_COLUMNS, dedup_clean
from strata.plans.silver import write_clean
from strata.sources.storage import Workspace
from strata.sources.tables import InputTables

log = logging.getLogger(__name__)

UNIFIED_COLUMNS = ["country", "ethnicity", "respondent"]
_ACCENTS_AND_SPACE = re.compile(r"[̀-ͯ\s]+")


def spelling_key(value: str) -> str:
    """What is left of a value without accents, white space, punctuation and case."""
    plain = _ACCENTS_AND_SPACE.sub("", unicodedata.normalize("NFKD", value))
    return "".join(c for c in plain if not unicodedata.category(c).startswith("P")).lower()


@F.pandas_udf(T.StringType())
def _keys(values: pd.Series) -> pd.Series:
    return values.map(spelling_key)


def common_spellings(counts: DataFrame) -> DataFrame:
    """``column_name, value, unified, rows`` for counted values: of each category, the spelling with most rows.

    Among equally common spellings the first by code point wins.  A value of which nothing is left without
    accents, spaces and punctuation is a category of its own."""
    keyed = counts.where("value IS NOT NULL").withColumn("key", _keys("value"))
    category = Window.partitionBy("column_name", "key", F.when(F.col("key") == "", F.col("value")))
    best = F.min(F.struct((-F.col("rows")).alias("rows"), "value")).over(category)
    return keyed.select("column_name", "value", best["value"].alias("unified"), "rows")


def with_common_spellings(rows: DataFrame, spellings: DataFrame) -> DataFrame:
    """``rows`` with every value of the listed columns in its common form."""
    for column in UNIFIED_COLUMNS:
        changed = spellings.where((F.col("column_name") == column) & (F.col("value") != F.col("unified")))
        changed = changed.select(F.col("value").alias(column), "unified")
        rows = rows.join(changed, column, "left").withColumn(column, F.coalesce("unified", column)).drop("unified")
    return rows


def unified_spellings(spark: SparkSession, base: str, ws: Workspace | None = None) -> DataFrame:
    """Find the common form of every country, ethnicity and respondent, and store the clean table with them.

    Keys are made for distinct values only.  Clean rows that become equal are kept once."""
    ws = ws or Workspace.fresh(spark, "spellings")
    clean = write_clean(InputTables(spark, base).screenings, ws, run_start())[0].select(CLEAN_COLUMNS)
    spellings = ws.write(common_spellings(value_counts(clean, UNIFIED_COLUMNS)), "spellings")
    unified = ws.write(dedup_clean(with_common_spellings(clean, spellings).select(CLEAN_COLUMNS)), "clean_unified")
    log.info("%d clean rows after spellings were unified", unified.count())
    return spellings


def country_names(spark: SparkSession, base: str, ws: Workspace | None = None) -> DataFrame:
    """The countries that remain once spellings are unified, in order: the list for a form or a map."""
    ws = ws or Workspace.fresh(spark, "country-names")
    unified_spellings(spark, base, ws)
    return distinct_values(ws.read("clean_unified"), "country")
