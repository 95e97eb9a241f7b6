"""Star schema: four dimensions with dense ordered ids and one fact row per clean row."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.banding import band_expression
from strata.operators.keys import add_row_id
from strata.operators.star import build_dimension, lookup_key, star_join
from strata.plans.common import clean
from strata.plans.screening import AGE_BAND_SQL, ITEMS, with_clean_sql
from strata.sources.storage import Workspace
from strata.sources.tables import InputTables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DimensionSpec:
    name: str
    id_col: str
    keys: tuple[str, ...]
    order_by: tuple[str, ...]
    columns: tuple[str, ...]


DEMOGRAPHICS = DimensionSpec("dim_demographics", "demographics_id", ("age", "gender"), ("age", "gender"),
                             ("demographics_id", "age", "gender", "age_band"))
HEALTH = DimensionSpec("dim_health", "health_id", ("jaundice", "family_history"),
                       ("jaundice", "family_history"), ("health_id", "jaundice", "family_history"))
LOCATION = DimensionSpec("dim_location", "location_id", ("ethnicity", "country"), ("country", "ethnicity"),
                         ("location_id", "ethnicity", "country"))
CONTEXT = DimensionSpec("dim_context", "context_id", ("respondent", "used_app_before", "age_desc"),
                        ("respondent", "used_app_before", "age_desc"),
                        ("context_id", "respondent", "used_app_before", "age_desc"))
DIMENSIONS = (DEMOGRAPHICS, HEALTH, LOCATION, CONTEXT)

FACT_TABLE = "fact"
FACT_COLUMNS = ["screening_id", "demographics_id", "health_id", "location_id", "context_id",
                *ITEMS, "score", "is_positive"]


def dimension(clean_rows: DataFrame, spec: DimensionSpec, age_bands: DataFrame | None = None) -> DataFrame:
    """Build one dimension from clean rows (unwritten)."""
    derived = None
    if spec is DEMOGRAPHICS:
        if age_bands is None:
            raise ValueError("the demographics dimension needs the age band table")
        bands = band_expression(age_bands, F.col("age"))
        derived = {"age_band": lambda d: bands}
    dim = build_dimension(clean_rows, list(spec.keys), spec.id_col, list(spec.order_by), derived)
    return dim.select(*spec.columns)


def write_dimension(clean_rows: DataFrame, spec: DimensionSpec, ws: Workspace,
                    age_bands: DataFrame | None = None) -> DataFrame:
    """Build a dimension, write it (replacing the previous one) and return it from storage."""
    return write_counted(ws, dimension(clean_rows, spec, age_bands), spec.name)[0]


def write_counted(ws: Workspace, df: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Write a table and return it from storage with its row count (read from file footers)."""
    stored = ws.write(df, name)
    return stored, stored.count()


def assemble_fact(clean_rows: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """One fact row per clean row: a unique id, the four member ids (NULL matching NULL,
    so never NULL) and the measures."""
    fact = clean_rows
    for spec in DIMENSIONS:
        fact = lookup_key(fact, dims[spec.name], list(spec.keys), spec.id_col)
    return add_row_id(fact, "screening_id").select(FACT_COLUMNS)


@dataclass
class Star:
    dims: dict[str, DataFrame]
    fact: DataFrame


def write_star(clean_rows: DataFrame, ws: Workspace, age_bands: DataFrame) -> Star:
    """Write the four dimensions, then the fact (replacing each); all returned from storage.

    ``clean_rows`` should be a stored table: it is read once per dimension (pruned to
    that dimension's columns) and once for the fact.
    """
    dims = {}
    for spec in DIMENSIONS:
        dims[spec.name] = ws.write(dimension(clean_rows, spec, age_bands), spec.name)
    fact = ws.write(assemble_fact(clean_rows, dims), FACT_TABLE)
    return Star(dims, fact)


def denormalize(star: Star) -> DataFrame:
    """The fact joined back to its four dimensions: one wide row per screening."""
    wide = star.fact
    for spec in DIMENSIONS:
        wide = star_join(wide, star.dims[spec.name], spec.id_col)
    return wide.select("age", "gender", "age_band", "jaundice", "family_history", "ethnicity", "country",
                       "respondent", "used_app_before", "age_desc", *ITEMS, "score", "is_positive")


def _dimension_query(spec: DimensionSpec):
    def run(spark: SparkSession, base: str, ws: Workspace | None = None) -> DataFrame:
        ws = ws or Workspace.fresh(spark, spec.name)
        tables = InputTables(spark, base)
        bands = tables.age_bands if spec is DEMOGRAPHICS else None
        return write_dimension(clean(spark, base), spec, ws, bands)

    run.__name__ = spec.name
    run.__doc__ = f"Build and write {spec.name} from the clean rows; ids 1..N ordered by {', '.join(spec.order_by)}."
    return run


dim_demographics = _dimension_query(DEMOGRAPHICS)
dim_health = _dimension_query(HEALTH)
dim_location = _dimension_query(LOCATION)
dim_context = _dimension_query(CONTEXT)


def _dimension_sql(spec: DimensionSpec, extra: str = "") -> str:
    order = ", ".join(f"{c} NULLS FIRST" for c in spec.order_by)
    keys = ", ".join(spec.keys)
    cols = ", ".join(spec.columns[1:])
    return with_clean_sql(
        f"SELECT CAST(row_number() OVER (ORDER BY {order}) AS BIGINT) AS {spec.id_col}, {cols} "
        f"FROM (SELECT {keys}{extra} FROM (SELECT DISTINCT {keys} FROM clean))")


# DuckDB statements for the dimensions over the input views, used as checks.
DIM_DEMOGRAPHICS_SQL = _dimension_sql(DEMOGRAPHICS, f", {AGE_BAND_SQL} AS age_band")
DIM_HEALTH_SQL = _dimension_sql(HEALTH)
DIM_LOCATION_SQL = _dimension_sql(LOCATION)
DIM_CONTEXT_SQL = _dimension_sql(CONTEXT)
