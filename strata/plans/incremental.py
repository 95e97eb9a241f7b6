"""Incremental loads: a ledgered raw ingest that resumes after a stop, a correction merge
into the current state of each file line, and two-load refreshes of the star schema that
keep existing ids.

Commit protocol (no table format with transactions is assumed): data of a batch is
written first to its own new folder, then the batch is committed by adding one file to
a ledger.  Readers take only committed batches, so a stop between the two steps leaves
an unread folder and the next run redoes the batch under a new name.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.banding import band_expression
from strata.operators.keys import add_row_id, assign_dense_keys
from strata.operators.merge import anti_join_null_safe, append_members, latest_per_key
from strata.operators.star import lookup_key
from strata.plans.bronze import run_start, stamp
from strata.plans.gold import DIMENSIONS, FACT_COLUMNS, LOCATION, dimension
from strata.plans.screening import CLEAN_COLUMNS, clean_screenings, clean_sql
from strata.sources.storage import Workspace
from strata.sources.tables import InputTables, SCREENING_COLUMNS, SCREENING_SCHEMA

log = logging.getLogger(__name__)

DELIVERY = ["source_file", "received_at"]
# Boundary between the first and the second load of the two-load refreshes.
SECOND_LOAD_FROM = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)

# Lines of a file whose state lies together, rows of a bucket, and the fewest buckets.
LINES_TOGETHER = 100_000
ROWS_PER_BUCKET = 1_000_000
LEAST_BUCKETS = 16

_LEDGER_SCHEMA = T.StructType([
    T.StructField("batch_id", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
])


RAW_SCHEMA = T.StructType([*SCREENING_SCHEMA, T.StructField("_ingested_at", T.TimestampType())])


class LedgeredTable:
    """An append-only table made of committed batches listed in a ledger."""

    def __init__(self, ws: Workspace, name: str, schema: T.StructType):
        self.ws = ws
        self.name = name
        self.schema = T.StructType([*schema, T.StructField("batch_id", T.StringType())])
        self.ledger_name = f"{name}_ledger"
        self.data_name = name

    def ledger(self) -> DataFrame:
        if not self.ws.exists(self.ledger_name):
            return self.ws.spark.createDataFrame([], _LEDGER_SCHEMA)
        return self.ws.read(self.ledger_name)

    def committed(self) -> DataFrame | None:
        batches = self.ledger().select("batch_id").distinct()
        if not self.ws.exists(self.data_name):
            return None
        data = self.ws.read(self.data_name, self.schema)
        # Partition pruning keeps uncommitted batch folders out of the scan.
        return data.join(batches, "batch_id", "left_semi")

    def write_batch(self, rows: DataFrame, batch_id: str) -> None:
        self.ws.write(rows.withColumn("batch_id", F.lit(batch_id)), self.data_name, mode="append",
                      partition_by=["batch_id"])

    def commit(self, deliveries: DataFrame, batch_id: str, ingested_at: dt.datetime) -> None:
        entries = deliveries.select(F.lit(batch_id).alias("batch_id"), *DELIVERY,
                                    F.lit(ingested_at).cast("timestamp").alias("ingested_at"))
        self.ws.write(entries, self.ledger_name, mode="append")


def ingest_new_deliveries(spark: SparkSession, base: str, ws: Workspace, deliveries_per_batch: int | None = None,
                          on_batch_written: Callable[[str], None] | None = None) -> int:
    """Load every listed export delivery not loaded before, oldest first; returns batches loaded.

    Pending deliveries are numbered by landing time in Spark and staged, so batch
    membership is fixed before any data moves.  ``on_batch_written`` runs between a
    batch's data write and its commit (a stop there must not lose or double rows).
    """
    t = InputTables(spark, base)
    raw = LedgeredTable(ws, "raw", RAW_SCHEMA)
    listed = t.upload_files.where(F.col("channel") == "export").select(*DELIVERY).distinct()
    pending = anti_join_null_safe(listed, raw.ledger().select(*DELIVERY), DELIVERY)
    if deliveries_per_batch:
        numbered = assign_dense_keys(pending, ["received_at", "source_file"], "_rank")
        numbered = numbered.withColumn("_batch", F.floor((F.col("_rank") - 1) / F.lit(deliveries_per_batch)))
    else:
        numbered = pending.withColumn("_batch", F.lit(0))
    staged = ws.write(numbered.select(*DELIVERY, F.col("_batch").cast("long").alias("_batch")),
                      f"raw_pending/{uuid.uuid4().hex[:12]}")
    last = staged.agg(F.max("_batch")).first()[0]
    if last is None:
        return 0
    for batch in range(int(last) + 1):
        chunk = staged.where(F.col("_batch") == batch).select(*DELIVERY)
        earliest, latest = chunk.agg(F.min("received_at"), F.max("received_at")).first()
        batch_id = f"{run_start():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        ingested_at = run_start()
        # The bounds on received_at reach the scan and skip older and newer row groups.
        rows = (t.screenings.where(F.col("received_at").between(F.lit(earliest), F.lit(latest)))
                .join(chunk, DELIVERY, "left_semi"))
        raw.write_batch(stamp(rows.select(SCREENING_COLUMNS), "_ingested_at", ingested_at), batch_id)
        if on_batch_written is not None:
            on_batch_written(batch_id)
        raw.commit(chunk, batch_id, ingested_at)
        log.info("loaded batch %s", batch_id)
    return int(last) + 1


def incremental_ingest(spark: SparkSession, base: str, ws: Workspace | None = None,
                       deliveries_per_batch: int | None = None) -> DataFrame:
    """Load newly listed export deliveries into the raw table, then return the raw table.

    A second run finds nothing new and changes nothing.
    """
    ws = ws or Workspace.fresh(spark, "incremental")
    ingest_new_deliveries(spark, base, ws, deliveries_per_batch)
    committed = LedgeredTable(ws, "raw", RAW_SCHEMA).committed()
    if committed is None:
        return spark.createDataFrame([], SCREENING_SCHEMA)
    return committed.select(SCREENING_COLUMNS)


class BucketedState:
    """Current state of delivered lines, stored in hash buckets.

    A file's lines go to one bucket, or to one for every :data:`LINES_TOGETHER` lines of a large file.  A merge
    moves only its new rows and the stored lines of files that came again.  It writes them as a new version folder
    (partitioned by bucket) with a list of those files, whose lines in older versions no longer count.  Then it
    commits by adding ledger rows that name the version of each touched bucket and by how many rows the bucket grew.
    Readers take committed versions only, so a merge stopped before its commit changes nothing.

    The number of buckets follows the number of rows.  When the state has outgrown its buckets, the next merge
    deals all of it over more of them; a ledger row says how many there were, and only rows with the newest
    number count.
    """

    def __init__(self, ws: Workspace, name: str, rows_per_bucket: int = ROWS_PER_BUCKET, least_buckets: int = LEAST_BUCKETS):
        self.ws = ws
        self.name = name
        self.rows_per_bucket = rows_per_bucket
        self.least_buckets = least_buckets
        self.ledger_name = f"{name}_versions"

    def _latest(self) -> list:
        if not self.ws.exists(self.ledger_name):
            return []
        ledger = self.ws.read(self.ledger_name)
        newest = ledger.agg(F.max("buckets")).scalar()
        # One row per bucket: bounded by the bucket count.
        return ledger.where(F.col("buckets") == newest).groupBy("state_bucket").agg(
            F.max("version").alias("version"), F.collect_list("folder").alias("folders"), F.max("buckets").alias("buckets"),
            F.sum("rows").alias("rows")).collect()

    def _read(self, latest: list) -> DataFrame | None:
        """The rows that count, with the ``state_version`` that wrote them."""
        if not latest:
            return None
        read, root, again = self.ws.spark.read, self.ws.path(self.name), self.ws.path(f"{self.name}_again")
        rows = read.parquet(*[f"{root}/{folder}/state_bucket={r['state_bucket']}" for r in latest for folder in r["folders"]])
        replaced = read.schema("again_file string, again_version int").parquet(
            *[f"{again}/{folder}" for folder in sorted({f for r in latest for f in r["folders"]})])
        replaced = replaced.groupBy("again_file").agg(F.max("again_version").alias("again_version"))
        older = F.col("source_file").eqNullSafe(F.col("again_file")) & (F.col("state_version") < F.col("again_version"))
        return rows.join(replaced, older, "left_anti")

    def current(self) -> DataFrame | None:
        rows = self._read(self._latest())
        return None if rows is None else rows.drop("state_version")

    def merge(self, rows: DataFrame, merge_fn) -> DataFrame:
        """Merge ``rows`` into the state with ``merge_fn(old_and_new) -> merged``.  The rows it gets lie together by
        ``state_bucket``, which follows from a row's file and line, and it keeps that column.  It may add others, which
        stored rows have when they are merged again."""
        latest, incoming = self._latest(), rows.count()
        if not incoming:
            current = self.current()
            return merge_fn(rows.withColumn("state_bucket", F.lit(0))) if current is None else current
        buckets = latest[0]["buckets"] if latest else 0
        wanted = max(self.least_buckets, -(-(sum(r["rows"] for r in latest) + incoming) // self.rows_per_bucket))
        version = 1 + max((r["version"] for r in latest), default=0)
        folder = f"v{version:06d}-{uuid.uuid4().hex[:8]}"
        old, files = self._read(latest), rows.select(F.col("source_file").alias("again_file")).distinct()
        anew = wanted > 2 * buckets
        if anew:
            buckets, files = wanted, files.limit(0)
        else:
            files = files.join(old.select("source_file").distinct(), F.col("again_file").eqNullSafe(F.col("source_file")), "left_semi")
        # Stored, so that Spark knows how short the list is when it joins it.
        files = self.ws.write(files.withColumn("again_version", F.lit(version)), f"{self.name}_again/{folder}")
        if old is not None and not anew:
            old = old.join(files, F.col("source_file").eqNullSafe(F.col("again_file")), "left_semi")
        block = F.floor(F.col("line_no") / LINES_TOGETHER)
        bucket = F.pmod(F.xxhash64("source_file", block), F.lit(buckets)).cast("int").alias("state_bucket")
        combined = rows if old is None else old.drop("state_version").unionByName(rows, allowMissingColumns=True)
        # One shuffle serves the merge and the writing: a bucket is one set of files per version.
        merged = merge_fn(combined.select("*", bucket).repartitionById(buckets, "state_bucket")).withColumn("state_version", F.lit(version))
        written = self.ws.write(merged, f"{self.name}/{folder}", partition_by=["state_bucket"])
        grown = written.select("state_bucket", F.lit(1).alias("n"))
        if old is not None and not anew:
            grown = grown.unionByName(old.select(bucket, F.lit(-1).alias("n")))
        entries = grown.groupBy("state_bucket").agg(F.sum("n").alias("rows")).select(
            F.lit(version).alias("version"), "state_bucket", F.lit(folder).alias("folder"), F.lit(buckets).alias("buckets"),
            "rows", F.current_timestamp().alias("committed_at"))
        self.ws.write(entries.coalesce(1), self.ledger_name, mode="append")
        return self.current()


def merge_corrections(state: BucketedState, deliveries: DataFrame,
                      mark: Callable[[DataFrame], DataFrame] = lambda lines: lines) -> DataFrame:
    """Merge delivered rows into the current state: each (file, line) keeps its most recently
    delivered values; lines absent from the new rows keep their state.

    ``mark`` may add columns to the merged lines.  It sees every line of the files that came, those of one
    ``state_bucket`` in one task."""
    return state.merge(deliveries, lambda rows: mark(
        latest_per_key(rows, ["state_bucket", "source_file", "line_no"], "received_at")))


def correction_upsert(spark: SparkSession, base: str, ws: Workspace | None = None,
                      mark: Callable[[DataFrame], DataFrame] = lambda lines: lines, marks: Sequence[str] = ()) -> DataFrame:
    """Merge re-sent corrected files into the current raw state, one merge per load: first the
    deliveries received before the second-load boundary, then the rest.  Columns ``marks``, which ``mark``
    adds (:func:`merge_corrections`), come last."""
    ws = ws or Workspace.fresh(spark, "corrections")
    rows = InputTables(spark, base).screenings.select(SCREENING_COLUMNS)
    state = BucketedState(ws, "line_state")
    boundary = F.lit(SECOND_LOAD_FROM).cast("timestamp")
    merge_corrections(state, rows.where(F.col("received_at") < boundary), mark)
    return merge_corrections(state, rows.where(F.col("received_at") >= boundary), mark).select(*SCREENING_COLUMNS, *marks)


def _loads(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    rows = InputTables(spark, base).screenings
    boundary = F.lit(SECOND_LOAD_FROM).cast("timestamp")
    return rows.where(F.col("received_at") < boundary), rows.where(F.col("received_at") >= boundary)


def dimension_member_append(spark: SparkSession, base: str, ws: Workspace | None = None) -> DataFrame:
    """Extend the location dimension with members of a second load, keeping every first-load id."""
    ws = ws or Workspace.fresh(spark, "members")
    first, second = _loads(spark, base)
    spec = LOCATION
    initial = ws.write(dimension(clean_screenings(first), spec).withColumn("first_load", F.lit(True)), spec.name)
    added = append_members(initial, clean_screenings(second), list(spec.keys), spec.id_col, list(spec.order_by))
    ws.write(added.withColumn("first_load", F.lit(False)).select(*spec.columns, "first_load"), spec.name,
             mode="append")
    return ws.read(spec.name).select(*spec.columns, "first_load")


def star_incremental_refresh(spark: SparkSession, base: str, ws: Workspace | None = None) -> DataFrame:
    """Refresh the star from a second load: new dimension members get ids after the existing
    ones, first-load facts stay as written, and only second-load facts are appended."""
    ws = ws or Workspace.fresh(spark, "star-increment")
    bands = InputTables(spark, base).age_bands
    first, second = _loads(spark, base)

    clean1 = ws.write(clean_screenings(first), "clean")
    dims = {spec.name: ws.write(dimension(clean1, spec, bands), spec.name) for spec in DIMENSIONS}
    fact1 = _facts(clean1, dims, id_offset=None)
    ws.write(fact1, "fact")

    new_clean = anti_join_null_safe(clean_screenings(second), clean1, CLEAN_COLUMNS)
    clean2 = ws.write(new_clean, "clean_increment")
    ws.write(clean2, "clean", mode="append")
    for spec in DIMENSIONS:
        added = append_members(dims[spec.name], clean2, list(spec.keys), spec.id_col, list(spec.order_by))
        if spec.name == "dim_demographics":
            added = added.withColumn("age_band", band_expression(bands, F.col("age")))
        ws.write(added.select(*spec.columns), spec.name, mode="append")
        dims[spec.name] = ws.read(spec.name)
    top_id = ws.read("fact").agg(F.coalesce(F.max("screening_id"), F.lit(-1)).alias("_top")).scalar()
    ws.write(_facts(clean2, dims, id_offset=top_id), "fact", mode="append")
    return ws.read("fact")


def _facts(clean_rows: DataFrame, dims: dict[str, DataFrame], id_offset) -> DataFrame:
    fact = clean_rows
    for spec in DIMENSIONS:
        fact = lookup_key(fact, dims[spec.name], list(spec.keys), spec.id_col)
    fact = add_row_id(fact, "screening_id")
    if id_offset is not None:
        fact = fact.withColumn("screening_id", F.col("screening_id") + id_offset + F.lit(1))
    return fact.select(FACT_COLUMNS)


# DuckDB statements for the checks of these queries.
INCREMENTAL_INGEST_SQL = ("SELECT s.* FROM screenings s JOIN (SELECT DISTINCT source_file, received_at "
                          "FROM upload_files WHERE channel = 'export') d USING (source_file, received_at)")

CORRECTION_UPSERT_SQL = """
SELECT DISTINCT s.* FROM screenings s
JOIN (SELECT source_file, line_no, max(received_at) AS received_at FROM screenings GROUP BY ALL) m
USING (source_file, line_no, received_at)
"""

_FIRST = "(SELECT * FROM screenings WHERE received_at < TIMESTAMPTZ '2026-01-01 00:00:00+00')"
_SECOND = "(SELECT * FROM screenings WHERE received_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00')"

DIMENSION_MEMBER_APPEND_SQL = f"""
WITH c1 AS ({clean_sql(_FIRST)}), c2 AS ({clean_sql(_SECOND)}),
d1 AS (SELECT CAST(row_number() OVER (ORDER BY country NULLS FIRST, ethnicity NULLS FIRST) AS BIGINT) AS location_id,
              ethnicity, country FROM (SELECT DISTINCT ethnicity, country FROM c1)),
n AS (SELECT DISTINCT ethnicity, country FROM c2 x WHERE NOT EXISTS (
        SELECT 1 FROM d1 WHERE d1.ethnicity IS NOT DISTINCT FROM x.ethnicity
                          AND d1.country IS NOT DISTINCT FROM x.country))
SELECT location_id, ethnicity, country, true AS first_load FROM d1
UNION ALL
SELECT CAST((SELECT count(*) FROM d1) + row_number() OVER (ORDER BY country NULLS FIRST, ethnicity NULLS FIRST)
            AS BIGINT), ethnicity, country, false FROM n
"""
