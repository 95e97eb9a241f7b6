"""Exact deduplication by deterministic block naming.

Each text loses its white space and is cut into blocks of a fixed number of characters.  All
blocks of the corpus are sorted, and equal blocks get the same integer name.  Adjacent names of a
document are then paired, the pairs are sorted and named in the same way, and so on, until each
document has a single name.  Two documents have the same name after the same number of steps
exactly when their texts are equal: names are compared, never hashed, so there are no collisions.

Sorting is by range over block *and* document, so a block that a third of all documents share is
spread over many tasks; a run of equal blocks that crosses tasks is joined up from one small row
per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.common import BLANKS, Stage, read_input, whole_text

BLOCK_CHARS = 8192


def name_by_sorting(df: DataFrame, values: list[str], keep: list[str], stage: Stage) -> DataFrame:
    """Add ``name``: the same integer for rows equal in ``values``, another for all others.

    ``values`` must not be NULL.  Returns ``keep`` and ``name``.
    """
    edge_fields = [T.StructField(f"{side}_{v}", df.schema[v].dataType) for side in ("first", "last") for v in values]
    schema = T.StructType([*(T.StructField(k, df.schema[k].dataType) for k in keep), T.StructField("part", T.IntegerType()),
                           T.StructField("run", T.LongType()), T.StructField("runs", T.LongType()), *edge_fields])

    def number_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(schema)
        part, run, first, last = TaskContext.get().partitionId(), -1, None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = [batch.column(v) for v in values]
            head = tuple(c[0].as_py() for c in columns)
            changed = [pa.array([head != last])]
            if batch.num_rows > 1:
                differs = None
                for c in columns:
                    d = pc.not_equal(c.slice(1), c.slice(0, len(c) - 1))
                    differs = d if differs is None else pc.or_(differs, d)
                changed.append(differs)
            runs = pc.add(pc.cumulative_sum(pc.cast(pa.concat_arrays(changed), pa.int64())), run)
            first, last, run = first or head, tuple(c[-1].as_py() for c in columns), runs[-1].as_py()
            nothing = [pa.nulls(batch.num_rows, f.type) for f in arrow][len(keep) + 2:]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k).cast(arrow.field(k).type) for k in keep),
                 pa.array([part] * batch.num_rows, pa.int32()), runs, *nothing], schema=arrow)
        if first is not None:
            edge = [*([None] * len(keep)), part, None, run + 1, *first, *last]
            yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(edge, arrow)], schema=arrow)

    # Ranges are drawn over two short hashes, so that their bounds, which pass through the driver,
    # stay small; the values themselves decide what is equal.
    hashes = [F.xxhash64(F.lit(seed), *values) for seed in (0, 1)]
    ordered = df.select(*dict.fromkeys([*values, *keep]), hashes[0].alias("hash_0"), hashes[1].alias("hash_1"))
    ordered = ordered.repartitionByRange("hash_0", "hash_1", *keep).sortWithinPartitions("hash_0", "hash_1", *values)
    numbered = stage.write(ordered.mapInArrow(number_runs, schema), "runs")
    # One row per task: does its first run continue the last run of the task before?
    in_order = Window.orderBy("part")
    continues = F.lit(True)
    for v in values:
        continues = continues & (F.col(f"first_{v}") == F.lag(f"last_{v}").over(in_order))
    edges = numbered.where("runs IS NOT NULL").withColumn("joined", F.coalesce(continues, F.lit(False)).cast("long"))
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    offsets = edges.select("part", (F.coalesce(F.sum("runs").over(before), F.lit(0))
                                    - F.sum("joined").over(in_order)).alias("offset"))
    rows = numbered.where("run IS NOT NULL").join(F.broadcast(offsets), "part")
    return rows.select(*keep, (F.col("run") + F.col("offset")).alias("name"))


def find_copies(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical without their white space.  Of equal texts the
    longest original stays, then the smallest ``doc_id``.  NULL text counts as empty, and all
    empty texts are equal.  ``doc_id`` identifies a document: repeated rows with the same
    ``doc_id`` get the same answer each and count in ``group_size``; rows that share a ``doc_id``
    but not their text are told apart.  A NULL ``doc_id`` stays only where no other is as long.
    Other columns are ignored.
    """
    stage = Stage(docs.sparkSession, "exact-dedup")
    text = F.regexp_replace(whole_text(), BLANKS, "")
    blocks = F.when(F.col("squeezed") == "", F.array(F.lit(""))).otherwise(
        F.regexp_extract_all("squeezed", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0)))
    whole = docs.select("doc_id", F.xxhash64(whole_text()).alias("text_key"),
                        F.char_length(whole_text()).cast("long").alias("n_chars"), text.alias("squeezed"))
    cut = whole.select("doc_id", "text_key", "n_chars", F.unhex(F.sha2("squeezed", 256)).alias("digest"),
                       F.posexplode(blocks).alias("pos", "block"))
    # What describes the document rides on its first block only.
    cut = cut.withColumns({c: F.when(F.col("pos") == 0, F.col(c)) for c in ("n_chars", "digest")})
    key = ["doc_id", "text_key"]
    first = name_by_sorting(cut, ["block"], [*key, "pos", "n_chars", "digest"], stage)
    names = stage.write(first.withColumn("level", F.lit(0)), "names")
    documents = names.where("pos = 0")
    identity = documents.select(*key, "level", "name").distinct()

    open_names = names.select(*key, "pos", "name").distinct()
    last = names.agg(F.max("pos")).first()[0] or 0
    level = 0
    while last > 0:
        level += 1
        half = F.shiftright("pos", 1)
        side = [F.max(F.when(F.col("pos") % 2 == s, F.col("name"))) for s in (0, 1)]
        pairs = open_names.groupBy(*key, half.alias("pos")).agg(
            side[0].alias("left"), F.coalesce(side[1], F.lit(-1)).alias("right"))
        # A document that has come down to one name needs no further step.
        busy = open_names.where("pos = 1").select(*key).distinct()
        pairs = pairs.alias("p").join(busy.alias("b"), [F.col(f"p.{k}").eqNullSafe(F.col(f"b.{k}")) for k in key],
                                      "left_semi")
        open_names = stage.write(name_by_sorting(pairs, ["left", "right"], [*key, "pos"], stage), f"level-{level}")
        identity = identity.unionByName(open_names.where("pos = 0").select(*key, F.lit(level).alias("level"), "name"))
        last >>= 1
    final = identity.groupBy(*key).agg(F.max(F.struct("level", "name")).alias("identity"))
    same = [F.col(f"d.{k}").eqNullSafe(F.col(f"i.{k}")) for k in key]
    named = documents.drop("level", "name").alias("d").join(final.alias("i"), same).select(
        "d.doc_id", "d.n_chars", "d.digest", "i.identity.level", "i.identity.name")
    named = stage.write(named, "identities")
    groups = named.groupBy("level", "name").agg(
        F.min(F.struct((-F.col("n_chars")).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"), "doc_id"))
        .alias("best"), F.count(F.lit(1)).alias("group_size"))
    groups = groups.select("level", "name", F.col("best.doc_id").alias("keep_id"), "group_size")
    return named.join(groups, ["level", "name"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """Which documents are copies of one another, and which one of each group stays."""
    return find_copies(read_input(spark, base, "documents"))
