"""Nearest neighbours with a permutation index.

A few hundred vectors that lie far apart serve as pivots.  Every vector is described by the order in which
it sees them: vectors close to each other see them in nearly the same order.  Each block of vectors has an
inverted file per pivot with the vectors that have it among their nearest.  A query reads the files of its
own nearest pivots, ranks what it finds by footrule distance (how far the pivots' places differ in all), and
measures the exact distance of the best ranked ones.

The queries are few next to the vectors.  A group of them is sent to every task, which searches its own
blocks in place; the tasks' short lists are then merged.  No vector is moved between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.common import Stage, read_input

#: Numbers in a group of queries that is sent to the tasks.
GROUP_NUMBERS = 1 << 21
#: Pivots (at most 256, so that a place among them fits a byte), and the seeded sample they are chosen from.
PIVOTS = 256
PIVOT_SAMPLE = 2048
#: Inverted files that a vector is posted in, and those that a query reads.
POSTED, READ = 8, 24
#: The share of each block that is measured exactly for a query, and its least number of vectors.
MEASURED, LEAST_MEASURED = 0.03, 100
NEIGHBOURS = 10


def _usable() -> Column:
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.col("vec_id").isNotNull() & F.forall("embedding", finite)
                      & F.exists("embedding", lambda x: x != 0), F.lit(False))


def spread_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Vectors of ``sample`` that lie far apart: always the one farthest from those chosen so far.

    A dense group thus gets few pivots, however large it is, and does not blur the order of the others."""
    chosen, apart = [0], ((sample - sample[0]) ** 2).sum(axis=1)
    while len(chosen) < count and apart.max() > 0:
        chosen.append(int(apart.argmax()))
        apart = np.minimum(apart, ((sample - sample[chosen[-1]]) ** 2).sum(axis=1))
    return sample[chosen]


def pivot_places(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The place of every pivot in each vector's order from near to far."""
    order = np.argsort((pivots ** 2).sum(axis=1) - 2 * rows @ pivots.T, axis=1, kind="stable")
    places = np.empty(order.shape, np.uint8)
    np.put_along_axis(places, order, np.arange(len(pivots), dtype=np.uint8)[None], axis=1)
    return places


class Block:
    """Some vectors with an inverted file for each pivot."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, places: np.ndarray):
        self.ids, self.rows, self.places = ids, rows, places
        pivot, self.posted = np.nonzero(places.T < POSTED)
        self.files = np.searchsorted(pivot, np.arange(places.shape[1] + 1))

    def candidates(self, places: np.ndarray, neighbours: int) -> np.ndarray:
        """The vectors that see the pivots most like a query with these ``places``."""
        most = max(LEAST_MEASURED, neighbours + 1, int(MEASURED * len(self.ids)))
        found = np.zeros(len(self.ids), bool)
        for pivot in np.flatnonzero(places < READ):
            found[self.posted[self.files[pivot]:self.files[pivot + 1]]] = True
        found = np.flatnonzero(found)
        if len(found) < most:
            found = np.arange(len(self.ids))
        if len(found) > most:
            seen = self.places[found]
            footrule = (np.maximum(seen, places) - np.minimum(seen, places)).sum(axis=1, dtype=np.int32)
            # What differs by less than a place per pivot is as good as tied, and ties at the cut stay.  So a group too
            # dense to be told apart by its orders is measured as a whole.
            found = found[footrule <= np.partition(footrule, most)[most] + len(places)]
        return found

    def search(self, name: int, query: np.ndarray, places: np.ndarray, neighbours: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the nearest vectors found for one query."""
        found = self.candidates(places, neighbours)
        found = found[self.ids[found] != name]
        apart = np.sqrt(((self.rows[found] - query) ** 2).sum(axis=1))
        best = np.lexsort((self.ids[found], apart))[:neighbours]
        return self.ids[found][best], apart[best]


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _index(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``vec_id, embedding`` and the ``places`` of the pivots."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                places = pivot_places(_matrix(batch.column("embedding"), batch.num_rows), pivots)
                yield batch.append_column("places", pa.array([p.tobytes() for p in places], pa.binary()))

    return vectors.select("vec_id", "embedding").mapInArrow(describe, "vec_id long, embedding array<double>, places binary")


def _search(index: DataFrame, queries: pa.Table, pivots: np.ndarray, neighbours: int) -> DataFrame:
    """Each task's nearest vectors of the ``queries``."""
    wanted = queries.combine_chunks()
    rows = _matrix(wanted["embedding"].combine_chunks(), len(wanted))
    shared = index.sparkSession.sparkContext.broadcast((wanted["vec_id"].to_numpy(), rows, pivot_places(rows, pivots)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                places = np.frombuffer(b"".join(batch.column("places").to_pylist()), np.uint8).reshape(batch.num_rows, -1)
                block = Block(batch.column("vec_id").to_numpy(), _matrix(batch.column("embedding"), batch.num_rows), places)
                found = [(name, *block.search(name, *query, neighbours)) for name, *query in zip(*shared.value)]
                names = np.repeat([f[0] for f in found], [len(f[1]) for f in found])
                yield pa.record_batch([pa.array(names, pa.int64()), pa.array(np.concatenate([f[1] for f in found])),
                                       pa.array(np.concatenate([f[2] for f in found]))], ["query_id", "vec_id", "score"])

    return index.mapInArrow(search, "query_id long, vec_id long, score double")


def nearest(vectors: DataFrame, is_query: Column, neighbours: int = NEIGHBOURS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the nearest other vectors found for each query and their distance.

    Nearly all true neighbours are found (see the tests); in tables of up to :data:`LEAST_MEASURED` vectors, all.
    Distances are Euclidean, in double precision; ties go to the smaller ``vec_id``.  Vectors that are
    NULL, empty or zero, hold NULL or non-finite numbers, have no ``vec_id`` or another length than most
    take no part.  Of equal vectors only the first few ids can ever be an answer, so only those are
    searched; this also holds for repeated rows.  Other columns are ignored.
    """
    spark, stage = vectors.sparkSession, Stage(vectors.sparkSession, "nearest-vectors")
    usable = vectors.where(_usable()).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    usual = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if usual is None:
        return spark.createDataFrame([], schema)
    usable = usable.where(F.size("embedding") == usual.n).dropDuplicates(["vec_id"])
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    answers = usable.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= neighbours + 1).drop("copy")
    answers = stage.write(answers, "answers")
    sample = answers.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_SAMPLE).select("embedding").toArrow()
    pivots = spread_pivots(_matrix(sample["embedding"].combine_chunks(), len(sample)), PIVOTS)
    index = stage.write(_index(answers, pivots), "index")
    asked = stage.write(usable.where(is_query), "queries")
    groups = -(-asked.count() * usual.n // GROUP_NUMBERS)
    if not groups:
        return spark.createDataFrame([], schema)
    group = F.pmod(F.xxhash64("vec_id"), F.lit(groups))
    found = []
    for i in range(groups):
        queries = asked.where(group == i).toArrow()
        if len(queries):
            found.append(stage.write(_search(index, queries, pivots, neighbours), "found"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all others."""
    return nearest(read_input(spark, base, "embeddings"), F.col("vec_id") % 100 == 0)
