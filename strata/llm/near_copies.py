"""Near-duplicate detection with circulant MinHash.

A document's set holds its distinct runs of five lower-cased words.  One permutation scatters the runs,
and a second one, shifted round by a fixed step for each coordinate, gives all coordinates of the
signature.  Bands of the signature put similar documents into common buckets.  Candidates are
confirmed on their whole texts, and linked documents form components.

Documents with equal sets are one node from the start.  A large bucket is not expanded into all its
pairs.  In each round every document is tried against the leader of each of its buckets, unless both are
in one component already.  Leaders are the documents that share most buckets with others: the copies of
a text lie around it, so what links to any of them nearly always links to those in the middle.  At the end
small buckets are compared pair by pair.  In a large one the few documents still apart from its leader are
held against all its members, block by block, and only the links found leave a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.common import Stage, read_input, whole_text

SHINGLE_WORDS = 5
PERCENT = 75
#: With bands of 5 coordinates a pair at the threshold misses all 44 bands 7 times in a million.
BANDS, ROWS = 44, 5
#: Rounds in which documents are tried against leaders, and how many leaders each document tries.
LEADER_ROUNDS, LEADERS = 4, 4
#: Members of a bucket that is compared pair by pair.
SMALL_BUCKET = 12
#: Word runs in a block of a larger bucket.
BLOCK_RUNS = 200_000
#: Signature agreement below which a pair is not compared: four standard deviations under the threshold.
LEAST_AGREEMENT = 0.75 - 4 * (0.75 * 0.25 / (BANDS * ROWS)) ** 0.5

_STEP = np.uint32(0x9E3779B1)
_SHIFTS = (np.arange(BANDS * ROWS, dtype=np.uint32) * _STEP)[:, None]


def shingles(text: str) -> np.ndarray:
    """Sorted 64-bit fingerprints of the distinct word runs; of the whole text if it is shorter."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < SHINGLE_WORDS:
        return pd.util.hash_array(np.array([b" ".join(words).decode("utf-8", "replace") + f" {len(words)}"], object))
    codes, distinct = pd.factorize(np.array(words, object))
    hashed = pd.util.hash_array(distinct, categorize=False)[codes]
    run = np.zeros(len(words) - SHINGLE_WORDS + 1, np.uint64)
    for i in range(SHINGLE_WORDS):
        run = (run ^ hashed[i:len(run) + i]) * np.uint64(0x9E3779B97F4A7C15)
        run ^= run >> np.uint64(32)
    return np.unique(run)


def signature(runs: np.ndarray) -> np.ndarray:
    """The smallest value of the second permutation over the set, for every shift of it."""
    scattered = ((runs * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(scattered), 1024):
        x = scattered[None, at:at + 1024] + _SHIFTS
        x *= np.uint32(0x85EBCA6B)
        x ^= x >> np.uint32(15)
        x *= np.uint32(0xC2B2AE35)
        np.minimum(least, x.min(axis=1), out=least)
    return least


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_shingles", "set_key", "buckets", "sketch"]
    for batch in batches:
        sizes, keys, buckets, sketches = [], [], [], []
        for text in batch.column("text"):
            runs = shingles(text.as_py())
            sizes.append(len(runs))
            keys.append(hashlib.blake2b(runs.tobytes(), digest_size=16).digest() if len(runs) else None)
            if len(runs):
                least = signature(runs)
                bands = np.arange(1, BANDS + 1, dtype=np.uint64)
                for row in least.reshape(BANDS, ROWS).T.astype(np.uint64):
                    bands = (bands ^ row) * np.uint64(0x9E3779B97F4A7C15)
                    bands ^= bands >> np.uint64(29)
                buckets.append(bands.view(np.int64))
                sketches.append((least >> np.uint32(24)).astype(np.uint8).tobytes())
            else:
                buckets.append(None)
                sketches.append(None)
        yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                               pa.array(buckets, pa.list_(pa.int64())), pa.array(sketches, pa.binary())], names)


def _agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep pairs whose signatures agree well enough; ``agreement`` estimates their similarity."""
    for batch in batches:
        if batch.num_rows:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, BANDS * ROWS)
                    for c in ("sketch_a", "sketch_b"))
            close = ((a == b).mean(axis=1) - 1 / 256) / (1 - 1 / 256)
            pairs = pa.record_batch([batch.column("a"), batch.column("b"), pa.array(close)], ["a", "b", "agreement"])
            yield pairs.filter(pa.array(close >= LEAST_AGREEMENT))


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep pairs whose whole sets are similar enough."""
    last: tuple[object, np.ndarray] = (None, np.empty(0))
    for batch in batches:
        linked = []
        for id_a, text_a, text_b in zip(*(batch.column(c) for c in ("a", "text_a", "text_b"))):
            if last[0] != id_a.as_py():
                last = (id_a.as_py(), shingles(text_a.as_py()))
            other = shingles(text_b.as_py())
            common = len(np.intersect1d(last[1], other, assume_unique=True))
            linked.append(100 * common >= PERCENT * (len(last[1]) + len(other) - common))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _settle(rows: pd.DataFrame) -> pd.DataFrame:
    """Link each asking document of a block to one similar member of every other component."""
    members, asking = rows[~rows["asks"]], rows[rows["asks"]]
    if members.empty or asking.empty:
        return pd.DataFrame({"a": [], "b": []}, dtype="int64")
    sets = [shingles(text) for text in members["text"]]
    sizes = np.array([len(runs) for runs in sets])
    runs, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(runs, kind="stable")
    runs, owner = runs[order], owner[order]
    labels, ids = members["label"].to_numpy(), members["doc_id"].to_numpy()
    found = []
    for doc_id, label, text in zip(asking["doc_id"], asking["label"], asking["text"]):
        own = shingles(text)
        start, end = np.searchsorted(runs, own, "left"), np.searchsorted(runs, own, "right")
        held = end - start
        at = np.repeat(end - np.cumsum(held), held) + np.arange(held.sum())
        common = np.bincount(owner[at], minlength=len(sets))
        linked = np.flatnonzero((100 * common >= PERCENT * (len(own) + sizes - common)) & (labels != label))
        found += [(doc_id, other) for other in ids[linked[np.unique(labels[linked], return_index=True)[1]]]]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def _links_in_large_buckets(placed: DataFrame, leads: DataFrame, texts: DataFrame) -> DataFrame:
    """Links ``(a, b)`` of the members of large buckets that are not in the component of their leader.

    A bucket is cut into blocks of bounded size, and every block of asking documents meets every block of
    members, so no task holds more than two blocks.
    """
    blocks = F.ceil(F.col("runs") / BLOCK_RUNS).cast("int")
    rows = placed.where(F.col("size") > SMALL_BUCKET).join(leads.select("bucket", "other_label"), "bucket").select(
        "bucket", "doc_id", "label", (F.col("label") != F.col("other_label")).alias("apart"), blocks.alias("blocks"),
        F.pmod(F.xxhash64("doc_id"), blocks).cast("int").alias("own"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    asking = rows.where("apart").select("bucket", "doc_id", "label", F.lit(True).alias("asks"), "own", every.alias("met"))
    members = rows.select("bucket", "doc_id", "label", F.lit(False).alias("asks"), every.alias("own"), F.col("own").alias("met"))
    return asking.unionByName(members).join(texts, "doc_id").groupBy("bucket", "own", "met").applyInPandas(
        _settle, "a long, b long")


def connected(edges: DataFrame, stage: Stage) -> DataFrame:
    """``node, root``: the smallest node that each end of an edge ``(a, b)`` can reach."""
    both = stage.write(edges.select("a", "b").union(edges.select("b", "a")).where("a != b").distinct(), "edges")
    roots = stage.write(both.groupBy(F.col("a").alias("node")).agg(
        F.least("a", F.min("b")).alias("root")), "roots")
    while True:
        near = both.join(roots, both.b == roots.node).groupBy("a").agg(F.min("root").alias("near"))
        lower = roots.join(near, roots.node == near.a).select("node", "root", F.least("root", "near").alias("next"))
        # Follow the root's own root as well, which halves the way at each turn.
        above = roots.select(F.col("node").alias("next"), F.col("root").alias("above"))
        moved = lower.join(above, "next", "left").select(
            "node", F.least("next", F.coalesce("above", "next")).alias("root"), F.col("root").alias("was"))
        moved = stage.write(moved, "roots")
        roots = moved.select("node", "root")
        if moved.where("root != was").isEmpty():
            return roots


def link_near_copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links, and ``kept`` marks that
    document.  Texts without words, NULL and empty ones included, have no set and link with nothing.
    A row without ``doc_id`` gets the component of its copies, if it has any.  Where different texts share
    a ``doc_id``, links are looked for with one of them only, so give such rows ids of their own first.
    Other columns are ignored.
    """
    stage = Stage(docs.sparkSession, "near-copies")
    texts = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
    sketches = stage.write(texts.mapInArrow(
        _sketch, "doc_id long, n_shingles long, set_key binary, buckets array<long>, sketch binary"), "sketches")
    classes = stage.write(sketches.where("set_key IS NOT NULL").groupBy("set_key").agg(
        F.min("doc_id").alias("first_id")), "classes")
    nodes = sketches.join(classes.where("first_id IS NOT NULL").select(
        "set_key", F.col("first_id").alias("doc_id")), ["set_key", "doc_id"], "left_semi")
    posted = nodes.select("doc_id", "n_shingles", F.explode("buckets").alias("bucket"))
    shared = posted.groupBy("bucket").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"),
                                          F.count(F.lit(1)).alias("size"), F.sum("n_shingles").alias("runs"))
    members = stage.write(posted.select("doc_id", "bucket").join(
        shared.where("low < high").select("bucket", "size", "runs"), "bucket").distinct(), "members")
    mates = members.groupBy("doc_id").agg(F.sum("size").alias("mates"))
    members = stage.write(members.join(mates, "doc_id"), "members")
    active = members.select("doc_id").distinct()
    wanted = stage.write(texts.join(active, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "texts")
    marks = stage.write(nodes.join(active, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(
        "doc_id", "sketch"), "marks")
    side = lambda df, name: df.select(F.col("doc_id").alias(name), F.col(df.columns[1]).alias(f"{df.columns[1]}_{name}"))

    roots = None
    for turn in range(LEADER_ROUNDS + 1):
        placed = members if roots is None else members.join(
            roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        label = F.col("doc_id") if roots is None else F.coalesce("root", "doc_id")
        placed = placed.select("bucket", "size", "runs", "mates", "doc_id", label.alias("label"))
        # A little chance in the order gives a document other leaders in each bucket and round.
        chance = 1 + F.pmod(F.xxhash64("doc_id", "bucket", F.lit(turn)), F.lit(1000)) / 5000
        leader = F.max(F.struct((F.col("mates") * chance).alias("order"), "doc_id", "label"))
        leads = placed.groupBy("bucket").agg(leader.alias("lead"), F.min("label").alias("low"), F.max("label").alias("high"))
        leads = leads.where("low < high").select("bucket", F.col("lead.doc_id").alias("other"),
                                                 F.col("lead.label").alias("other_label"))
        more = []
        if turn == LEADER_ROUNDS:
            more = [_links_in_large_buckets(placed, leads, wanted)]
            open_ = placed.where(F.col("size") <= SMALL_BUCKET).join(leads.select("bucket"), "bucket")
            leads = open_.select("bucket", F.col("doc_id").alias("other"), F.col("label").alias("other_label"))
            placed, apart = open_, F.col("label") < F.col("other_label")
        else:
            apart = F.col("label") != F.col("other_label")
        pairs = placed.join(leads, "bucket").where(apart).select(
            F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b"),
            *([] if turn == LEADER_ROUNDS else ["doc_id"])).distinct()
        close = pairs.select("a", "b").distinct().join(side(marks, "a"), "a").join(side(marks, "b"), "b").mapInArrow(
            _agree, "a long, b long, agreement double")
        if turn < LEADER_ROUNDS:
            best = Window.partitionBy("doc_id").orderBy(F.desc("agreement"), "a", "b")
            close = pairs.join(close, ["a", "b"]).withColumn("place", F.row_number().over(best)).where(
                F.col("place") <= LEADERS).select("a", "b").distinct()
        close = stage.write(close.select("a", "b"), "candidates")
        links = close.join(side(wanted, "a"), "a").join(side(wanted, "b"), "b").select("a", "text_a", "b", "text_b")
        links = stage.write(reduce(DataFrame.union, more, links.mapInArrow(_confirm, "a long, b long")), "links")
        if links.isEmpty():
            continue
        # What earlier links have joined is one edge for each document, however many links it took.
        known = [] if roots is None else [roots.select(F.col("node").alias("a"), F.col("root").alias("b"))]
        roots = connected(reduce(DataFrame.unionByName, known, links), stage)
    first = F.col("first_id")
    if roots is not None:
        classes = classes.join(roots, first == roots.node, "left")
        first = F.coalesce("root", "first_id")
    reached = sketches.join(classes.select("set_key", first.alias("reached")), "set_key", "left")
    component = F.coalesce("reached", "doc_id")
    return reached.select("doc_id", "n_shingles", component.alias("component_id"),
                          component.eqNullSafe(F.col("doc_id")).alias("kept"))


def near_copy_groups(spark: SparkSession, base: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return link_near_copies(read_input(spark, base, "documents"))
