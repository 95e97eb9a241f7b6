"""Mixing overlapping sources to target weights by minimum-cost flow.

Documents are summed up by membership pattern, the set of sources they belong to.  The flow
network over patterns and sources is small and is solved on the driver: each pattern supplies its
words once for free, a second time at a cost and a third time at a higher one (convex repetition
costs); each source takes words up to its target.  The flow says how many words each pattern
gives.  Whole passes over a pattern go to all its documents, and the rest goes to documents in
seeded order.  What large documents leave open there is filled by length: unused documents first, then
repeated ones, and at last one document beyond the need if that comes nearer to it.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.common import Stage, read_input, whole_text

#: Cost of a word's first, second and third use; its length is the most uses of a document.
REPEAT_COSTS = (0, 1, 3)
SEED = 17
#: Cells that the seeded order of a pattern is summed up in.
CELLS = 1024


def source_targets(sizes: list[int], weights: list[float], words: int, limit: float = len(REPEAT_COSTS)) -> list[float]:
    """Share out ``words`` among the sources by weight; what exceeds ``limit`` times a source's own
    size is shared out again among the others."""
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(words)
    while open_:
        total = sum(weights[i] for i in open_)
        if not total:
            break
        full = {i for i in open_ if left * weights[i] > limit * sizes[i] * total}
        if not full:
            for i in open_:
                targets[i] = left * weights[i] / total
            break
        for i in full:
            targets[i] = float(limit * sizes[i])
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def route_words(patterns: list[tuple[frozenset[int], int]], targets: list[int],
                costs: tuple[int, ...] = REPEAT_COSTS) -> list[int]:
    """Words that each pattern ``(sources, words)`` gives in the cheapest largest flow."""
    n, end = len(patterns), len(patterns) + len(targets) + 1
    arcs: list[list[int]] = []  # to, room, cost; the reverse arc is the neighbour i ^ 1
    out: list[list[int]] = [[] for _ in range(end + 1)]

    def arc(a: int, b: int, room: int, cost: int) -> None:
        for x, y, r, c in ((a, b, room, cost), (b, a, 0, -cost)):
            out[x].append(len(arcs))
            arcs.append([y, r, c])

    for p, (sources, words) in enumerate(patterns, 1):
        for cost in costs:
            arc(0, p, words, cost)
        for s in sorted(sources):
            arc(p, n + 1 + s, len(costs) * words, 0)
    for s, target in enumerate(targets):
        arc(n + 1 + s, end, target, 0)
    while True:
        far, via, queue, waiting = {0: 0}, {}, deque([0]), {0}
        while queue:
            a = queue.popleft()
            waiting.discard(a)
            for i in out[a]:
                b, room, cost = arcs[i]
                if room and far[a] + cost < far.get(b, far[a] + cost + 1):
                    far[b], via[b] = far[a] + cost, i
                    if b not in waiting:
                        waiting.add(b)
                        queue.append(b)
        if end not in far:
            break
        path, b = [], end
        while b:
            path.append(via[b])
            b = arcs[via[b] ^ 1][0]
        room = min(arcs[i][1] for i in path)
        for i in path:
            arcs[i][1] -= room
            arcs[i ^ 1][1] += room
    # What the reverse arcs back to the start could return is what has flowed.
    return [sum(arcs[i][1] for i in out[p] if arcs[i][0] == 0) for p in range(1, n + 1)]


def top_up(lengths: list[tuple[int, int, int]], need: int) -> dict[tuple[int, int], int]:
    """Further uses of documents that bring a pattern as near to ``need`` more words as single documents can.

    ``lengths`` holds ``(size, uses, documents)``, and so the result says how many uses the documents of
    each ``(size, uses)`` get together.  Those used least come first, among them the longest that fit."""
    most, more = len(REPEAT_COSTS), {(size, uses): 0 for size, uses, _ in lengths}
    longest_first = sorted(lengths, reverse=True)
    for turn in range(most):
        for size, uses, documents in longest_first:
            # A group takes part again only after all its documents have been taken.
            if size and uses <= turn and more[size, uses] == (turn - uses) * documents:
                taken = min(documents, max(0, need) // size)
                more[size, uses] += taken
                need -= taken * size
    left = [(size, uses) for size, uses, documents in lengths if size and more[size, uses] < (most - uses) * documents]
    if left and (nearest := min(left))[0] < 2 * need:
        more[nearest] += 1
    return {group: n for group, n in more.items() if n}


def _fill(rows: DataFrame, need: DataFrame) -> DataFrame:
    """Use documents once more, in seeded order, while they fit into their ``group``'s ``need``."""
    rows = rows.join(F.broadcast(need), "group", "left").withColumns({
        "fits": (F.col("size") > 0) & (F.col("size") <= F.col("need")),
        "cell": F.pmod("place", F.lit(CELLS))})
    rows = rows.withColumn("fits", F.coalesce("fits", F.lit(False)))
    cells = rows.where("fits").groupBy("group", "cell").agg(F.sum("size").alias("in_cell"))
    upto = Window.partitionBy("group").orderBy("cell")
    cells = cells.withColumn("upto", F.sum("in_cell").over(upto))
    # A row per cell, for a few groups in each pattern.
    rows = rows.join(F.broadcast(cells), ["group", "cell"], "left")
    crossed = F.col("fits") & (F.col("upto") > F.col("need")) & (F.col("upto") - F.col("in_cell") < F.col("need"))
    kept = [c for c in rows.columns if c not in ("need", "fits", "cell", "in_cell", "upto")]
    whole = rows.where(~F.coalesce(crossed, F.lit(False))).withColumn(
        "uses", F.col("uses") + F.coalesce(F.col("fits") & (F.col("upto") <= F.col("need")), F.lit(False)).cast("int"))
    # The one cell per group in which the need is met is summed up document by document.
    order = Window.partitionBy("group").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    reached = F.col("upto") - F.col("in_cell") + F.sum("size").over(order)
    partly = rows.where(crossed).withColumn("uses", F.col("uses") + (reached <= F.col("need")).cast("int"))
    return whole.select(kept).unionByName(partly.select(kept))


def mix_sources(docs: DataFrame, weight_of: dict[str | None, float] | None = None, seed: int = SEED) -> DataFrame:
    """How often each document goes into the mix.

    ``docs`` has ``doc_id``, ``text`` and ``sources``, an array of source names (NULL is a source of
    its own; a NULL or empty array belongs to NULL).  Without ``weight_of`` the sources, in code
    point order with NULL last, weigh 1, 2, 3, 1, 2, 3 and so on.  All sources together get as many
    words as there are.

    Returns ``doc_id, size, source_size, target, copies, taken``: the document's words, the words and
    the target of its first source, how often it is used (0 to 3) and the words that gives.  NULL and
    empty texts have size 0 and are used as often as their pattern's whole passes.  Repeated rows
    count separately.  The same input and seed give the same mix.
    """
    spark, stage = docs.sparkSession, Stage(docs.sparkSession, "source-mix")
    sources = F.when(F.size("sources") > 0, F.array_sort(F.array_distinct("sources"))).otherwise(
        F.array(F.lit(None).cast("string")))
    sized = stage.write(docs.select(
        "doc_id", F.coalesce(sources, F.array(F.lit(None).cast("string"))).alias("sources"),
        F.regexp_count(whole_text(), F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id").alias("place")), "sizes")
    # One row per combination of sources that occurs.
    patterns = [(list(r.sources), r.size) for r in
                sized.groupBy("sources").agg(F.sum("size").alias("size")).collect()]
    patterns.sort(key=lambda p: [(s is None, (s or "").encode("utf-32-be")) for s in p[0]])
    names = sorted({s for p, _ in patterns for s in p}, key=lambda s: (s is None, (s or "").encode("utf-32-be")))
    at = {s: i for i, s in enumerate(names)}
    sizes = [sum(n for p, n in patterns if s in p) for s in names]
    weights = [float(weight_of.get(s, 0)) if weight_of else 1.0 + i % 3 for i, s in enumerate(names)]
    targets = source_targets(sizes, weights, sum(n for _, n in patterns))
    flow = route_words([(frozenset(at[s] for s in p), n) for p, n in patterns], [round(t) for t in targets])
    plan = [(i, p, sizes[at[p[0]]], targets[at[p[0]]], f // n if n else 0, f % n if n else 0)
            for i, ((p, n), f) in enumerate(zip(patterns, flow))]
    plan = spark.createDataFrame(plan, "pattern int, sources array<string>, source_size long, target double, "
                                       "passes long, rest long")
    key = F.transform("sources", lambda s: F.struct(s.isNull(), F.coalesce(s, F.lit(""))))
    rows = sized.withColumn("key", key).join(F.broadcast(plan.withColumn("key", key).drop("sources")), "key")
    rows = rows.select("doc_id", "size", "place", "pattern", F.col("pattern").alias("group"),
                       F.col("passes").cast("int").alias("uses"))
    rows = stage.write(_fill(rows, plan.select(F.col("pattern").alias("group"), F.col("rest").alias("need"))), "filled")
    # One row per length that occurs in a pattern.
    lengths: dict[int, list[tuple[int, int, int]]] = {}
    for r in rows.groupBy("pattern", "size", "uses").count().collect():
        lengths.setdefault(r.pattern, []).append((r.size, r.uses, r["count"]))
    more = []
    for pattern, found in lengths.items():
        documents = {(size, uses): n for size, uses, n in found}
        need = flow[pattern] - sum(size * uses * n for size, uses, n in found)
        for (size, uses), n in top_up(found, need).items():
            each, some = divmod(n, documents[size, uses])
            more.append((len(more), pattern, size, uses, each, some * size))
    if more:
        more = spark.createDataFrame(more, "group int, pattern int, size long, uses int, each int, need long")
        rows = rows.drop("group").join(F.broadcast(more.drop("need")), ["pattern", "size", "uses"], "left").withColumn(
            "uses", F.col("uses") + F.coalesce("each", F.lit(0))).drop("each")
        rows = _fill(rows, more.where("need > 0").select("group", "need"))
    return rows.join(F.broadcast(plan), "pattern").select(
        "doc_id", "size", "source_size", "target", F.col("uses").cast("long").alias("copies"),
        (F.col("uses") * F.col("size")).alias("taken"))


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document the weighted mix of all sources takes."""
    return mix_sources(read_input(spark, base, "documents").withColumn("sources", F.array("source")))
