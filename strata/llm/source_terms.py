"""How the sources of a language differ in their words.

Counting is the heavy part: every word of every text.  It works on the bytes of whole Arrow columns
with numpy.  A word of up to 8 bytes fits into one 64-bit integer and one of up to 16 into two, so
such words are radix-sorted as numbers and runs of equal ones are counted.  Longer words are sorted
as bytes, one length at a time.  Spark adds up the counts and compares the sources.

Shares are integers in billionths, rounded down, so results do not depend on the order of sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.common import Stage, read_input

#: Words in fewer documents of a language are left out.
MIN_DOCUMENTS = 10
TOP_TERMS = 10
#: Bytes of text that are sorted at once; longer documents are cut between words.
SLICE_BYTES = 8 << 20
#: Shares (words times sources) that one task compares, and how many at least for each pair of sources.
CELLS = 100_000
CELLS_PER_PAIR = 10

_COUNTS = "lang string, source string, term string, count long, docs long"


def _radix_order(order: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """``order``, stably sorted by ``keys``, 16 bits at a time from the lowest."""
    for shift in range(0, keys.dtype.itemsize * 8, 16):
        digits = (keys >> keys.dtype.type(shift)).astype(np.uint16)
        if len(digits) and digits.min() != digits.max():
            order = order[np.argsort(digits[order], kind="stable")]
    return order


def _packed(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Up to 8 bytes from each start as one big-endian integer, zero behind the end.  No word holds a zero byte."""
    words = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))[starts].astype(np.uint64)
    spare = (8 * (8 - np.clip(lengths, 0, 8))).astype(np.uint64)
    return np.where(lengths > 0, words >> np.minimum(spare, 63) << np.minimum(spare, 63), 0).astype(np.uint64)


def _sorted_buckets(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, doc: np.ndarray):
    """Per bucket of lengths: the words' indexes sorted by bytes, then ``doc``, and where a new word begins."""
    for low, high in ((0, 8), (8, 16)):
        chosen = np.flatnonzero((lengths > low) & (lengths <= high))
        if len(chosen):
            at, size = starts[chosen], lengths[chosen]
            keys = [_packed(data, at + skip, size - skip) for skip in range(0, high, 8)]
            order = _radix_order(np.arange(len(chosen)), doc[chosen])
            for key in reversed(keys):
                order = _radix_order(order, key)
            new = np.zeros(len(order), bool)
            for key in keys:
                new[1:] |= np.diff(key[order]) != 0
            yield chosen[order], new
    long = np.flatnonzero(lengths > 16)
    long = long[np.argsort(lengths[long], kind="stable")]
    for chosen in np.split(long, np.flatnonzero(np.diff(lengths[long])) + 1):
        if len(chosen):
            size = int(lengths[chosen[0]])
            chosen = _radix_order(chosen, doc)
            terms = data[starts[chosen][:, None] + np.arange(size)].view(f"S{size}").ravel()
            order = np.argsort(terms, kind="stable")
            yield chosen[order], np.append(False, terms[order][1:] != terms[order][:-1])


def _strings(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    ends = np.cumsum(lengths)
    at = np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)
    offsets = np.append(0, ends).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[at]))


def count_terms(data: np.ndarray, bounds: np.ndarray, group: np.ndarray) -> pa.Table:
    """Words of the documents ``data[bounds[i]:bounds[i + 1]]``: ``group, term, count, docs``.

    Words are runs of Latin letters A-Z and of characters beyond ASCII, with A-Z in lower case.
    ``data`` is UTF-8, where all bytes of the latter are above 127.
    """
    data = np.append(data, np.zeros(16, np.uint8))
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    inside = ((data >= 97) & (data <= 122)) | (data >= 128)
    before = np.append(False, inside[:-1])
    before[bounds] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.append(inside[1:], False)
    after[bounds[bounds > 0] - 1] = False
    lengths = np.flatnonzero(inside & ~after) + 1 - starts

    # Documents are numbered so that those of one group follow each other.
    by_group = np.argsort(group, kind="stable")
    rank = np.empty(len(group), np.uint32)
    rank[by_group] = np.arange(len(group), dtype=np.uint32)
    doc = rank[np.searchsorted(bounds, starts, side="right") - 1]
    found = []
    for order, new_term in _sorted_buckets(data, starts, lengths, doc):
        ranked = doc[order]
        owner = group[by_group[ranked]]
        new_doc = new_term | np.append(True, np.diff(ranked) != 0)
        heads = np.flatnonzero(new_term | np.append(True, np.diff(owner) != 0))
        found.append(pa.table({
            "group": owner[heads], "term": _strings(data, starts[order[heads]], lengths[order[heads]]),
            "count": np.diff(np.append(heads, len(order))), "docs": np.add.reduceat(new_doc.astype(np.int64), heads)}))
    empty = pa.schema([("group", pa.int64()), ("term", pa.large_string()), ("count", pa.int64()), ("docs", pa.int64())])
    return pa.concat_tables([empty.empty_table(), *found])


def _count_long(data: np.ndarray, group: int) -> pa.Table:
    """One document, a slice at a time."""
    parts, at = [], 0
    while at < len(data):
        end = min(at + SLICE_BYTES, len(data))
        while end < len(data):
            ahead = data[end:end + SLICE_BYTES]
            letters = (ahead >= 128) | ((ahead | 32) >= 97) & ((ahead | 32) <= 122)
            step = int(np.argmin(letters))
            end += len(ahead) if letters[step] else step
            if not letters[step]:
                break
        parts.append(count_terms(data[at:end], np.array([0, end - at]), np.array([group])))
        at = end
    total = pa.concat_tables(parts).group_by("term").aggregate([("count", "sum")])
    ones = np.ones(len(total), np.int64)
    return pa.table({"group": ones * group, "term": total["term"], "count": total["count_sum"], "docs": ones})


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text = batch.column("text").cast(pa.large_string())
        if not len(text):
            continue
        names = pa.table({"lang": batch.column("lang"), "source": batch.column("source")})
        groups = names.group_by(["lang", "source"]).aggregate([])
        numbered = groups.append_column("group", pa.array(np.arange(len(groups))))
        names = names.append_column("row", pa.array(np.arange(len(names))))
        group = names.join(numbered, ["lang", "source"]).sort_by("row")["group"].to_numpy()
        bounds = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text) + 1]
        data = np.frombuffer(text.buffers()[2] or b"", np.uint8)
        first = 0
        while first < len(text):
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + SLICE_BYTES, side="right")) - 1)
            part = data[bounds[first]:bounds[last]]
            if len(part) > SLICE_BYTES:
                counted = _count_long(part, int(group[first]))
            else:
                counted = count_terms(part, bounds[first:last + 1] - bounds[first], group[first:last])
            owner = groups.take(counted["group"])
            for out in pa.table([owner["lang"], owner["source"], counted["term"].cast(pa.string()), counted["count"],
                                 counted["docs"]], ["lang", "source", "term", "count", "docs"]).to_batches():
                yield out
            first = last


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, count, docs``: how often, and in how many documents, a source uses a word."""
    named = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    return named.mapInArrow(_count_batches, _COUNTS).groupBy("lang", "source", "term").agg(
        F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a word in billionths, at least one.  Decimals hold the product at any corpus size."""
    scaled = (count + 2).cast("decimal(19,0)") * F.lit(Decimal(10**9))
    return F.call_function("div", scaled, F.nullif(total + 2 * terms, F.lit(0))) + 1


def _distances(rows: pd.DataFrame) -> pd.DataFrame:
    """For some words of a language, the summed distance of every two sources.

    A row without ``term`` holds a source's share of words that it never uses.
    """
    unused = rows[rows["term"].isna()].sort_values("source")
    used = rows[rows["term"].notna()]
    sources, shares = unused["source"].to_numpy(), unused["share"].fillna(0).to_numpy(np.int64)
    term, terms = pd.factorize(used["term"])
    table = np.tile(shares, (len(terms), 1))
    table[term, np.searchsorted(sources, used["source"].to_numpy())] = used["share"].to_numpy(np.int64)
    found = []
    for i in range(len(sources) - 1):
        one, others = table[:, i:i + 1], table[:, i + 1:]
        value = ((one - others) ** 2 // (one + others)).sum(axis=0)
        found.append(pd.DataFrame({"source": sources[i], "item": sources[i + 1:], "value": value}))
    empty = pd.DataFrame({"source": [], "item": [], "value": np.empty(0, np.int64)})
    return pd.concat([empty, *found]).assign(lang=rows["lang"].iloc[0])[["lang", "source", "item", "value"]]


def compare_sources(docs: DataFrame) -> DataFrame:
    """How far the sources of each language lie apart, and which words set each one apart.

    Returns ``lang, source, part, item, value, rank``.  Part ``pair`` has a row for every other source
    of the language, the most different first.  Part ``term`` has the :data:`TOP_TERMS` words that the
    source uses more than its language does.  Values are triangular discrimination in billionths, over
    words in at least :data:`MIN_DOCUMENTS` documents of the language; ties go by ``item`` in byte order.
    NULL in ``lang``, ``source`` or ``text`` counts as empty.  Sources without words are compared too;
    repeated rows count each time; other columns are ignored; an empty table gives no rows.
    """
    stage = Stage(docs.sparkSession, "source-terms")
    counts = stage.write(term_counts(docs), "counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("count").alias("all_count"), F.sum("docs").alias("docs"))
    kept = stage.write(kept.where(F.col("docs") >= MIN_DOCUMENTS).drop("docs"), "kept")
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("all_count").alias("all_total"))
    used = stage.write(counts.join(kept, ["lang", "term"]).drop("docs"), "used")

    sources = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")))
    totals = used.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    sources = sources.distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    sources = stage.write(sources.fillna(0, ["total", "terms", "all_total"]), "sources")

    shares = used.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", _share(F.col("count"), F.col("total"), F.col("terms")).alias("share"),
        _share(F.col("all_count"), F.col("all_total"), F.col("terms")).alias("usual"))
    shares = stage.write(shares, "shares")

    # Words are dealt over blocks, so that a task holds a bounded table of shares.
    many = F.count("*")
    cells = F.greatest(F.lit(CELLS), CELLS_PER_PAIR * many * many)
    sizes = sources.groupBy("lang").agg((F.first("terms") * many / cells).cast("long").alias("last"))
    unused = sources.join(sizes, "lang").select(
        "lang", F.explode(F.sequence(F.lit(0), "last")).alias("block"), "source", F.lit(None).cast("string").alias("term"),
        _share(F.lit(0), F.col("total"), F.col("terms")).alias("share"))
    block = F.pmod(F.xxhash64("term"), F.col("last") + 1)
    tables = unused.unionByName(shares.join(sizes, "lang").select("lang", block.alias("block"), "source", "term", "share"))
    half = tables.groupBy("lang", "block").applyInPandas(
        _distances, "lang string, source string, item string, value long")
    half = half.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    half = stage.write(half, "pairs")
    pairs = half.unionByName(half.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))

    share, usual = F.col("share"), F.col("usual")
    apart = F.call_function("div", (share - usual) * (share - usual), share + usual)
    terms = shares.where(share > usual).select("lang", "source", F.col("term").alias("item"), apart.alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows, part: rows.withColumn("part", F.lit(part)).withColumn("rank", F.row_number().over(order))
    return ranked(pairs, "pair").unionByName(ranked(terms, "term").where(F.col("rank") <= TOP_TERMS)).select(
        "lang", "source", "part", "item", "value", "rank")


def source_differences(spark: SparkSession, base: str) -> DataFrame:
    """Compare the sources of all documents, language by language."""
    return compare_sources(read_input(spark, base, "documents"))
