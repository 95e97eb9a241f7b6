"""Personal data by weak supervision.

Certain patterns (e-mail and IP addresses, card and phone numbers) are always reported.  Looser ones
find candidates: written-out addresses such as ``name [at] site.org`` and phone numbers without a
country code.  Three labelers vote on every candidate and every certain span: the strict pattern, a
gazetteer of top-level domains and country codes, and the words around it.  Expectation-maximisation
over the counts of vote patterns estimates how reliable each labeler is and how likely each pattern
of votes is to mean personal data.  Those likelihoods train the final span classifier, a logistic
regression on the span's own features, which decides on the candidates.

Votes and features are small codes, so what reaches the driver is one row per combination that occurs.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import Stage, read_input, whole_text

KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

_LOOSE_PHONE = re.compile(r"(?<![0-9+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9.-])")
_WRITTEN_AT = re.compile(r" ?(?:\[at\]|\(at\)) ?")
_WRITTEN_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?: ?(?:\.|\[dot\]|\(dot\)) ?[A-Za-z0-9-]+)+")

#: Gazetteer.  Top-level domains: the two-letter ones of countries, and the common general ones.
TOP_LEVEL_DOMAIN = re.compile(r"[a-z]{2}|com|org|net|edu|gov|mil|int|info|biz|name|pro|app|dev|online|shop|site|xyz")
#: Calling codes in use: one digit, two digits, and the ranges of those with three.
CALLING_CODE = re.compile(r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|"
                          r"2[1-69]\d|3[578]\d|42\d|5[09]\d|6[789]\d|8[058]\d|9[67]\d|99[2-68]")
#: National numbers: with the prefix 0 that most countries use, or area code and exchange of North America,
#: which both start at 2 and do not end in 11.
NATIONAL_NUMBER = re.compile(r"0[1-9]\d{8}|[2-9](?!11)[0-8]\d[2-9](?!11)\d{6}")
_NEAR = re.compile(r"\b(?:e-?mail|mail|contact|write|call|phone|tel|mobile|fax|reach|card|visa|pay|ip|address|host|"
                   r"login|kontakt|telefon|adresse|correo|llame|courriel|appelez)\b", re.IGNORECASE)
CONTEXT_CHARS = 40

_SPAN = "array<struct<kind: int, start: long, stop: long, sure: boolean, votes: int, features: int>>"
FEATURES = 10


def _luhn(digits: str) -> bool:
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(twice) + sum(map(int, digits[::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def sure_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, stop)`` of the certain patterns, by kind and start."""
    found = [(0, a, b) for a, b in _emails(text)]
    found += [(1, m.start(), m.end()) for m in _IP.finditer(text)
              if all(len(p) < 4 and int(p or 0) < 256 for p in (part.lstrip("0") for part in m[0].split(".")))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and _luhn(digits):
                found.append((2, m.start(), m.end()))
    found += [(3, m.start(), m.end()) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def _candidates(text: str, sure: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    found = [(3, m.start(), m.end()) for m in _LOOSE_PHONE.finditer(text)]
    for m in _WRITTEN_AT.finditer(text):
        start = m.start()
        while start and text[start - 1] in _LOCAL:
            start -= 1
        domain = _WRITTEN_DOMAIN.match(text, m.end())
        if domain and start < m.start():
            found.append((0, start, domain.end()))
    ordered = sorted((a, b) for _, a, b in sure)
    starts, reach = [a for a, _ in ordered], list(accumulate((b for _, b in ordered), max))
    before = lambda stop: bisect_left(starts, stop)
    return [c for c in found if not before(c[2]) or reach[before(c[2]) - 1] <= c[1]]


def _describe(text: str, kind: int, start: int, stop: int, sure: bool) -> tuple[int, int]:
    """Votes (pattern, gazetteer, context; one bit each) and features (one bit each) of a span."""
    span = text[start:stop]
    digits = "".join(filter(str.isdigit, span))
    if kind == 0:
        known = TOP_LEVEL_DOMAIN.fullmatch(span.rsplit(".", 1)[-1].strip().lower())
    else:
        known = kind == 3 and (CALLING_CODE.match(digits) if span[0] == "+" else NATIONAL_NUMBER.fullmatch(digits))
    near = bool(_NEAR.search(text, max(0, start - CONTEXT_CHARS), start))
    bits = [kind == k for k in range(4)] + [
        "(" in span or "[" in span, span.count("-") + span.count(".") > 1, " " in span, len(digits) >= 10,
        stop < len(text) and text[stop].isalnum(), start > 0 and not text[start - 1].isspace()]
    return sure | bool(known) << 1 | near << 2, sum(b << i for i, b in enumerate(bits))


def _annotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ("kind", "start", "stop", "sure", "votes", "features")
    kind = pa.list_(pa.struct(list(zip(names, (pa.int32(), pa.int64(), pa.int64(), pa.bool_(), pa.int32(), pa.int32())))))
    for batch in batches:
        rows = []
        for value in batch.column("text"):
            text = value.as_py()
            sure = sure_spans(text)
            spans = [(*s, True) for s in sure] + [(*s, False) for s in _candidates(text, sure)]
            rows.append([dict(zip(names, (*s, *_describe(text, *s)))) for s in spans])
        yield pa.record_batch([batch.column("doc_id"), pa.array(rows, kind)], ["doc_id", "found"])


def estimate_reliability(votes: np.ndarray, counts: np.ndarray, labelers: int = 3, steps: int = 50) -> np.ndarray:
    """The chance that each vote pattern means personal data, by expectation-maximisation.

    ``votes`` holds bit codes and ``counts`` how often each occurs.  Each labeler has its own rates
    of voting for true and for false spans, smoothed by one span each."""
    cast = (votes[:, None] >> np.arange(labelers)) & 1
    truth = cast.mean(axis=1)
    for _ in range(steps):
        rates = [((w * counts) @ cast + 1) / ((w * counts).sum() + 2) for w in (truth, 1 - truth)]
        share = ((truth * counts).sum() + 1) / (counts.sum() + 2)
        odds = [np.log(s) + (cast * np.log(r) + (1 - cast) * np.log(1 - r)).sum(axis=1)
                for s, r in zip((share, 1 - share), rates)]
        truth = 1 / (1 + np.exp(np.clip(odds[1] - odds[0], -50, 50)))
    return truth


def train_classifier(features: np.ndarray, truth: np.ndarray, counts: np.ndarray, steps: int = 300) -> np.ndarray:
    """Weights of a logistic regression on feature bits, with soft labels and a small penalty."""
    x = np.column_stack([(features[:, None] >> np.arange(FEATURES)) & 1, np.ones(len(features))]).astype(float)
    w, share = np.zeros(x.shape[1]), counts / counts.sum()
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ w))
        curve = (x * (share * p * (1 - p) + 1e-9)[:, None]).T @ x + 1e-3 * np.eye(len(w))
        step = np.linalg.solve(curve, x.T @ (share * (truth - p)) - 1e-3 * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, found``, the spans by kind and start.

    A span is ``(kind, start, stop, sure, votes, features)``, in code points with the end exclusive;
    ``sure`` tells the certain patterns from what the classifier added.  NULL text counts as empty;
    NULL and repeated ``doc_id`` are passed through; other columns are ignored.
    """
    stage = Stage(docs.sparkSession, "personal-data")
    spans = stage.write(docs.select("doc_id", whole_text().alias("text")).mapInArrow(
        _annotate, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, found {_SPAN}"), "spans")
    codes = spans.select(F.explode("found").alias("s")).groupBy("s.votes", "s.features").count().collect()
    accepted: list[int] = []
    if codes:
        votes, features, counts = (np.array([r[i] for r in codes]) for i in range(3))
        weights = train_classifier(features, estimate_reliability(votes, counts), counts)
        bits = (features[:, None] >> np.arange(FEATURES)) & 1
        accepted = sorted({int(f) for f, s in zip(features, bits @ weights[:-1] + weights[-1]) if s > 0})
    chosen = F.array(*map(F.lit, accepted)) if accepted else F.array().cast("array<int>")
    return spans.select("doc_id", F.array_sort(F.filter(
        "found", lambda s: s["sure"] | F.array_contains(chosen, s["features"]))).alias("found"))


def personal_data_spans(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document: counts of the certain kinds, all spans, and a digest."""
    names = F.array(*map(F.lit, KINDS))
    listed = lambda items: F.array_join(F.transform(items, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["stop"])), ",")
    sure = F.filter("found", lambda s: s["sure"])
    count = lambda kind: F.size(F.filter("found", lambda s: s["sure"] & (s["kind"] == kind))).cast("long")
    return find_personal_data(read_input(spark, base, "documents")).select(
        "doc_id", *(count(i).alias(f"n_{k}") for i, k in enumerate(KINDS)),
        F.sha2(listed(sure), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
