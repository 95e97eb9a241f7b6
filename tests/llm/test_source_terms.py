"""Differences between sources on made-up texts, against plain counting in Python integers."""

import re
from collections import Counter, defaultdict

import pytest

from strata.llm import source_terms
from strata.llm.source_terms import compare_sources

SCHEMA = "doc_id long, lang string, source string, text string, term string, count int"
WORDS = ["a", "bb", "eightcha", "ninechars", "sixteencharacter", "seventeencharact", "seventeencharacte", "ÉCLAIR", "éclair",
         "漢字漢字漢字漢字", "ß", "x" * 40, "y" * 40, "x" * 300, "don't", "Zebra", "zebra"]
# Made-up documents; the digits and signs between the words must not count.
ROWS = [(i, "en" if i % 3 else None, [None, "s1", "s2", "s3"][i % 4],
         " 7;".join(WORDS[(i * k) % len(WORDS)] for k in range(1, 4 + i % 9)), "t", 1) for i in range(90)]
ROWS += [(200, "fr", "only", "un deux", "t", 1), (201, "en", "silent", None, "t", 1), (202, "fr", "other", "", "t", 1), ROWS[5]]


def brute(rows, least, top):
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, lang, source, text, *_ in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in terms]
        groups.add((lang, source))
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    found = set()
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in docs[lang].items() if n >= least]
        mine = sorted(s for g, s in groups if g == lang)

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        whole = shares(sum((counts[lang, s] for s in mine), Counter()))
        by_source = {s: shares(counts[lang, s]) for s in mine}
        apart = lambda p, q: (p - q) ** 2 // (p + q)
        for s in mine:
            p = by_source[s]
            pairs = [(-sum(apart(p[t], by_source[o][t]) for t in kept), o.encode()) for o in mine if o != s]
            terms = [(-apart(p[t], whole[t]), t.encode()) for t in kept if counts[lang, s][t] and p[t] > whole[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found |= {(lang, s, part, item.decode(), -value, k) for k, (value, item) in enumerate(ranked, 1)}
    return found


@pytest.mark.parametrize("cells", [source_terms.CELLS, 7])
def test_differences_equal_plain_counting(spark, monkeypatch, cells):
    monkeypatch.setattr(source_terms, "CELLS", cells)
    monkeypatch.setattr(source_terms, "CELLS_PER_PAIR", 1 if cells == 7 else 10)
    docs = spark.createDataFrame(ROWS, SCHEMA)
    found = [tuple(r) for r in compare_sources(docs).collect()]
    assert len(found) == len(set(found)) and set(found) == brute(ROWS, source_terms.MIN_DOCUMENTS, source_terms.TOP_TERMS)


def test_long_documents_are_counted_in_slices(monkeypatch):
    import numpy as np

    data = np.frombuffer(" ".join(WORDS * 9).encode(), np.uint8)
    whole = source_terms.count_terms(data, np.array([0, len(data)]), np.array([0]))
    for size in (1, 50, 333):
        monkeypatch.setattr(source_terms, "SLICE_BYTES", size)
        key = lambda row: row["term"]
        assert sorted(source_terms._count_long(data, 0).to_pylist(), key=key) == sorted(whole.to_pylist(), key=key)


def test_an_empty_table_has_no_differences(spark):
    assert compare_sources(spark.createDataFrame([], SCHEMA)).count() == 0
