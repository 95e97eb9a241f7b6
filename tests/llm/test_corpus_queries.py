"""The jobs over whole tables, against plain versions of what they promise."""

import hashlib
import html
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from strata.llm import (exact_dedup, language_id, near_copies, nearest_vectors, page_text, personal_data, piece_codec,
                        secret_ledger, source_mix, token_files)
from tests.helpers import data_dir

BASES = ["sf0.001", "odd"]


def table(base, name):
    return pq.read_table(f"{data_dir(base)}/{name}.parquet").to_pylist()


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("base", BASES)
def test_secrets(spark, base):
    def plain(text):
        found = []
        assign = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
        for order, (name, rule, group, least) in enumerate([("assign", assign, 2, 6), ("access", "AKIA[A-Z0-9]+", 0, 20),
                                                            ("hex", "[0-9a-f]+", 0, 24)]):
            found += [(m.start(), order, name, m.end()) for m in re.finditer(rule, text) if len(m[group]) >= least]
        return Counter(f[2] for f in found), sha(",".join(f"{n}:{a}:{b}" for a, _, n, b in sorted(found)))

    found = Counter((r.doc_id, r.n_assign, r.n_access, r.n_hex, r.base_sha256) for r in secret_ledger.secret_spans(spark, data_dir(base)).collect())
    expected = Counter()
    for r in table(base, "documents"):
        counts, digest = plain(r["text"] or "")
        expected[r["doc_id"], counts["assign"], counts["access"], counts["hex"], digest] += 1
    assert found == expected


@pytest.mark.parametrize("base", BASES)
def test_personal_data(spark, base):
    expected = Counter()
    for r in table(base, "documents"):
        sure = personal_data.sure_spans(r["text"] or "")  # itself held against plain patterns in the tests of the operator
        counts = Counter(s[0] for s in sure)
        listed = ",".join(f"{personal_data.KINDS[k]}:{a}:{b}" for k, a, b in sorted(sure))
        expected[(r["doc_id"], *(counts[k] for k in range(4)), sha(listed))] += 1
    found = personal_data.personal_data_spans(spark, data_dir(base)).collect()
    assert Counter(tuple(r)[:6] for r in found) == expected
    assert all(r.spans.count(",") + bool(r.spans) >= sum(tuple(r)[1:5]) for r in found)


@pytest.mark.parametrize("base", ["sf0.001"])
def test_token_files(spark, base):
    library, start, expected = Tokenizer.from_file(tokenizer("word_bpe_49k.json")), 0, {}
    for r in sorted(table(base, "documents"), key=lambda r: r["doc_id"]):
        ids = [*library.encode(r["text"] or "", add_special_tokens=False).ids, 1]
        expected[r["doc_id"]] = start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    found = token_files.tokenized_documents(spark, data_dir(base)).collect()
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in found} == expected


def test_pieces(spark):
    library = SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    texts = {r["doc_id"]: r["text"] or "" for r in table("sf0.001", "documents")}
    for r in piece_codec.piece_ids(spark, data_dir("sf0.001")).collect():
        assert r.text_sha256 == sha(texts[r.doc_id]) and r.n_tokens == len(r.ids)
        assert r.ids == library.encode(texts[r.doc_id])


def test_near_copies(spark):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for r in table("sf0.001", "documents"):
        words = re.findall(r"[^\x20\x09-\x0D]+", (r["text"] or "").translate(lower))
        sets[r["doc_id"]] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    found = near_copies.near_copy_groups(spark, data_dir("sf0.001")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), find(i), find(i) == i) for i in ids}


@pytest.mark.parametrize("base", BASES)
def test_exact_copies(spark, base):
    groups = {}
    rows = table(base, "documents")
    bare = lambda r: re.sub(r"[\x20\x09-\x0D]", "", r["text"] or "")
    for r in rows:
        groups.setdefault(bare(r), []).append((-len(r["text"] or ""), r["doc_id"]))
    found = exact_dedup.exact_copies(spark, data_dir(base)).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == Counter(
        (r["doc_id"], min(groups[bare(r)])[1], len(groups[bare(r)]), sha(bare(r))) for r in rows)


def test_languages(spark):
    names = {r["doc_id"]: r["lang"] for r in table("sf0.01", "documents")}
    found = language_id.document_languages(spark, data_dir("sf0.01")).collect()
    assert len(found) == len(names)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in found)
    unseen = [r.lang_pred == names[r.doc_id] for r in found if r.held_out and names[r.doc_id] and r.lang_pred != "und"]
    assert np.mean(unseen) > 0.98


def test_neighbours(spark):
    rows = {r["vec_id"]: np.array(r["embedding"], float) for r in table("sf0.01", "embeddings")}
    ids, x = np.array(list(rows)), np.stack(list(rows.values()))
    found = {}
    for r in nearest_vectors.nearest_embeddings(spark, data_dir("sf0.01")).collect():
        assert r.score == pytest.approx(np.linalg.norm(rows[r.query_id] - rows[r.vec_id]))
        found.setdefault(r.query_id, set()).add(r.vec_id)
    assert set(found) == {i for i in rows if i % 100 == 0}
    hits = [len(own & set(ids[np.lexsort((ids, ((x - rows[q]) ** 2).sum(axis=1)))][1:11].tolist())) for q, own in found.items()]
    assert np.mean(hits) >= 9


@pytest.mark.parametrize("base", BASES)
def test_source_mix(spark, base):
    sizes, rows = Counter(), table(base, "documents")
    words = lambda r: len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or ""))
    for r in rows:
        sizes[r["source"]] += words(r)
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: 1 + i % 3 for i, s in enumerate(order)}
    share = sum(sizes.values()) / sum(weights.values())
    taken, found = Counter(), source_mix.mixed_documents(spark, data_dir(base)).collect()
    assert len(found) == len(rows)
    source = {r["doc_id"]: r["source"] for r in rows}
    for r in found:
        taken[source[r.doc_id]] += r.taken
        assert r.taken <= 3 * r.size and r.taken % max(r.size, 1) == 0
        if base != "odd":  # repeated ids there belong to several sources
            assert (r.source_size, r.target) == (sizes[source[r.doc_id]], pytest.approx(weights[source[r.doc_id]] * share))
    if base != "odd":
        assert all(abs(taken[s] - weights[s] * share) < 0.05 * weights[s] * share for s in order)


def test_page_texts(spark):
    """On pages whose article is marked as such, the text is what stands in that element."""
    def plain(page):
        inside = re.search(r"<article[^>]*>(.*?)(</article>|<footer|$)", page, re.DOTALL)[1]
        inside = re.sub(r"<!--.*?-->|<(script|style|aside|form|nav)[^>]*>.*?</\1>", "", inside, flags=re.DOTALL)
        lines = re.split(r"</?(?:p|h\d|div|ul|li|section|table|tr|td|blockquote)[^>]*>", re.sub("<br[^>]*>", " ", inside))
        return "\n".join(t for line in lines if (t := " ".join(html.unescape(re.sub("<[^>]+>", "", line)).split())))

    pages = {r["page_id"]: r["html"] or "" for r in table("sf0.01", "pages")}
    found = {r.page_id: r for r in page_text.page_texts(spark, data_dir("sf0.01")).collect()}
    assert set(found) == set(pages) and all(r.n_chars == len(r.text) for r in found.values())
    marked = [i for i, page in pages.items() if "<article" in page]
    assert len(marked) > 20 and [found[i].text for i in marked] == [plain(pages[i]) for i in marked]


def test_pipeline(spark):
    found = corpus_pipeline.run(spark, data_dir("sf0.001"))
    library = SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    texts = {sha(r["text"]) for r in table("sf0.001", "documents") if r["text"]}
    rows = found.collect()
    assert len(rows) > 50 and all(r.text_sha256 in texts and sha(library.decode(r.ids)) == r.text_sha256 for r in rows)
