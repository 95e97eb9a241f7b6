"""The corpus operators on small made-up rows, against brute force, round trips and odd input."""

import hashlib
import os
import re
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from strata.llm import (exact_dedup, language_id, near_copies, nearest_vectors, page_text, personal_data, piece_codec,
                        secret_ledger, source_mix, token_files, word_ids)
from strata.llm.common import Stage
from strata.sources.storage import Workspace

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, name string, size long, kept boolean"
WORDS = "the quick brown fox jumps over a lazy dog while seven wizards brew fine tea near cold rivers".split()
LONG = " ".join(WORDS[(i * i + i // 7) % len(WORDS)] + str(i % 97) for i in range(12_000))
# Made-up texts; the keys, numbers and addresses belong to nobody.
TEXTS = [
    None, "", "  \n ", "one two", "One  TWO", LONG, LONG.replace("fox", "cat", 2), LONG + " ", " ".join(WORDS * 5),
    " ".join(WORDS * 5 + ["end"]), "secret: token=abcdef12 password=abc token=abcdefgh", "AKIA" + "Z9" * 9, "0" * 30 + " x",
    "mail ann.lee@mail.example.com or +1 (017) 555-7713, host 10.2.3.4, card 4111 1111 1111 1111",
    "write to bob [at] site.org or call 017-555-7713", "don't stop, it's ▁odd▁ <|endoftext|> \x00 漢字 🙂 wałek,", "12345 !!!",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "ab"[i % 2] if i % 5 else None, None, "x", 1, False) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[8]], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def model_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_exact_copies_match_brute_force(docs, empty):
    groups = {}
    for i, t in [*enumerate(TEXTS), (8, TEXTS[8])]:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", "", t or ""), []).append((-len(t or ""), i))
    for block in (3000, exact_dedup.BLOCK_CHARS):
        found = by_id(exact_dedup.find_copies(docs, block))
        for text, members in groups.items():
            for _, i in members:
                assert (found[i].keep_id, found[i].group_size, found[i].text_sha256) == (
                    min(members)[1], len(members), hashlib.sha256(text.encode()).hexdigest())
    assert exact_dedup.find_copies(empty).count() == 0


def test_near_copies_match_brute_force(docs, empty):
    def runs(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [runs(t) for t in TEXTS]
    root = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    root[a] = min(root[a], root[b])
    found = by_id(near_copies.link_near_copies(docs))
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {
        i: (len(s), root[i]) for i, s in enumerate(sets)}
    assert near_copies.link_near_copies(empty).count() == 0


def test_links_to_outlying_members_of_a_large_bucket_are_found():
    # A made-up bucket: 2 is like 1 only, and 1 alone among the others is far from their common text.
    base = [f"w{i}" for i in range(200)]
    outlier = base[:170] + [f"x{i}" for i in range(30)]
    beyond = outlier[20:] + [f"y{i}" for i in range(12)]
    texts = [base, outlier, beyond, *([*base, f"z{i}"] for i in range(20)), ["other", "words"]]
    rows = pd.DataFrame([(i, 0, " ".join(t), False) for i, t in enumerate(texts)], columns=["doc_id", "label", "text", "asks"])
    rows.loc[[2, 23], "label"] = [2, 23]
    asking = rows.loc[[2, 23]].assign(asks=True)
    found = near_copies._settle(pd.concat([rows, asking]))
    assert found.to_numpy().tolist() == [[2, 1]]
    assert near_copies._settle(rows).empty and near_copies._settle(asking).empty


def test_token_files_give_back_the_ids(spark, docs, empty):
    from tokenizers import Tokenizer

    path = model_path("word_bpe_49k.json")
    tokenizer, json_text = Tokenizer.from_file(path), open(path, encoding="utf-8").read()
    stage = Stage(spark, "test-tokens")
    files = stage.write(token_files.write_sequences(docs.dropDuplicates(["doc_id"]), stage.folder("s"), json_text, 64), "f")
    found, start, stream = by_id(token_files.read_documents(files)), 0, []
    for i, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [token_files.END_ID]
        assert tuple(found[i]) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
        stream += ids
    first = files.orderBy("part").first()
    ids, mask = token_files.open_sequences(first.path)[0]
    assert ids[:mask.true_count].tolist() == stream[:min(64, first.n_tokens)] and not ids.flags.owndata
    none = stage.write(token_files.write_sequences(empty, stage.folder("none"), json_text), "n")
    assert token_files.read_documents(none).count() == 0


def test_ledger_scans_each_content_and_rule_version_once(spark, docs, empty):
    ledger = Workspace(spark, Stage(spark, "test-ledger").root)
    assert secret_ledger.find_secrets(empty, ledger).count() == 0
    found = by_id(secret_ledger.find_secrets(docs, ledger))
    spans = lambda i: [(s.name, s.start, s.stop) for s in found[i].found or ()]
    assert spans(10) == [("assign", 0, 22), ("assign", 36, 50)]
    assert spans(11) == [("access", 0, 22)] and spans(12) == [("hex", 0, 30)] and found[0].found is None
    size = ledger.read("ledger").count()
    secret_ledger.find_secrets(docs, ledger)
    assert ledger.read("ledger").count() == size == len({t or "" for t in TEXTS})
    newer = (secret_ledger.Rule("hex", 2, "[0-9a-f]{40,}"), *secret_ledger.RULES[:2])
    found = by_id(secret_ledger.find_secrets(docs, ledger, newer))
    assert found[12].found is None and spans(11) == [("access", 0, 22)]


def test_personal_data_spans(docs, empty):
    found = by_id(personal_data.find_personal_data(docs))
    text = TEXTS[13]
    assert [text[s.start:s.stop] for s in found[13].found if s.sure] == [
        "ann.lee@mail.example.com", "10.2.3.4", "4111 1111 1111 1111", "+1 (017) 555-7713"]
    assert not any(found[i].found for i in (0, 1, 3, 5))
    assert personal_data.find_personal_data(empty).count() == 0


def test_source_mix_meets_its_targets(spark, empty):
    rows = [(i, "w " * (1 + i * 7 % 40), [None if i % 5 == 0 else "ab"[i % 2]] if i % 11 else ["a", "b"]) for i in range(600)]
    docs = spark.createDataFrame([*rows, (600, None, None), (601, "", [])], "doc_id long, text string, sources array<string>")
    mix = source_mix.mix_sources(docs).cache()
    total = mix.agg(F.sum("size"), F.sum("taken")).first()
    assert abs(total[1] - total[0]) <= 0.01 * total[0] and mix.where("taken > 3 * size").count() == 0
    assert mix.count() == 602 and sorted(mix.collect()) == sorted(source_mix.mix_sources(docs).collect())
    assert source_mix.source_targets([10, 100, 100], [8, 1, 1], 210) == [30.0, 90.0, 90.0]
    assert source_mix.route_words([(frozenset({0}), 10), (frozenset({0, 1}), 10)], [10, 10]) == [10, 10]
    assert sum(source_mix.route_words([(frozenset({0}), 10), (frozenset({0, 1}), 10)], [15, 10])) == 25
    assert source_mix.mix_sources(empty.withColumn("sources", F.array("source"))).count() == 0


def test_source_mix_repeats_documents_and_passes_a_target_where_that_is_nearer(spark):
    def taken(sizes, words):
        rows = [(i, "w " * n, [s]) for i, (s, n) in enumerate(sizes)]
        mix = source_mix.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, sources array<string>"), words)
        return {r.doc_id: r.copies for r in mix.collect()}

    # One document too long for the target of 600 words, and 30 of 10 words that must be used twice.
    found = taken([("a", 700), *[("a", 10)] * 30, ("b", 200)], {"a": 1, "b": 1})
    assert found == {0: 0, **dict.fromkeys(range(1, 31), 2), 31: 3}
    # Targets of 600 and 400 words for single documents of 1,000 words, of which one is nearer when taken.
    assert source_mix.top_up([(1000, 0, 1)], 600) == {(1000, 0): 1} and source_mix.top_up([(1000, 0, 1)], 400) == {}
    assert source_mix.top_up([(7, 1, 2), (5, 0, 3), (90, 0, 1)], 36) == {(5, 0): 4, (7, 1): 2}
    assert taken([("a", 100), ("b", 60)], {"a": 3, "b": 5}) == {0: 1, 1: 2}


@pytest.mark.parametrize("chunk", [piece_codec.CHUNK_CHARS, 700, 5])
def test_piece_ids_are_those_of_the_library_however_texts_are_cut(docs, empty, chunk):
    library = SentencePieceProcessor(model_file=model_path("piece_bpe_32k.model"))
    pieces = piece_codec.Pieces.load(model_path("piece_bpe_32k.model"))
    rows = docs if chunk > 5 else docs.where("coalesce(length(text), 0) < 2000")
    encoded = piece_codec.encode_texts(rows, pieces, chunk)
    assert encoded.count() == rows.count()
    found = by_id(piece_codec.decode_ids(encoded, pieces))
    for i, row in found.items():
        assert row.text == (TEXTS[i] or "")
        if piece_codec.MARK not in row.text:  # the library turns this sign into a space
            assert list(row.ids) == library.encode(row.text)
    assert piece_codec.encode_texts(empty, pieces, chunk).count() == 0


def test_one_endless_word_is_cut_between_pieces(spark):
    library = SentencePieceProcessor(model_file=model_path("piece_bpe_32k.model"))
    pieces = piece_codec.Pieces.load(model_path("piece_bpe_32k.model"))
    text = hashlib.sha512(b"made up").hexdigest() * 40 + "a" * 500 + " " * 300
    row, = piece_codec.encode_texts(spark.createDataFrame([(1, text)], "doc_id long, text string"), pieces, 333).collect()
    assert list(row.ids) == library.encode(text)


def test_languages_of_held_out_and_odd_texts(spark, docs, empty):
    known = {"en": "the house and the river were quiet this morning", "de": "das haus und der fluss waren heute morgen ruhig",
             "fr": "la maison et la rivière étaient calmes ce matin"}
    rng = np.random.default_rng(1)
    mixed = [(i, " ".join(rng.permutation(known[k].split() * 4)), k) for i, k in enumerate(list(known) * 30)]
    model = language_id.train(spark.createDataFrame(mixed, "doc_id long, text string, lang string"), F.lit(True))
    labels, shares = language_id.label_texts([*known.values(), None, "", "123 !!", known["en"] + " " + known["de"][:20]], model)
    assert labels == ["en", "de", "fr", "und", "und", "und", "en"] and shares[0] > 0.9 and shares[3] == 0
    assert language_id.identify(docs, model).count() == len(TEXTS) + 1
    nothing = language_id.train(empty, F.lit(True))
    assert {r.lang_pred for r in language_id.identify(docs, nothing).collect()} == {"und"}


def test_all_letters_of_texts_without_spaces_are_read():
    # Made-up strings of letters from two alphabets.
    rng = np.random.default_rng(4)
    write = lambda letters, n: "".join(rng.choice(list(letters), n))
    one, two = "天地人山水火木金土日月年", "あいうえおかきくけこさし"
    model = language_id.fit([write(x, 300) for x in (one, two) * 20], ["zh", "ja"] * 20)
    labels, shares = language_id.label_texts([write(two, 16) + write(one, 400) + write(two, 16)], model)
    assert labels == ["zh"] and 0.85 < shares[0] < 0.97


def test_marginals_match_enumeration():
    from itertools import product

    rng = np.random.default_rng(0)
    scores, moves = rng.normal(size=(4, 3)).astype(np.float32), rng.normal(size=(3, 3)).astype(np.float32)
    want = np.zeros((4, 3))
    for path in product(range(3), repeat=4):
        weight = np.exp(sum(scores[t, k] for t, k in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:])))
        for t, k in enumerate(path):
            want[t, k] += weight
    got = language_id.marginals(scores, np.array([4]), moves)
    assert np.allclose(got, want / want.sum(axis=1, keepdims=True), atol=1e-4)


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(400, 8)).tolist()
    points[7] = points[100]
    odd = [None, [], [0.0] * 8, [1.0] * 7 + [None], [float("nan")] * 8, [1.0, 2.0]]
    rows = [*enumerate(points), *enumerate(odd, 400), (None, points[0]), (3, points[3])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found, hits = nearest_vectors.nearest(vectors, F.col("vec_id") % 50 == 0).collect(), 0
    x = np.array(points)
    for q in range(0, 400, 50):
        apart = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        apart[q] = np.inf
        hits += len(set(np.lexsort((range(400), apart))[:10].tolist()) & {r.vec_id for r in found if r.query_id == q})
    assert len(found) == 80 and hits >= 72
    assert [r.vec_id for r in found if r.query_id == 100 and r["rank"] == 1] == [7]
    assert nearest_vectors.nearest(vectors.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("size, spread", [(1000, None), (4000, None), (12_000, None), (6000, 1e-2), (6000, 1e-3), (6000, 1e-7)])
def test_the_index_finds_nearly_all_neighbours(spark, size, spread):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(size, 32))
    if spread:  # a third of the vectors lie near each other, but are unequal
        x[:size // 3] = x[0] + spread * rng.normal(size=(size // 3, 32))
    vectors = spark.createDataFrame([*enumerate(x.tolist())], "vec_id long, embedding array<double>")
    found, hits = {}, []
    for r in nearest_vectors.nearest(vectors, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    for q in range(0, size, 100):
        apart = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        apart[q] = np.inf
        assert found[q] == sorted(found[q], key=lambda i: (apart[i], i)) and len(found[q]) == 10
        hits.append(len(set(np.lexsort((range(size), apart))[:10].tolist()) & set(found[q])))
    inside = [h for q, h in zip(range(0, size, 100), hits) if q < size // 3]
    assert np.mean(hits) >= 9 and np.mean(inside) >= 9


def test_few_vectors_are_measured():
    x = np.random.default_rng(4).normal(size=(10_000, 32))
    places = nearest_vectors.pivot_places(x, nearest_vectors.spread_pivots(x[:2048], nearest_vectors.PIVOTS))
    block = nearest_vectors.Block(np.arange(len(x)), x, places)
    assert np.mean([len(block.candidates(places[q], 10)) for q in range(0, 10_000, 500)]) < 0.04 * len(x)


def test_page_text_leaves_the_template_out(spark):
    page = ('<html><head><title>T</title></head><body><header><a href="/">Home</a></header><div class="cookie-notice">OK?</div>'
            '<div class="content-3"><h1>Tea &amp; rain</h1><p>First <b>line</b>.<br>More.<p>Second&nbsp;line.<script>x("</p>")'
            '</script></div><aside>Side</aside><div id="comments"><p>Nice!</p></div><form>Name</form><footer>&copy;</footer>')
    rows = [(1, "http://a.example/1", page), (2, "http://a.example/2", page.replace("content-3", "content-4")), (3, None, None),
            (4, "x", ""), (5, "http://a.example/5", "<nav>Menu</nav>"), (5, "http://b.example", "plain &lt;text&gt;")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit("clash"))
    texts = sorted((r.page_id, r.text, r.n_chars) for r in page_text.extract_pages(pages).collect())
    article = "Tea & rain\nFirst line. More.\nSecond line."
    assert texts == [(1, article, len(article)), (2, article, len(article)), (3, "", 0), (4, "", 0), (5, "", 0),
                     (5, "plain <text>", 12)]
    assert page_text.extract_pages(pages.limit(0)).count() == 0


@pytest.mark.parametrize("page, text", [
    ("<html><head><title>T</title><body><article><p>Text</article>", "Text"),
    ("<title>T</title><p>One<svg width='1'/><p>Two<svg><text>x</text></svg><p>Three", "One\nTwo\nThree"),
    ("<p>One<select><p>Two<iframe src=x><p>Three<script>var x;<p>", "One\nTwo\nThree"),
    ("<div class=content><h1>Title</h1><div class=body>" + "long text " * 99 + "</div></div>", "Title\n" + ("long text " * 99).strip()),
    ("<body><section id='related-work'><p>Chapter</section><div class='related-posts'>More</div><div id='site-footer'>End</div>", "Chapter"),
])
def test_page_text_is_whole(page, text):
    blocks = page_text.read_blocks(page)
    assert page_text.main_text(blocks, page_text.article_path(blocks)) == text


def test_token_ids_equal_the_library_for_words_of_any_script():
    import random

    import pyarrow as pa
    from tokenizers import Tokenizer

    with open(model_path("word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = word_ids.WordIds(model := f.read())
    draw = random.Random(5)
    letters = "abzAZ\u00e9\u00c9\u00df\u0141\u00f3\u0179\u0391\u03b1\u03ae\u041c\u043e\u0451 \u6f22 09'-.!"
    texts = ["\u041c\u043e\u0441\u043a\u0432\u0430", "\u0391\u03b8\u03ae\u03bd\u03b1 x", "\u0141\u00d3D\u0179, \u00c9CLAIR"]
    texts += ["".join(draw.choices(letters, k=draw.randrange(30))) for _ in range(500)]
    library = Tokenizer.from_str(model)
    for text, ids in zip(texts, encoder.encode(pa.array(texts))):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_certain_personal_data_equals_plain_patterns():
    def plain(text):
        parts = lambda m: all(int(p[-9:]) < 256 and not p[:-9].strip("0") for p in m[0].split("."))
        digits = lambda m: re.sub(r"\D", "", m[0])
        luhn = lambda d: sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
        rules = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True), (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", parts),
                 (r"[0-9]([ -]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
                 (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
        return [(k, m.start(), m.end()) for k, (rule, holds) in enumerate(rules) for m in re.finditer(rule, text) if holds(m)]

    import random

    draw = random.Random(3)
    texts = [t or "" for t in TEXTS] + ["".join(draw.choices("01234.+-@ ()ab", k=60)) for _ in range(3000)]
    for text in texts + ["1.2.3.4.5.6.7.8", "0001.2.3.255", "a@b@c.d@e.f"]:
        assert personal_data.sure_spans(text) == plain(text), text


def test_personal_data_in_huge_texts_takes_seconds():
    import time

    start = time.monotonic()
    assert personal_data.sure_spans("0" * 5000 + "10.2.3.4")[0] == (1, 0, 5008)
    personal_data.sure_spans("7" * 1_000_000)
    # Made-up numbers, a certain and a loose one in every line.
    many = "+1 (212) 736-5000, 212-736-5000\n" * 20_000
    sure = personal_data.sure_spans(many)
    assert len(sure) == len(personal_data._candidates(many, sure)) == 20_000
    assert time.monotonic() - start < 20


def test_national_numbers_follow_number_plans():
    votes = lambda text: personal_data._describe(text, 3, 0, len(text), False)[0] >> 1 & 1
    assert [votes(n) for n in ("212-736-5000", "017-555-7713", "+49 30 1234567", "211-736-5000", "112-736-5000", "+999 123456")] == [
        1, 1, 1, 0, 0, 0]


def test_texts_without_letters_have_no_language(spark, docs):
    model = language_id.fit(["the cat sat on the mat"] * 5 + ["le chat est sur le lit"] * 5, ["en"] * 5 + ["fr"] * 5)
    rows = spark.createDataFrame([("\u00bd 3", 1), ("\u2461 7", 1), ("the cat", 1), ("", 1), (None, 1)], "text string, score int")
    assert [r.lang_pred for r in language_id.identify(rows, model).collect()] == ["und", "und", "en", "und", "und"]


@pytest.mark.parametrize("side", [
    '<ol class="comment-list"><li>Nice!<li>I agree.</ol>', '<p class="advert">Buy now', '<p class="advert">Buy <b>now</b></p>',
    '<ul class="share"><li>Post<ul><li>Send</ul><li>Print</ul>', '<section id="user-comments"><p>First!</section>',
    '<button>Subscribe</button>', '<table class="sidebar"><tr><td>Links<td>More</table>', '<ul><li class="ad">Buy</ul>'])
def test_page_text_leaves_out_side_blocks_of_any_element(side):
    # Made-up pages.
    page = f'<body><div class="post"><h1>Title</h1><p>One.{side}<p>Two.<ul><li>Three<li>Four</ul></p></div></body>'
    assert page_text.main_text(page_text.read_blocks(page), None) == "Title\nOne.\nTwo.\nThree\nFour"


@pytest.mark.parametrize("name", ["related-work", "cookie-recipes", "share-prices", "search-methods", "article-header"])
def test_page_text_keeps_chapters_with_such_words_in_their_names(name):
    page = f'<article><p>One.</p><section id="{name}"><h2>Chapter</h2><p>Two.</p></section></article>'
    assert page_text.main_text(page_text.read_blocks(page), None) == "One.\nChapter\nTwo."


def test_pages_of_busy_hosts_are_read_whole(spark, monkeypatch):
    monkeypatch.setattr(page_text, "HOST_PAGES", 3)
    # Made-up pages of one busy and one quiet host, and of none.
    rows = [(i, f"http://{'busy' if i < 40 else 'quiet'}.org/{i}" if i < 45 else None, f"<div class=x><p>Text {i}</div>") for i in range(47)]
    found = page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.text) for r in found) == [(i, f"Text {i}") for i in range(47)]
