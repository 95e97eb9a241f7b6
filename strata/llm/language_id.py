"""Language identification of code-switched text with a linear-chain conditional random field.

Every word gets a label.  A word's score for each language is a sum of learned weights for the word
itself (a learned lexicon), its affixes and its character n-grams; learned transition weights say how
likely the language is to change from one word to the next.  Forward-backward gives each word's
probabilities given the whole text, and the language with the largest share of the letters is the
document's.

Features are hashed into a table of fixed size, so the model stays small however large the lexicon.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.common import read_input

#: Documents of each language that the model is trained on, and the words taken from each of them.
TRAIN_DOCS = 400
TRAIN_WORDS = 120
#: Shares of each language that are sampled on their own first.
SHARES = 32
#: Words of a training sequence; each is put together from pieces in several languages.
SEQUENCE_WORDS = 60
PIECE_WORDS = 20
FEATURE_BITS = 17
#: Letters of a word at most.  Longer runs of letters, such as sentences in scripts without spaces, are cut
#: into consecutive words of this length.
WORD_CHARS = 16
#: Characters handled at once within a task.
CHARS_AT_ONCE = 1_000_000
UNKNOWN = "und"

_WORD = re.compile(rf"[^\W\d_]{{1,{WORD_CHARS}}}")


@dataclass(frozen=True)
class Model:
    languages: list[str]
    weights: np.ndarray  # one row per hashed feature, one column per language
    moves: np.ndarray    # from language, to language


def word_features(words: np.ndarray) -> np.ndarray:
    """Hashed features of lower-case words: one row per word, with feature 0 for those it lacks."""
    codes = np.array(words, f"<U{WORD_CHARS}").view(np.uint32).reshape(len(words), WORD_CHARS).astype(np.uint64)
    size = (codes > 0).sum(axis=1)
    back = np.take_along_axis(codes, np.clip(size[:, None] - 1 - np.arange(WORD_CHARS), 0, None), axis=1)
    prime = np.uint64(0x9E3779B97F4A7C15)
    columns = []

    def add(kind: int, value: np.ndarray, present: np.ndarray) -> None:
        hashed = (value + np.uint64(kind)) * prime
        hashed ^= hashed >> np.uint64(29)
        hashed = (hashed * prime) >> np.uint64(64 - FEATURE_BITS)
        columns.append(np.where(present, np.maximum(hashed, 1), 0).astype(np.int32))

    whole = np.zeros(len(words), np.uint64)
    for i in range(WORD_CHARS):
        whole = whole * np.uint64(1000003) + codes[:, i]
    add(1, whole, size > 0)
    for kind, side in ((2, codes), (3, back)):  # beginnings and ends of one to four letters
        run = np.zeros(len(words), np.uint64)
        for n in range(4):
            run = run * np.uint64(1000003) + side[:, n]
            add(kind + 10 * (n + 1), run, size > n)
    for n in (1, 2, 3):  # letters, pairs and triples anywhere
        for i in range(WORD_CHARS - n + 1):
            run = np.zeros(len(words), np.uint64)
            for j in range(n):
                run = run * np.uint64(1000003) + codes[:, i + j]
            add(5 + 100 * n, run, size >= i + n)
    return np.stack(columns, axis=1)


def word_scores(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    scores = np.zeros((len(features), weights.shape[1]), np.float32)
    for column in features.T:
        scores += weights[column]
    return scores


def marginals(scores: np.ndarray, sizes: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Each word's language probabilities by forward-backward over many texts at once.

    ``scores`` holds the words of all texts, one text after the other, longest text first."""
    emit = np.exp(scores - scores.max(axis=1, keepdims=True)) + 1e-30
    step = np.exp(moves - moves.max()).astype(np.float32)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    longest = int(sizes[0])
    # How many texts still have a word at each position.
    active = np.searchsorted(-sizes, -np.arange(longest), side="left")
    ahead = emit.copy()
    ahead[starts] /= ahead[starts].sum(axis=1, keepdims=True)
    for t in range(1, longest):
        at = starts[:active[t]] + t
        now = (ahead[at - 1] @ step) * emit[at]
        ahead[at] = now / now.sum(axis=1, keepdims=True)
    behind = np.ones_like(emit)
    for t in range(longest - 2, -1, -1):
        at = starts[:active[t + 1]] + t
        now = (behind[at + 1] * emit[at + 1]) @ step.T
        behind[at] = now / now.sum(axis=1, keepdims=True)
    both = ahead * behind
    return both / both.sum(axis=1, keepdims=True)


def fit(texts: list[str], languages: list[str], rounds: int = 40, seed: int = 7) -> Model:
    """Train on texts in one language each.  Pieces of them are joined into code-switched sequences, so
    that the transitions are learned too."""
    names = sorted(set(languages))
    rng = np.random.default_rng(seed)
    pieces = []
    for text, language in zip(texts, languages):
        words = _WORD.findall(text.lower())
        start = int(rng.integers(0, max(1, len(words) - TRAIN_WORDS + 1)))
        words = words[start:start + TRAIN_WORDS]
        pieces += [(words[i:i + PIECE_WORDS], names.index(language)) for i in range(0, len(words), PIECE_WORDS)]
    order = rng.permutation(len(pieces))
    words = np.array([w for i in order for w in pieces[i][0]], object)
    truth = np.array([pieces[i][1] for i in order for _ in pieces[i][0]])
    weights = np.zeros((1 << FEATURE_BITS, len(names)), np.float32)
    moves = np.zeros((len(names), len(names)), np.float32)
    if not len(words):
        return Model(names, weights, moves)
    sizes = np.full(-(-len(words) // SEQUENCE_WORDS), SEQUENCE_WORDS)
    sizes[-1] = len(words) - SEQUENCE_WORDS * (len(sizes) - 1)
    codes, distinct = pd.factorize(words)
    features = word_features(distinct)
    goal = np.eye(len(names), dtype=np.float32)[truth]
    inner = np.ones(len(words), bool)
    inner[np.cumsum(sizes) - 1] = False
    inner = np.flatnonzero(inner)
    seen = [np.full_like(weights, 1e-4), np.full_like(moves, 1e-4)]
    for _ in range(rounds):  # gradient ascent with a step size per weight
        guess = marginals(word_scores(features, weights)[codes], sizes, moves)
        miss = goal - guess
        by_word = np.stack([np.bincount(codes, miss[:, k], len(distinct)) for k in range(len(names))], axis=1)
        slope = np.stack([np.bincount(features.ravel(), np.repeat(by_word[:, k], features.shape[1]), len(weights))
                          for k in range(len(names))], axis=1) - 0.01 * weights
        slope[0] = 0
        turn = goal[inner].T @ goal[inner + 1] - guess[inner].T @ guess[inner + 1] - 0.01 * moves
        for value, change, total in ((weights, slope, seen[0]), (moves, turn, seen[1])):
            total += change ** 2
            value += 0.3 * change / np.sqrt(total)
    return Model(names, weights, moves)


def label_texts(texts: list[str | None], model: Model) -> tuple[list[str], list[float]]:
    """Each text's main language and its share of the letters, from the words' probabilities."""
    labels, shares = [UNKNOWN] * len(texts), [0.0] * len(texts)
    order = sorted((i for i, t in enumerate(texts) if t), key=lambda i: -len(texts[i]))
    at = 0
    while at < len(order) and model.languages:
        end, room = at, CHARS_AT_ONCE
        while end < len(order) and (end == at or room >= len(texts[order[end]])):
            room -= len(texts[order[end]])
            end += 1
        found = [(i, w) for i in order[at:end] if (w := _WORD.findall(texts[i].lower()))]
        at = end
        if not found:
            continue
        found.sort(key=lambda f: -len(f[1]))
        sizes = np.array([len(w) for _, w in found])
        codes, distinct = pd.factorize(np.array([w for _, words in found for w in words], object))
        chance = marginals(word_scores(word_features(distinct), model.weights)[codes], sizes, model.moves)
        letters = np.array([len(w) for w in distinct])[codes]
        sums = np.add.reduceat(chance * letters[:, None], np.concatenate([[0], np.cumsum(sizes)[:-1]]), axis=0)
        for (i, _), row in zip(found, sums / sums.sum(axis=1, keepdims=True)):
            labels[i], shares[i] = model.languages[int(row.argmax())], min(1.0, float(row.max()))
    return labels, shares


def train(docs: DataFrame, usable: Column, docs_per_language: int = TRAIN_DOCS) -> Model:
    """Fit a model on a seeded sample of the ``usable`` documents that name their language."""
    labelled = docs.where(usable & F.col("lang").isNotNull() & F.col("text").isNotNull())
    chosen = labelled.select("doc_id", "lang", F.pmod(F.hash("doc_id"), F.lit(SHARES)).alias("share"))
    for keys in (["lang", "share"], ["lang"]):  # shares first, so that no task orders a whole language
        order = Window.partitionBy(*keys).orderBy(F.xxhash64("doc_id"), "doc_id")
        chosen = chosen.withColumn("place", F.row_number().over(order)).where(F.col("place") <= docs_per_language)
    chosen = chosen.select("doc_id", "lang")
    # A few hundred ids for each language.
    rows = labelled.join(F.broadcast(chosen), ["doc_id", "lang"], "left_semi").select("doc_id", "text", "lang").collect()
    rows.sort(key=lambda r: (r.doc_id, r.text))
    return fit([r.text for r in rows], [r.lang for r in rows])


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, its share of the letters (0 to 1).

    A text that is NULL, empty or without letters is ``und`` with score 0, and so is every text where
    the model has no languages.  Only ``text`` is read; columns named like the new ones are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("struct<lang_pred: string, score: double>")
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            labels, shares = label_texts([t if isinstance(t, str) else None for t in texts], shared.value)
            yield pd.DataFrame({"lang_pred": labels, "score": shares})

    columns = [c for c in docs.columns if c not in ("lang_pred", "score")]
    lettered = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    return docs.select(*columns, label(lettered).alias("_label")).select(*columns, "_label.lang_pred", "_label.score")


def held_out() -> Column:
    """A quarter of the documents by a checksum of their id; never trained on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_input(spark, base, "documents")
    model = train(docs, ~held_out())
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")
