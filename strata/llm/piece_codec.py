"""SentencePiece encoding and decoding by a max-plus parallel scan.

A SentencePiece BPE model joins the best-scoring neighbours first.  Its result is also a path: a row of
pieces is the encoding of a text exactly if each two neighbours fit, that is, if the model leaves the two
as they are when it encodes them alone.  A step between pieces that fit scores 0 and any other minus
infinity, so the encoding is the one path with the highest score.

Such paths are products of matrices in the max-plus algebra, and these can be taken in any grouping.  So a
giant document is cut into chunks.  Each chunk yields a small matrix from the pieces that may lie across
its beginning to those that may lie across its end.  The matrices are combined by a parallel scan, which
fixes the piece at each boundary, and every chunk is then traced back on its own.

Spaces are written as a mark at the start of a word, as SentencePiece does, and characters without a
piece are written as bytes.  Decoding gives back the exact text.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import Stage, read_input, small_batches, whole_text

#: Characters of a chunk; longer documents are cut.
CHUNK_CHARS = 65_536
#: Words in each half of a worker's table of words already encoded, at roughly 200 bytes each.
MAX_WORDS = 150_000
#: Characters of a word up to which joining neighbours is quicker than looking for the path; both give the same pieces.
SHORT_WORD = 48
#: Pairs of neighbours whose fit a worker remembers, at roughly 200 bytes each.
MAX_PAIRS = 200_000
MARK = "▁"
#: Stands for a mark that is part of the text itself; no valid text holds it.
_LITERAL_MARK = "\ud800"
_UNIT = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
#: Where a word begins; no piece runs over such a place.
_BREAK = re.compile(f"(?<=[^{MARK}]){MARK}")


@dataclass
class Pieces:
    """The pieces of a SentencePiece BPE model, and tables of what has been encoded with them."""

    scores: dict[str, tuple[float, int]]
    byte_ids: list[int]
    texts: list[bytes]
    table: dict = field(default_factory=dict)
    older: dict = field(default_factory=dict)
    pairs: dict = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.longest = max(map(len, self.scores))
        self.joined = {piece: score for piece, (score, _) in self.scores.items()}
        # Beginnings of pieces too, so that a search stops where no piece goes on.
        self.starts = {p[:n] for p in self.scores for n in range(1, len(p) + 1)}

    @classmethod
    def load(cls, path: str) -> "Pieces":
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        scores, texts, byte_ids = {}, [], [0] * 256
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            texts.append(b"")
            if model.is_byte(i):
                byte_ids[int(piece[1:-1], 16)] = i
                texts[i] = bytes([int(piece[1:-1], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                scores[piece] = (model.get_score(i), i)
                texts[i] = piece.replace(MARK, " ").encode()
        if any(MARK in p.lstrip(MARK) for p in scores):
            raise ValueError("pieces that run from one word into the next are not supported")
        return cls(scores, byte_ids, texts)

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text, by joining the best neighbours first."""
        parts, score = list(text), self.joined.get
        joins = [score(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
        while joins and (best := max(joins)) > -np.inf:
            at = joins.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del joins[at]
            if at:
                joins[at - 1] = score(parts[at - 1] + parts[at], -np.inf)
            if at < len(joins):
                joins[at] = score(parts[at] + parts[at + 1], -np.inf)
        return parts

    def fit(self, left: str, right: str) -> bool:
        """Whether ``right`` may follow ``left``, which is empty at the start of a word."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= MAX_PAIRS:
                self.pairs.clear()
            known = self.pairs[left, right] = self.merged(left + right) == [p for p in (left, right) if p]
        return known

    def paths(self, text: str, entries: list[tuple[int, str]], end: int) -> list[dict[str, int]]:
        """For each place, the last pieces of the paths that lead there, with the set of their entries as bits.

        An entry is a place and the piece before it.  Pieces start before ``end`` and may reach beyond it."""
        found: list[dict[str, int]] = [{} for _ in range(len(text) + 1)]
        for bit, (at, piece) in enumerate(entries):
            found[at][piece] = 1 << bit
        for a in range(min((at for at, _ in entries), default=end), end):
            if not found[a]:
                continue
            for b in range(a + 1, len(text) + 1):
                piece = text[a:b]
                if b > a + 1 and piece not in self.starts:
                    break
                if b == a + 1 or piece in self.scores:
                    sources = 0
                    for before, bits in found[a].items():
                        if self.fit(before, piece):
                            sources |= bits
                    if sources:
                        found[b][piece] = sources
        return found

    def trace(self, text: str, entry: tuple[int, str], leave: tuple[int, str] | None = None) -> list[int]:
        """The ids of the path from ``entry`` to the piece ``leave``, or to the one path's last piece."""
        stop = leave[0] if leave else len(text)
        found = self.paths(text[:stop], [entry], stop)
        piece = leave[1] if leave else next(iter(found[stop]))
        pieces = []
        while (stop, piece) != entry:
            pieces.append(piece)
            stop -= len(piece)
            piece = next(before for before in found[stop] if self.fit(before, piece))
        return self.ids(pieces[::-1])

    def ids(self, pieces: list[str]) -> list[int]:
        """The ids of pieces; characters without a piece are written as bytes."""
        ids: list[int] = []
        for piece in pieces:
            if piece in self.scores:
                ids.append(self.scores[piece][1])
            else:
                ids += [self.byte_ids[b] for b in (MARK if piece == _LITERAL_MARK else piece).encode()]
        return ids

    def unit(self, text: str) -> bytes:
        """The packed ids of one word with the marks before it; no piece runs over its ends."""
        known = self.table.get(text)
        if known is None:
            known = self.older.get(text)
            if known is None:
                ids = self.ids(self.merged(text)) if len(text) <= SHORT_WORD else self.trace(text, (0, ""))
                known = np.array(ids, np.int32).tobytes()
            if len(self.table) >= MAX_WORDS:
                self.table, self.older = {}, self.table
            self.table[text] = known
        return known

    def encode(self, marked: str) -> np.ndarray:
        table = self.table
        return np.frombuffer(b"".join([table.get(u) or self.unit(u) for u in _UNIT.findall(marked)]), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        """The text that ids stand for, in UTF-8."""
        return b"".join(map(self.texts.__getitem__, ids.tolist()))[1:]

    def across(self, text: str, at: int) -> list[tuple[int, str]]:
        """The pieces that may hold the character before ``at``, each with its end; at the start of a text, none."""
        if at == 0:
            return [(0, "")]
        return [(b, text[a:b]) for a in range(max(0, at - self.longest), at)
                for b in range(at, min(len(text), a + self.longest) + 1) if b == a + 1 or text[a:b] in self.scores]

    def transfer(self, text: str, start: int, end: int) -> np.ndarray:
        """The chunk's matrix: 0 where a path leads from a piece across ``start`` to one across ``end``.

        ``text`` is the chunk with what lies around it as far as a piece can reach."""
        entries, exits = self.across(text, start), self.across(text, end)
        breaks = [m.start() for m in _BREAK.finditer(text, start, end)]
        if breaks:  # All paths meet where a word begins, so only the two ends of the chunk differ.
            head = self.paths(text[:breaks[0]], entries, breaks[0])[breaks[0]]
            arrived = reduce(int.__or__, head.values(), 0)
            tail = self.paths(text, [(breaks[-1], "")], end)
            reached = [arrived if piece in tail[b] else 0 for b, piece in exits]
        else:
            found = self.paths(text, entries, end)
            reached = [found[b].get(piece, 0) for b, piece in exits]
        return np.array([[0.0 if bits >> i & 1 else -np.inf for bits in reached] for i in range(len(entries))])

    def between(self, text: str, start: int, end: int, entry: int, leave: int) -> np.ndarray:
        """The ids of the pieces that start in a chunk whose boundary pieces are known."""
        first, last = self.across(text, start)[entry], self.across(text, end)[leave]
        breaks = [m.start() for m in _BREAK.finditer(text, start, end)]
        if not breaks:
            return np.array(self.trace(text, first, last), np.int32)
        return np.concatenate([np.array(self.trace(text[:breaks[0]], first), np.int32),
                               self.encode(text[breaks[0]:breaks[-1]]),
                               np.array(self.trace(text, (breaks[-1], ""), last), np.int32)])


def max_plus(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two transfer matrices."""
    return (a[:, :, None] + b[None, :, :]).max(axis=1)


def prefix_products(matrices: list[np.ndarray]) -> list[np.ndarray]:
    """Products of the first one, two, three ... matrices, by pairing neighbours."""
    if len(matrices) < 2:
        return list(matrices)
    pairs = prefix_products([max_plus(a, b) for a, b in zip(matrices[::2], matrices[1::2])])
    return [matrices[0] if i == 0 else pairs[i // 2] if i % 2 else max_plus(pairs[i // 2 - 1], matrices[i])
            for i in range(len(matrices))]


def boundary_states(matrices: list[np.ndarray]) -> list[int]:
    """Which of the possible pieces lies across each boundary on the best path, the text's two ends included."""
    scores = [m[0] for m in prefix_products(matrices)]
    states = [int(np.argmax(scores[-1]))] if matrices else []
    for i in range(len(matrices) - 1, 0, -1):
        states.append(int(np.argmax(scores[i - 1] + matrices[i][:, states[-1]])))
    return [0, *states[::-1]] if matrices else [0]


_loaded: dict[int, Pieces] = {}


def _worker_copy(shared) -> Pieces:
    """One copy for the life of the Python worker, with its tables."""
    pieces = shared.value
    return _loaded.setdefault(hash(frozenset(pieces.scores.items())), pieces)


def _marked(text: str) -> str:
    return MARK + text.replace(MARK, _LITERAL_MARK).replace(" ", MARK) if text else ""


def encode_texts(docs: DataFrame, pieces: Pieces, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """``doc_id, ids, text_sha256`` for every row of ``docs`` (``doc_id``, ``text``).

    ``text_sha256`` is a digest of the text decoded from the ids.  The ids are those of the SentencePiece library, except that a mark ``▁`` in the text itself is kept as
    bytes instead of turning into a space.  NULL and empty texts have no ids.  Repeated rows are encoded
    each; NULL ``doc_id`` values are passed through.  Other columns are ignored.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(pieces)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", whole_text().alias("text"))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _worker_copy(shared)
        for batch in small_batches(batches):
            ids = [codec.encode(_marked(t.as_py())) for t in batch.column("text")]
            digests = [hashlib.sha256(codec.decode(i)).hexdigest() for i in ids]
            yield pa.record_batch([batch.column("doc_id"), pa.array(ids, pa.list_(pa.int32())), pa.array(digests, pa.string())],
                                  ["doc_id", "ids", "text_sha256"])

    short = texts.where(F.char_length("text") <= chunk_chars).mapInArrow(
        whole, f"doc_id {id_type}, ids array<int>, text_sha256 string")

    layout = pa.schema([("text_key", pa.string()), ("chunk", pa.int32()), ("start", pa.int32()), ("stop", pa.int32()),
                        ("part", pa.binary()), ("matrix", pa.list_(pa.list_(pa.float64())))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _worker_copy(shared)
        for batch in batches:
            for key, text in zip(batch.column("text_key").to_pylist(), batch.column("text")):
                text = _marked(text.as_py())
                for n, at in enumerate(range(0, len(text), chunk_chars)):
                    start = min(at, codec.longest)
                    stop = start + min(chunk_chars, len(text) - at)
                    part = text[at - start:at - start + stop + codec.longest]
                    yield pa.RecordBatch.from_pylist([{
                        "text_key": key, "chunk": n, "start": start, "stop": stop,
                        "part": part.encode("utf-8", "surrogatepass"),
                        "matrix": codec.transfer(part, start, stop).tolist()}], schema=layout)

    def scan(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("chunk")
        states = boundary_states([np.array(m.tolist()) for m in group["matrix"]])
        return pd.DataFrame({"text_key": group["text_key"], "chunk": group["chunk"], "entry": states[:-1], "leave": states[1:]})

    places = ["start", "stop", "entry", "leave"]

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _worker_copy(shared)
        for batch in batches:
            ids = [codec.between(r["part"].decode("utf-8", "surrogatepass"), *(r[c] for c in places))
                   for r in batch.select(["part", *places]).to_pylist()]
            yield pa.record_batch([batch.column("text_key"), batch.column("chunk"), pa.array(ids, pa.list_(pa.int32()))],
                                  ["text_key", "chunk", "ids"])

    stage = Stage(spark, "piece-codec")
    giant = texts.where(F.char_length("text") > chunk_chars).withColumn("text_key", F.sha2("text", 256))
    chunks = stage.write(giant.select("text_key", "text").dropDuplicates(["text_key"]).mapInArrow(
        cut, "text_key string, chunk int, start int, stop int, part binary, matrix array<array<double>>"), "chunks")
    # A document has one small matrix per chunk, so its group is thousands of times smaller than its text.
    states = chunks.select("text_key", "chunk", "matrix").groupBy("text_key").applyInPandas(
        scan, "text_key string, chunk int, entry int, leave int")
    traced = chunks.drop("matrix").join(states, ["text_key", "chunk"]).mapInArrow(
        trace, "text_key string, chunk int, ids array<int>")
    joined = traced.groupBy("text_key").agg(F.array_sort(F.collect_list(F.struct("chunk", "ids"))).alias("parts"))
    long = giant.select("doc_id", "text_key").join(joined, "text_key").select("doc_id", F.flatten("parts.ids").alias("ids"))
    return short.unionByName(decode_ids(long, pieces).select("doc_id", "ids", F.sha2("text", 256).alias("text_sha256")))


def decode_ids(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with the ``text`` that the ids stand for; NULL ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(pieces)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _worker_copy(shared)
        for batch in small_batches(batches):
            texts = [codec.decode(np.array(ids.as_py() or (), np.int32)).decode("utf-8", "replace") for ids in batch.column("ids")]
            yield batch.append_column("text", pa.array(texts, pa.string()))

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, ids array<int>, text string")


def encoded_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, n_tokens, ids, text_sha256``: each text's pieces and a digest of the text decoded from them."""
    pieces = Pieces.load(model_path)
    return encode_texts(docs, pieces).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "text_sha256")


def piece_ids(spark: SparkSession, base: str) -> DataFrame:
    """All documents as SentencePiece ids, with a digest of what they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encoded_documents(read_input(spark, base, "documents"), model)
