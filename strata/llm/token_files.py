"""Token ids in Arrow files of equal-length sequences.

The corpus is one long run of token ids in ``doc_id`` order.  It is cut into sequences of a fixed
length and written as Arrow IPC files, a few hundred sequences to a record batch:

    ids:  fixed_size_list<uint16 or uint32>[length]   the token ids, zero behind the last one
    mask: fixed_size_list<bool>[length]               true where there is a token

Record batches of a memory-mapped file are views of the file, so any sequence is reached without
reading or copying the others (:func:`open_sequences`).  Beside each file lies a small index with
the documents in it, their lengths and order.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.common import Stage, read_input, whole_text
from strata.llm.word_ids import WordIds

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 256
END_ID = 1


class SequenceWriter:
    """Writes runs of ids as full sequences; only the last one of a file is padded."""

    def __init__(self, sink, dtype: np.dtype, length: int):
        self.length, self.dtype = length, dtype
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(dtype), length)),
                                 ("mask", pa.list_(pa.bool_(), length))])
        self.writer = pa.ipc.new_file(sink, self.schema)
        self.waiting: list[np.ndarray] = []
        self.held = 0

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.held += len(ids)
        if self.held >= self.length * SEQUENCES_PER_BATCH:
            self._flush(self.held - self.held % self.length)

    def _flush(self, n: int) -> None:
        run = np.concatenate(self.waiting) if self.waiting else np.empty(0, self.dtype)
        out, rest = run[:n], run[n:]
        self.waiting, self.held = [rest], len(rest)
        size = self.length * SEQUENCES_PER_BATCH
        for at in range(0, n, size):
            part = out[at:at + size]
            padded = np.zeros(-(-len(part) // self.length) * self.length, self.dtype)
            padded[:len(part)] = part
            mask = np.arange(len(padded)) < len(part)
            self.writer.write_batch(pa.RecordBatch.from_arrays(
                [pa.FixedSizeListArray.from_arrays(pa.array(padded), self.length),
                 pa.FixedSizeListArray.from_arrays(pa.array(mask), self.length)], schema=self.schema))

    def close(self) -> None:
        self._flush(self.held)
        self.writer.close()


class Sequences:
    """Random access to the sequences of one open file."""

    def __init__(self, source):
        self.reader = pa.ipc.open_file(source)

    def __len__(self) -> int:
        n = self.reader.num_record_batches
        return (n - 1) * SEQUENCES_PER_BATCH + self.reader.get_batch(n - 1).num_rows if n else 0

    def __getitem__(self, i: int) -> tuple[np.ndarray, pa.Array]:
        """The ids (a view of the file) and the mask of sequence ``i``."""
        if not 0 <= i < len(self):
            raise IndexError(i)
        batch = self.reader.get_batch(i // SEQUENCES_PER_BATCH)
        ids, mask = (batch.column(c)[i % SEQUENCES_PER_BATCH].values for c in ("ids", "mask"))
        return ids.to_numpy(zero_copy_only=True), mask

    def runs(self) -> Iterator[np.ndarray]:
        """The tokens in order, a record batch at a time, without padding."""
        for k in range(self.reader.num_record_batches):
            batch = self.reader.get_batch(k)
            ids = batch.column("ids").flatten().to_numpy(zero_copy_only=True)
            yield ids[:batch.column("mask").flatten().true_count]


def _open(path: str):
    """Memory-mapped where the file is local, a random-access stream where it is not."""
    store, inner = fs.FileSystem.from_uri(path)
    return pa.memory_map(inner) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(inner)


def open_sequences(path: str) -> Sequences:
    return Sequences(_open(path))


def write_sequences(docs: DataFrame, folder: str, tokenizer_json: str, length: int = SEQUENCE_LENGTH,
                    end_id: int = END_ID) -> DataFrame:
    """Write the tokens of ``docs`` below ``folder``; returns ``(part, path, n_tokens, n_docs)`` per file.

    Every document ends with ``end_id``; NULL and empty texts are that id alone.  Files and the
    documents in them follow ``doc_id`` (NULL first; the order of repeated ids is open).  A task
    that runs twice writes a second file under another name, and only the one returned counts, so
    the result must be stored before it is read more than once.  An empty table gives no files.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, done, total = WordIds(tokenizer.value), None, [], 0
        part = TaskContext.get().partitionId()
        path = f"{folder}/part-{part:06d}-{uuid.uuid4().hex[:8]}.arrow"
        store, inner = fs.FileSystem.from_uri(path)
        for batch in batches:
            if not batch.num_rows:
                continue
            if writer is None:
                store.create_dir(os.path.dirname(inner), recursive=True)
                sink = store.open_output_stream(inner)
                writer = SequenceWriter(sink, encoder.dtype, length)
            sizes = []
            for ids in encoder.encode(batch.column("text")):
                writer.add(np.append(ids, encoder.dtype.type(end_id)))
                sizes.append(len(ids) + 1)
            done.append(pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64())], ["doc_id", "n_tokens"]))
            total += sum(sizes)
        if writer is not None:
            writer.close()
            sink.close()
            with store.open_output_stream(inner + ".docs") as index, pa.ipc.new_file(index, done[0].schema) as out:
                for d in done:
                    out.write_batch(d)
            yield pa.RecordBatch.from_pylist([{"part": part, "path": path, "n_tokens": total,
                                               "n_docs": sum(d.num_rows for d in done)}])

    ordered = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(write, "part long, path string, n_tokens long, n_docs long")


def read_documents(files: DataFrame) -> DataFrame:
    """Per document, from the files: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                runs, held = open_sequences(path).runs(), np.empty(0, np.uint16)
                index = pa.ipc.open_file(_open(path + ".docs"))
                for k in range(index.num_record_batches):
                    docs = index.get_batch(k)
                    sizes, sums = docs.column("n_tokens").to_numpy(), []
                    for size in sizes:
                        crc, need = 0, int(size)
                        while need:
                            if not len(held):
                                held = next(runs)
                            take, held = held[:need], held[need:]
                            crc, need = zlib.crc32(take.astype("<u4").tobytes(), crc), need - len(take)
                        sums.append(crc)
                    starts = start + np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
                    start = int(starts[-1])
                    yield pa.record_batch([docs.column("doc_id"), pa.array(starts[:-1]), docs.column("n_tokens"),
                                           pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    n = max(1, files.count())
    return placed.repartitionByRange(n, "part").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized_documents(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents as token files and describe each document as read back from them."""
    stage = Stage(spark, "token-files")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer_json = f.read()
    files = write_sequences(read_input(spark, base, "documents"), stage.folder("sequences"), tokenizer_json)
    return read_documents(stage.write(files, "files"))
