"""Token ids of whole texts through a table of words already encoded.

A word-level tokenizer that drops white space never joins a letter to the punctuation or space next
to it.  So a text's ids are those of its runs of letters and runs of other signs, one after the
other.  Words repeat: each distinct run is encoded once by the library and then looked up.  The
table lives as long as the Python worker and has two halves: when the newer one is full it replaces
the older one, so words in use stay and rare ones go.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Runs in each half of the table, at roughly 200 bytes each.
MAX_RUNS = 800_000
#: Words to one call of the library.
WORDS_PER_CALL = 256
#: Text in which runs are sure to be units: Western letters, digits and signs.  Apostrophes are
#: left out, since they can start a unit with the letters behind them, and so is the sign that
#: opens a special token.
_SIMPLE = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ0-9 \n!\"#$%&()*+,./:;=>?@\[\\\]^_`{|}~-]*")
_RUN = re.compile(r"[a-zß-öø-ÿ]+|[^a-zß-öø-ÿ \n]+")
_LETTERS = re.compile(r"[a-zß-öø-ÿ]+")
_WORD = re.compile(r"[^ \n]+")

_workers: dict[int, "WordIds"] = {}


class WordIds:
    """Encodes texts with a word-level BPE tokenizer given as JSON."""

    def __new__(cls, tokenizer_json: str) -> "WordIds":
        key = hash(tokenizer_json)
        if key not in _workers:
            self = _workers[key] = super().__new__(cls)
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import Tokenizer, normalizers, pre_tokenizers

            self.tokenizer = Tokenizer.from_str(tokenizer_json)
            vocab = self.tokenizer.get_vocab(with_added_tokens=True)
            self.dtype = np.dtype(np.uint16 if max(vocab.values()) < 1 << 16 else np.uint32)
            end = json.loads(tokenizer_json)["model"].get("end_of_word_suffix") or ""
            self.ends = np.zeros(max(vocab.values()) + 1, bool)
            self.ends[[i for piece, i in vocab.items() if end and piece.endswith(end)]] = True
            # Lower-case words need no normalising, and white space alone parts them.
            self.words = Tokenizer.from_str(tokenizer_json)
            self.words.normalizer = normalizers.Sequence([])
            self.words.pre_tokenizer = pre_tokenizers.Sequence(
                [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
            self.by_words = bool(self.ends.any())
            self.table, self.older = {}, {}
        return _workers[key]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, in order."""
        for text in texts:
            runs = self._runs(text.as_py())
            ids = list(map(self.table.get, runs))
            if None in ids:
                new = self._learn({run for run, known in zip(runs, ids) if known is None})
                ids = [new[run] if known is None else known for run, known in zip(runs, ids)]
            yield np.frombuffer(b"".join(ids), self.dtype)

    def _runs(self, text: str) -> list[str]:
        if self.by_words and _SIMPLE.fullmatch(text):
            return _RUN.findall(text.lower())
        return [run for word in _WORD.findall(text) for run in
                (_RUN.findall(word.lower()) if self.by_words and _SIMPLE.fullmatch(word) else (word,))]

    def _learn(self, runs: set[str]) -> dict[str, bytes]:
        """The ids of runs that the newer half lacks, which go there."""
        new, words = {}, []
        for run in runs:
            known = self.older.get(run)
            if known is not None:
                new[run] = known
            elif self.by_words and _LETTERS.fullmatch(run):
                words.append(run)
            else:
                new[run] = np.array(self.tokenizer.encode(run, add_special_tokens=False).ids, self.dtype).tobytes()
        for at in range(0, len(words), WORDS_PER_CALL):
            group = words[at:at + WORDS_PER_CALL]
            ids = self.words.encode_batch_fast([" ".join(group)], add_special_tokens=False)[0].ids
            ids = np.array(ids, self.dtype)
            stops = ((np.flatnonzero(self.ends[ids]) + 1) * self.dtype.itemsize).tolist()
            packed, start = ids.tobytes(), 0
            for word, stop in zip(group, stops, strict=True):
                new[word], start = packed[start:stop], stop
        if len(self.table) + len(new) > MAX_RUNS:
            self.table, self.older = {}, self.table
        self.table.update(new)
        return new
