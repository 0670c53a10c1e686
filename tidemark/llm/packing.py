"""Pack tokenized documents into training windows of a fixed length.

A document's ids are cut into full windows and a rest. Each rest is placed online by the
sum-of-squares rule: into the open window whose fill level makes the sum, over all levels, of the
squared number of open windows at that level smallest. This spreads the fill levels, so that later
rests find a window they complete. An array holds the number of open windows by level.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# How a byte-level vocabulary splits a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Bytes of one id.
WIDTH = 4


class Words(dict):
    """The ids of `` word``, as little-endian 32-bit bytes, for every word met so far.

    Byte-level vocabularies split a text before each space that follows a word, so the ids of a
    text are those of its words in a row. A word that is empty or has white space at an end
    stands next to more white space, where this doesn't hold, and maps to None.
    """

    LIMIT = 1_000_000

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        special = {x["content"]: x["id"] for x in model.get("added_tokens", [])}
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.special = {token: np.array([i], "<u4").tobytes() for token, i in special.items()}
        # Of tokens that start alike, the longest is taken.
        longest = sorted(map(re.escape, special), key=len, reverse=True)
        self.added = re.compile(f"({'|'.join(longest)})") if longest else None

    def encode(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes | None:
        usable = word and not word[0].isspace() and not word[-1].isspace()
        if len(self) >= self.LIMIT:
            self.clear()
        ids = self[word] = self.encode(" " + word) if usable else None
        return ids

    def text(self, text: str) -> bytes:
        """The ids of a text. Added tokens have their own, and the parts between them are texts of their own."""
        if not self.added or not self.added.search(text):
            return self.plain(text)
        parts = self.added.split(text)
        return b"".join(self.special[part] if i % 2 else self.plain(part) for i, part in enumerate(parts))

    def plain(self, text: str) -> bytes:
        first, *words = text.split(" ")
        if first and not first[-1].isspace():
            try:
                return self.encode(first) + b"".join(map(self.__getitem__, words))
            except TypeError:
                pass
        return self.encode(text)


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself where it prints, else the next free one from 256."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


_words: dict[str, Words] = {}


def words_of(path: str) -> Words:
    """The worker's own table of words for a tokenizer file, kept from task to task."""
    if path not in _words:
        _words[path] = Words(path)
    return _words[path]


class Packer:
    """Places pieces of ids into windows; yields each window's pieces once it is closed.

    A piece is (document, start, ids as bytes, ids of the document).
    """

    # Open windows hold their ids in memory: 4096 of 2048 ids are 32 MB at most.
    MOST_OPEN = 4096

    def __init__(self, window: int):
        self.window = window
        self.levels = np.zeros(window + 1, np.int64)
        self.open: list[list[list[tuple]]] = [[] for _ in range(window + 1)]
        self.n_open = 0

    def add(self, doc: object, ids: bytes) -> Iterator[list[tuple]]:
        total, full = len(ids) // WIDTH, self.window * WIDTH
        cut = len(ids) - len(ids) % full
        for at in range(0, cut, full):
            yield [(doc, at // WIDTH, ids[at : at + full], total)]
        if cut < len(ids):
            piece = (doc, cut // WIDTH, ids[cut:], total)
            yield from self.place(piece)

    def place(self, piece: tuple) -> Iterator[list[tuple]]:
        size, n, most = len(piece[2]) // WIDTH, self.levels, self.window
        # Moving a window from level h to h + size changes the sum of squares by twice this; a
        # new window changes it by 2 n[size] + 1, and a completed one leaves the count.
        change = n[size + 1 : most] - n[1 : most - size] + 1.0
        change = np.append(change, 0.5 - n[most - size])
        change[n[1 : most - size + 1] == 0] = np.inf
        best = int(change.argmin())
        if change[best] < n[size] + 0.5:
            level = best + 1
            pieces = self.open[level].pop()
            n[level] -= 1
            self.n_open -= 1
        else:
            level, pieces = 0, []
        pieces.append(piece)
        if level + size == most:
            yield pieces
            return
        self.open[level + size].append(pieces)
        n[level + size] += 1
        self.n_open += 1
        if self.n_open > self.MOST_OPEN:
            yield from self.close()

    def close(self) -> Iterator[list[tuple]]:
        """Pour what the open windows hold into full ones, cutting pieces at their ends; only the last is part full."""
        held = [piece for level in reversed(self.open) for pieces in level for piece in pieces]
        self.__init__(self.window)
        filled, room = [], self.window
        for doc, start, ids, total in held:
            while ids:
                part, ids = ids[: room * WIDTH], ids[room * WIDTH :]
                filled.append((doc, start, part, total))
                start += len(part) // WIDTH
                room -= len(part) // WIDTH
                if not room:
                    yield filled
                    filled, room = [], self.window
        if filled:
            yield filled


def pack(
    docs: DataFrame, tokenizer: str | None = None, window: int = 2048, end_id: int = 1, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per piece: the key, ``start`` (ids of the document before it), ``length``,
    ``ids`` (little-endian 32-bit), ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset``.

    ``tokenizer`` is the JSON file of a byte-level vocabulary, at the same path on every machine;
    by default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names. Strings of added
    tokens in a text become those tokens. ``end_id`` ends each document, so that an empty or null text
    is one id long. Every task packs the documents it reads and leaves one window part full.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    end = np.array([end_id], "<u4").tobytes()
    fields = [
        T.StructField(key, docs.schema[key].dataType),
        *[T.StructField(n, T.LongType()) for n in ("start", "length")],
        T.StructField("ids", T.BinaryType()),
        *[T.StructField(n, T.LongType()) for n in ("ids_crc32", "doc_tokens", "sequence_id", "offset")],
    ]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, packer = words_of(path), Packer(window)
        # Tasks number their windows in ranges of their own, so that a repeated task agrees.
        sequence = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []

        def out(windows: Iterator[list[tuple]]) -> None:
            nonlocal sequence
            for pieces in windows:
                offset = 0
                for doc, start, ids, total in pieces:
                    n = len(ids) // WIDTH
                    rows.append((doc, start, n, ids, zlib.crc32(ids), total, sequence, offset))
                    offset += n
                sequence += 1

        def batch(schema: pa.Schema) -> pa.RecordBatch:
            columns = zip(*rows, strict=True) if rows else [()] * len(schema)
            made = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
            rows.clear()
            return made

        schema = None
        for got in batches:
            schema = schema or _arrow(got.schema.field(0).type, fields)
            for doc, value in zip(got.column(0).to_pylist(), got.column(1), strict=True):
                out(packer.add(doc, words.text(value.as_py() or "") + end))
                if len(rows) >= 4096:
                    yield batch(schema)
        if schema:
            out(packer.close())
            yield batch(schema)

    return docs.select(key, F.col(text).cast("string")).mapInArrow(packed, T.StructType(fields))


def _arrow(key_type: pa.DataType, fields: list[T.StructField]) -> pa.Schema:
    kinds = {"binary": pa.binary(), "bigint": pa.int64()}
    return pa.schema([(f.name, kinds[f.dataType.simpleString()] if i else key_type) for i, f in enumerate(fields)])
