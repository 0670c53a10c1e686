"""Join the ordered texts of each group, one row at a time, so that no group is held in memory."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Digest:
    """The SHA-256 of parts joined by ``separator``, in hexadecimal."""

    def __init__(self, separator: bytes):
        self.separator, self.state = separator, None

    def add(self, part: bytes) -> None:
        if self.state is None:
            self.state = hashlib.sha256(part)
        else:
            self.state.update(self.separator + part)

    def value(self) -> str:
        return self.state.hexdigest()


class Joined:
    """The parts joined by ``separator``."""

    def __init__(self, separator: bytes):
        self.separator, self.parts = separator, bytearray()

    def add(self, part: bytes) -> None:
        if self.parts:
            self.parts += self.separator
        self.parts += part

    def value(self) -> str:
        return self.parts.decode()


def folded(rows: DataFrame, keys: list[str], order: list[str], part: str, name: str, fold: type, separator: str = "") -> DataFrame:
    """``keys`` and ``name``, the ``fold`` of the texts in column ``part`` of each group by ``order``.

    A group's rows pass through one task, which keeps only what the fold keeps.
    """
    between = separator.encode()

    def fold_sorted(batches):
        current, state = None, None
        for batch in batches:
            *columns, parts = (column.to_pylist() for column in batch.columns)
            done, values = [], []
            for key, piece in zip(zip(*columns, strict=True), parts, strict=True):
                if state is None or key != current:
                    if state is not None:
                        done.append(current)
                        values.append(state.value())
                    current, state = key, fold(between)
                state.add(piece)
            yield _batch(done, values)
        if state is not None:
            yield _batch([current], [state.value()])

    kinds = [rows.schema[key] for key in keys]
    arrow = [pa.int64() if k.dataType.typeName() == "long" else pa.int32() if k.dataType.typeName() == "integer" else pa.string() for k in kinds]

    def _batch(done: list[tuple], values: list[str]) -> pa.RecordBatch:
        columns = zip(*done, strict=True) if done else [[] for _ in keys]
        arrays = [pa.array(list(column), kind) for column, kind in zip(columns, arrow, strict=True)]
        return pa.RecordBatch.from_arrays([*arrays, pa.array(values, pa.string())], names=[*keys, name])

    schema = ", ".join([f"`{k.name}` {k.dataType.simpleString()}" for k in kinds] + [f"`{name}` string"])
    placed = rows.repartition(*keys).sortWithinPartitions(*keys, *order)
    return placed.select(*keys, F.col(part).cast("binary")).mapInArrow(fold_sorted, schema)
