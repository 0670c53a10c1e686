"""Tables whose rows can change: every change writes a whole new version, which one rename makes current.

    <table>/version-000001/_batch_id=0/...    first version
    <table>/version-000001/_batch_id=1/...    appended to it
    <table>/version-000002/_batch_id=1/...    rewritten, with earlier appends inside

Appends add one folder to the current version, as in ``parquet_table``. Rewrites go to a folder that
readers don't look at, and become the next version when they are complete. A run that stops leaves
the old table or the new one, never a part. Rows keep the columns that name their commit, so the
table as it stood at an earlier time can be read from any later version.

One writer at a time is assumed, and a file system that renames folders in one step. Nothing is ever
deleted here: ``superseded`` lists the folders that the table's owner may remove.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources import parquet_table
from tidemark.sources.parquet_table import BATCH_COL

VERSION = re.compile(r"version-(\d+)(-first)?")  # "first": earlier versions must not be read any more


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _folders(self, path: str) -> list[str]:
        fs, folder = parquet_table._hadoop(self.spark, path)
        return [s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory()] if fs.exists(folder) else []

    def _versions(self) -> list[tuple[int, str]]:
        """All whole versions, also those that must not be read, by number."""
        found = ((VERSION.fullmatch(name), name) for name in self._folders(self.path))
        return sorted((int(match[1]), name) for match, name in found if match)

    def _readable(self) -> dict[int, str]:
        known = self._versions()
        first = max((number for number, name in known if name.endswith("-first")), default=0)
        return {number: name for number, name in known if number >= first}

    def versions(self) -> list[int]:
        """The versions that can be read, the current one last."""
        return list(self._readable())

    def superseded(self) -> list[str]:
        """Folders of versions that are not current."""
        return [f"{self.path}/{name}" for _, name in self._versions()[:-1]]

    def folder(self, version: int | None = None) -> str:
        readable = self._readable()
        if not readable or (version is not None and version not in readable):
            raise LookupError(f"{self.path} has no readable version {version or ''}".rstrip())
        return f"{self.path}/{readable[version or max(readable)]}"

    def read(self, version: int | None = None) -> DataFrame:
        """The rows of the current or an earlier version."""
        return self.spark.read.parquet(self.folder(version)).drop(BATCH_COL)

    def _last_batch(self) -> int:
        ids = [int(name.split("=")[1]) for name in self._folders(self.folder()) if name.startswith(f"{BATCH_COL}=")]
        return max(ids, default=0)

    def rewrite(self, rows: DataFrame, forget: bool = False) -> int:
        """Make ``rows`` the next version of the table and return its number.

        With ``forget``, earlier versions can't be read from then on.
        """
        number, name = self._versions()[-1] if self._versions() else (0, None)
        batch = self._last_batch() if name else 0
        staged = f"{self.path}/staged-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(f"{staged}/{BATCH_COL}={batch}")
        fs, source = parquet_table._hadoop(self.spark, staged)
        target = parquet_table._hadoop(self.spark, f"{self.path}/version-{number + 1:06d}{'-first' if forget else ''}")[1]
        if self._versions()[-1:] != ([(number, name)] if name else []) or not fs.rename(source, target):
            raise FileExistsError(f"{self.path} was changed by another writer after version {number}")
        return number + 1

    def append(self, rows: DataFrame) -> DataFrame | None:
        """Add ``rows`` as one commit and return them as written; None, and no commit, if there are none.

        Columns that the rows lack are null. Columns that the table lacks raise an error: they would
        be lost to readers, so the table has to be rewritten with them first.
        """
        current = self.read().schema
        unknown = set(rows.columns) - set(current.fieldNames())
        if unknown:
            raise ValueError(f"{self.path} has no columns {sorted(unknown)}")
        aligned = [(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in current.fields]
        batch, folder = self._last_batch() + 1, self.folder()
        commit, staged = f"{BATCH_COL}={batch}", f"{self.path}/staged-{uuid.uuid4().hex[:12]}"
        # Rows meet in few files; many rows are split. Without rows there is no folder to add.
        rows.select(*aligned, F.lit(batch).alias(BATCH_COL)).hint("rebalance").write.partitionBy(BATCH_COL).parquet(staged)
        if commit not in self._folders(staged):
            return None
        fs, source = parquet_table._hadoop(self.spark, f"{staged}/{commit}")
        target = parquet_table._hadoop(self.spark, f"{folder}/{commit}")[1]
        if fs.exists(target) or not fs.rename(source, target):
            raise FileExistsError(f"commit {batch} of {folder} could not be added")
        return self.spark.read.schema(current).parquet(f"{folder}/{commit}")
