"""Versions of the marketplace tables, each published whole.

A version lists the Parquet folders that make up each table.  A change adds folders
to a table that only grows, or puts a new folder in place of the old ones, and leaves
all other tables as they are.  All data is written first and the list last, so readers
see every related change or none, and a failed job changes nothing.  One job or stream
writes to a catalogue at a time.

A stream names its micro-batches: one that was published before is known as such.
Ids given to rows that were deleted again are kept in ``last_ids``, so none is used twice.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapak.schemas import MARKETPLACE_TABLES, SCHEMAS
from lapak.sources.tables import Tables, table_exists, table_path


@dataclass(frozen=True)
class Version:
    number: int = 0
    parts: dict[str, list[str]] = field(default_factory=dict)
    last_ids: dict[str, int] = field(default_factory=dict)
    batch: int = -1


class Catalogue:
    """Versions of the tables stored in ``root`` (none without it), kept in ``folder``; ``root`` itself is only read."""

    def __init__(self, spark: SparkSession, folder: str, root: str | None = None):
        self.spark, self.folder, self.root = spark, folder.rstrip("/"), root
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._files = self._hadoop.Path(self.folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def current(self) -> Version:
        """The latest version; before any change, the stored tables."""
        pattern = self._hadoop.Path(f"{self.folder}/versions/*.json")
        names = sorted(str(status.getPath()) for status in self._files.globStatus(pattern) or [])
        if names:
            return Version(**json.loads(self.spark.read.text(names[-1], wholetext=True).first()[0]))
        stored = [name for name in MARKETPLACE_TABLES if self.root and table_exists(self.spark, self.root, name)]
        return Version(parts={name: [table_path(self.root, name)] for name in stored})

    def read(self, name: str, schema: str | None = None, version: Version | None = None) -> DataFrame:
        """One table of a version (the current one by default); empty if nothing was written to it."""
        parts = (version or self.current()).parts.get(name)
        return self.spark.read.parquet(*parts) if parts else self.spark.createDataFrame([], schema or SCHEMAS[name])

    def tables(self, version: Version | None = None, **others: DataFrame) -> Tables:
        """All marketplace tables of a version, and ``others`` beside or instead of them."""
        version = version or self.current()
        held = {name: self.read(name, version=version) for name in MARKETPLACE_TABLES if name not in others}
        return Tables(self.spark, self.root, held | others, version.last_ids)

    def publish(
        self,
        added: dict[str, DataFrame] | None = None,
        replaced: dict[str, DataFrame] | None = None,
        last_ids: dict[str, int] | None = None,
        batch: int | None = None,
    ) -> Version:
        """Write rows ``added`` to tables and tables ``replaced`` as one new version."""
        old = self.current()
        parts = dict(old.parts)
        for grows, tables in ((True, added or {}), (False, replaced or {})):
            for name, rows in tables.items():
                path = f"{self.folder}/data/{name}/{uuid.uuid4().hex}"
                if name in SCHEMAS:
                    rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields])
                rows.write.parquet(path)
                parts[name] = [*parts.get(name, []), path] if grows else [path]
        new = Version(old.number + 1, parts, old.last_ids | (last_ids or {}), old.batch if batch is None else batch)
        self._write(f"{self.folder}/versions/{new.number:012d}.json", json.dumps(asdict(new)))
        return new

    def _write(self, path: str, text: str) -> None:
        """Let a finished file appear under its name at once."""
        target, draft = self._hadoop.Path(path), self._hadoop.Path(f"{path}.{uuid.uuid4().hex}")
        out = self._files.create(draft, False)
        out.write(bytearray(text.encode()))
        out.close()
        if self._files.exists(target) or not self._files.rename(draft, target):
            raise RuntimeError(f"another writer published {path}")
