"""Versioned Parquet tables with atomic writes.

Overwriting plain Parquet deletes the old data before the new data is committed. Instead,
each write goes to a new numbered folder and becomes visible only once Spark adds the
success marker, so readers never see a partial write. Nothing is ever deleted:
``superseded`` lists the folders that a retention job may expire. Concurrent writers
are not supported.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.operators.frames import create_literal_df, union_all
from starmill.operators.joins import sparse_lookup_join
from starmill.operators.staging import Stage, materialize, short_lived_tables
from starmill.schemas import Columns, to_ddl
from starmill.sources.folders import Folder

# Every write stays on disk until it is expired, so better compression is worth the extra CPU time.
_COMPRESSION = "zstd"

_SUCCESS_MARKER = "_SUCCESS"
_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_FOLDER_NAME_PATTERN = re.compile(
    r"(?P<number>\d{9})-(?P<kind>full|more|changes|dropped)-(?P<load_id>[\w.-]+)"
)


def new_load_id() -> str:
    """Generate a unique ID for a job run, recorded with each of the run's writes."""
    return uuid.uuid4().hex[:12]


class Write(NamedTuple):
    """A committed write.

    ``kind`` is ``full`` (a snapshot), ``more`` (an append), ``changes`` (the compacted
    changes since the last snapshot) or ``dropped`` (a tombstone for the table).
    """

    kind: str
    load_id: str
    path: str


class StoredTable:
    """A Parquet table that supports atomic overwrites and appends."""

    def __init__(self, spark: SparkSession, path: str, columns: Columns):
        self.spark = spark
        self.path = path
        self.columns = columns
        self._folder = Folder(spark, path)
        self._known_folders: list[re.Match] | None = None

    def become_sole_writer(self) -> None:
        """Cache the folder listing to avoid relisting on every batch. Assumes no other writers."""
        self._known_folders = self._folder_names()

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later writes."""
        return self._scan(self.current())

    def read_load(self, load_id: str) -> DataFrame:
        """Read the given load's latest write, even if it has been superseded."""
        return self._scan(
            [write for write in self.writes() if write.load_id == load_id][:1]
        )

    def replace(self, rows: DataFrame, load_id: str) -> None:
        """Overwrite the table with ``rows``."""
        self._write(rows, "full", load_id)

    def append(self, rows: DataFrame, load_id: str) -> None:
        """Append ``rows`` to the table."""
        self._write(rows, "more", load_id)

    def clear(self, load_id: str) -> None:
        """Truncate the table, creating it if necessary."""
        self._next_folder("full", load_id).touch(_SUCCESS_MARKER)

    def drop(self, load_id: str) -> None:
        """Mark the table as dropped without deleting its files."""
        if self.exists():
            self._next_folder("dropped", load_id).touch(_SUCCESS_MARKER)

    def exists(self) -> bool:
        """Return whether the table has been written and not dropped since."""
        return self.last_load() is not None

    def last_load(self) -> str | None:
        """Return the load ID of the latest write, so a restarted job can skip completed work."""
        return next((write.load_id for write in self.writes()), None)

    def writes(self) -> Iterator[Write]:
        """Yield the committed writes since the table was last dropped, newest first."""
        for match in reversed(self._folder_names()):
            folder = self._folder / match.group()
            if not folder.holds(_SUCCESS_MARKER):
                continue
            if match["kind"] == "dropped":
                return
            yield Write(match["kind"], match["load_id"], folder.path)

    def current(self) -> list[Write]:
        """Return the writes that make up the current table version, oldest first."""
        active_writes = []
        for write in self.writes():
            if (
                write.kind == "full"
                or not active_writes
                or active_writes[-1].kind != "changes"
            ):
                active_writes.append(write)
            if write.kind == "full":
                break
        return active_writes[::-1]

    def superseded(self) -> list[str]:
        """List the unreferenced folders, committed or not, that precede the latest write."""
        paths = [(self._folder / match.group()).path for match in self._folder_names()]
        active_paths = [write.path for write in self.current()]
        older_paths = paths[: paths.index(active_paths[-1]) if active_paths else -1]
        return [path for path in older_paths if path not in active_paths]

    def _write(self, rows: DataFrame, kind: str, load_id: str) -> None:
        typed_df = rows.selectExpr(
            *(
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in self.columns.items()
            )
        )
        writer = typed_df.write.option(_SUCCESS_MARKER_OPTION, "true").option(
            "compression", _COMPRESSION
        )
        writer.parquet(self._next_folder(kind, load_id).path)

    def _scan(self, writes: list[Write]) -> DataFrame:
        if not writes:
            return create_literal_df(self.spark, [], to_ddl(self.columns))
        return self.spark.read.schema(to_ddl(self.columns)).parquet(
            *(write.path for write in writes)
        )

    def _folder_names(self) -> list[re.Match]:
        if self._known_folders is not None:
            return self._known_folders
        return [
            match
            for name in self._folder.names()
            if (match := _FOLDER_NAME_PATTERN.fullmatch(name))
        ]

    def _next_folder(self, kind: str, load_id: str) -> Folder:
        version = (
            max(
                (int(latest["number"]) for latest in self._folder_names()[-1:]),
                default=0,
            )
            + 1
        )
        folder_name = f"{version:09d}-{kind}-{load_id}"
        if not (match := _FOLDER_NAME_PATTERN.fullmatch(folder_name)):
            raise ValueError(
                f"A load id takes letters, digits, '_', '.' and '-', not {load_id!r}."
            )
        if self._known_folders is not None:
            self._known_folders.append(match)
        return self._folder / folder_name


class KeyedTable(StoredTable):
    """A merge-on-read table in which new rows replace all older rows with the same key.

    An upsert writes only the incoming rows, so its cost scales with the change rather than
    the table. Reads filter out replaced rows with minimal shuffling of the rest. Once
    ``fold_after`` upserts accumulate, they are compacted into one write; the whole table is
    rewritten only when the changes have at least as many rows as the base snapshot. Rows
    with a null key are never replaced.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        key: Column,
        fold_after: int = 20,
    ):
        super().__init__(spark, path, columns)
        self.key = key
        self._fold_after = fold_after

    def upsert(self, rows: DataFrame, load_id: str) -> None:
        """Replace the rows of matching keys and insert the rest, compacting when needed."""
        self.append(rows, load_id)
        writes = self.current()
        if len(writes) <= self._fold_after:
            return
        base_writes = [write for write in writes if write.kind == "full"]
        delta_writes = writes[len(base_writes) :]
        with short_lived_tables() as stage:
            if self._scan(delta_writes).count() < self._scan(base_writes).count():
                self._write(self._latest_rows(delta_writes, stage), "changes", load_id)
            else:
                self.replace(self._latest_rows(writes, stage), load_id)

    def read(self) -> DataFrame:
        """Return the rows from the latest write of each key."""
        return self._latest_rows(self.current(), materialize)

    def _latest_rows(self, writes: list[Write], stage: Stage) -> DataFrame:
        if len(writes) <= 1:
            return self._scan(writes)
        write_dfs = [
            self._scan([write]).withColumns({"_key": self.key, "_write": F.lit(index)})
            for index, write in enumerate(writes)
        ]
        latest_by_key_df = stage(
            union_all(write_dfs[1:])
            .groupBy("_key")
            .agg(F.max("_write").alias("_latest"))
        )
        retained_df = sparse_lookup_join(
            union_all(write_dfs[:-1]), latest_by_key_df, "_key", stage
        ).filter(F.col("_write") >= F.coalesce("_latest", "_write"))
        return union_all(
            df.select(*self.columns) for df in (retained_df, write_dfs[-1])
        )
