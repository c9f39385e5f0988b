"""Versioned Parquet tables with atomic commits.

Every write goes to a new `version=N` subdirectory and becomes visible only once it is recorded in `_commits`. If a job
fails midway, readers still see the previous snapshot, and nothing is ever overwritten or deleted. Commits are numbered
consecutively and each describes a full snapshot, so the latest is found by binary search without listing the log.
Concurrent writers are not supported.
"""

import json
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import count
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, desc, expr
from pyspark.sql.types import StructType

from tasteloom.primitives.bitmaps import (
    POSITION,
    bitmap_fits_broadcast,
    split_by_bitmap,
)
from tasteloom.primitives.ordering import top_per_group
from tasteloom.sources.files import Folder


class Commit(NamedTuple):
    """A commit log entry. `parts` holds a `[version, n_writes]` pair for each version directory in the snapshot."""

    number: int
    version: int
    label: str
    parts: list[list[int]]
    layout: dict


class VersionedTable:
    """A merge-on-read table that supports overwrites, and merges whose cost depends only on the new rows.

    Layout options are needed only for writing; they are stored with each commit, so readers need just the path.
    Rows are deduplicated by `keys`, keeping the last merged row or, with `newest_by`, the first row with the greatest
    value in that column. To keep reads fast, a keyed table is fully compacted after `max_changes` merges, and an
    append-only table compacts that many parts of one tier into one part of the next. None disables compaction.
    Set `wide` on a keyed table whose rows are much larger than their keys, so that reads shuffle only the keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        newest_by: str | None = None,
        partition_by: Sequence[str] = (),
        max_changes: int | None = 32,
        wide: bool = False,
    ):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self._layout = {"keys": list(keys), "newest_by": newest_by, "wide": wide}
        self._partition_by = list(partition_by)
        self._max_changes = max_changes

    def newest(self, as_of: int | None = None) -> Commit | None:
        """Return the latest commit, optionally at or before version `as_of`, or None if there is none."""
        upper_bound = next(
            2**power
            for power in count()
            if not self._folder.exists(f"_commits/{2**power}")
        )
        number = bisect_left(
            range(1, upper_bound),
            True,
            key=lambda n: not self._folder.exists(f"_commits/{n}"),
        )
        if as_of is not None:
            number = bisect_right(
                range(1, number + 1), as_of, key=lambda n: self._commit(n).version
            )
        return self._commit(number)

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return self.version_of(label) is not None

    def version_of(self, label: str) -> int | None:
        """Return the version committed with this label, or None if there is none."""
        attempts = (
            self._commit(int(number))
            for number in self._folder.names(_label_folder(label))
        )
        return next(
            (commit.version for commit in attempts if commit and commit.label == label),
            None,
        )

    def is_occupied(self) -> bool:
        """Return whether the directory contains a commit or any files that the table does not manage."""
        managed_prefixes = ("version=", "_commits", "_labels")
        return bool(self.newest()) or any(
            not name.startswith(managed_prefixes) for name in self._folder.names()
        )

    def current_paths(self) -> list[str]:
        """Return the version directories in the latest snapshot."""
        return self._paths(latest.parts) if (latest := self.newest()) else []

    def superseded_paths(self) -> list[str]:
        """Return the version directories outside the latest snapshot, for cleanup by a retention policy."""
        all_paths = {
            f"{self.path}/{name}"
            for name in self._folder.names()
            if name.startswith("version=")
        }
        return sorted(all_paths - set(self.current_paths()))

    def replace(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the table with `rows` and return the committed snapshot."""
        return self._read(self._write(rows, [], label))

    def merge(self, rows: DataFrame, label: str = "") -> None:
        """Upsert rows with unique keys, or append if the table has no keys. Skip an already committed `label`."""
        if label and self.has(label):
            return
        commit = self._write(
            rows, latest.parts if (latest := self.newest()) else [], label
        )
        while (limit := self._max_changes) and len(commit.parts) > limit:
            start = 0 if self._layout["keys"] else len(commit.parts) - limit
            retained_parts, parts_to_compact = (
                commit.parts[:start],
                commit.parts[start:],
            )
            if retained_parts and parts_to_compact[0][1] > parts_to_compact[-1][1]:
                break
            rows = self._read(commit._replace(parts=parts_to_compact))
            commit = self._write(
                rows,
                retained_parts,
                n_writes=sum(n_writes for _, n_writes in parts_to_compact),
            )

    def schema(self, as_of: int | None = None) -> StructType:
        """Return the schema recorded at write time."""
        return StructType.fromJson(self._require(as_of).layout["schema"])

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the one at version `as_of`. Later writes do not affect the result."""
        return self._read(self._require(as_of))

    def read_unmerged(self) -> DataFrame:
        """Read the latest snapshot without deduplicating. This avoids a shuffle but may return superseded rows."""
        commit = self._require(None)
        return self._read(commit._replace(layout={**commit.layout, "keys": []}))

    def _read(self, commit: Commit) -> DataFrame:
        paths = self._paths(commit.parts)
        layout = commit.layout
        columns = StructType.fromJson(layout["schema"]).names
        keys = layout["keys"]

        def scan(*version_paths: str, extra_exprs: Sequence[str] = ()) -> DataFrame:
            schema = StructType.fromJson(layout["schema"]).add("version", "integer")
            reader = self.spark.read.schema(schema).option("basePath", self.path)
            return reader.parquet(*version_paths).select(
                *columns, "version", *map(expr, extra_exprs)
            )

        if not keys or len(paths) == 1:
            return scan(*paths).drop("version")
        order = (
            [desc(layout["newest_by"]), asc("version")]
            if layout["newest_by"]
            else [desc("version")]
        )
        if layout.get("wide"):
            df = scan(
                *paths,
                extra_exprs=[
                    "xxhash64(_metadata.file_path) AS _file",
                    f"_metadata.row_index AS {POSITION}",
                ],
            )
            if bitmap_fits_broadcast(df, df.count()):
                current_df, _ = split_by_bitmap(
                    df, top_per_group(df, keys, order, 1), ["_file"]
                )
                return current_df.select(columns)
        base, changes = scan(paths[0]), scan(*paths[1:])
        candidates = (
            changes.unionByName(base.join(changes, keys, "left_semi"))
            if layout["newest_by"]
            else changes
        )
        latest_records = top_per_group(candidates, keys, order, 1)
        return (
            base.join(changes, keys, "left_anti")
            .select(columns)
            .union(latest_records.select(columns))
        )

    def _write(
        self,
        rows: DataFrame,
        retained_parts: list[list[int]],
        label: str = "",
        n_writes: int = 1,
    ) -> Commit:
        last = self.newest() or Commit(0, 0, "", [], {})
        version = next(
            version
            for version in count(last.version + 1)
            if not self._folder.exists(f"version={version}")
        )
        rows.write.parquet(
            f"{self.path}/version={version}", partitionBy=self._partition_by or None
        )
        layout = {**self._layout, "schema": rows.schema.jsonValue()}
        commit = Commit(
            last.number + 1,
            version,
            label,
            [*retained_parts, [version, n_writes]],
            layout,
        )
        if label:
            self._folder.create(f"{_label_folder(label)}/{commit.number}")
        temp_path = f"_commits/draft-{uuid.uuid4().hex}"
        self._folder.create(temp_path, json.dumps(commit._asdict()))
        self._folder.rename(temp_path, f"_commits/{commit.number}")
        return commit

    def _commit(self, number: int) -> Commit | None:
        commit_path = f"_commits/{number}"
        return (
            Commit(**json.loads(self._folder.read(commit_path)))
            if self._folder.exists(commit_path)
            else None
        )

    def _require(self, as_of: int | None) -> Commit:
        if commit := self.newest(as_of):
            return commit
        raise FileNotFoundError(f"No table has been written to {self.path}.")

    def _paths(self, parts: list[list[int]]) -> list[str]:
        return [f"{self.path}/version={version}" for version, _ in parts]


def _label_folder(label: str) -> str:
    """Return the directory that records the commit numbers attempted with this label."""
    return f"_labels/{quote(label, safe='')}"


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot of a table written by any job in this package."""
    return VersionedTable(spark, path).read()


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `rows` and return the committed snapshot."""
    return VersionedTable(rows.sparkSession, path).replace(rows)
