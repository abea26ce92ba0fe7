"""Merge-on-read upserts on plain Parquet.

Each upsert writes only its own rows to a new numbered directory, then adds a commit marker. Readers
merge the committed directories and deduplicate by key. As a result, write cost is independent of
table size, a failed write leaves the table unchanged, and writes are idempotent. Concurrent writers
are not supported. Files are never deleted or modified in place.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from quarterwatt.columns import TIMESTAMP
from quarterwatt.functions.clock import DAY, bucket_number
from quarterwatt.operators.incremental import Scope
from quarterwatt.operators.versions import upsert_rows, deduplicate_by_precedence
from quarterwatt.storage import files

_COMMIT_MARKER = "_COMPLETE"
_COMMIT_FOLDER_PATTERN = re.compile(r"(\d+)-since-(\d+)")
_DAY = "_day"
_DELETED = "_deleted"
_WRITE = "_write"


class _Commit(NamedTuple):
    """A commit directory. It supersedes all earlier commits numbered `since` or higher."""

    number: int
    since: int


@dataclass(frozen=True)
class KeyedTable:
    """A table defined by a DDL `schema`, with one row per combination of `keys`.

    The version of a row with the highest `precedence` is kept, regardless of write order. Without a
    precedence, the last write wins. Files are sorted by day of the key column `time` to enable data
    skipping. An upsert triggers compaction when the number of active commits exceeds `max_folders`.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    precedence: Column | str | None = None
    time: str | None = TIMESTAMP
    max_folders: int = 24

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._live_writes())

    def version(self) -> int:
        """Return the latest commit number, which increases with every commit, or 0 if there are none."""
        return max((commit.number for commit in self._live_writes()), default=0)

    def read(self, scope: Scope | None = None) -> DataFrame:
        """Return a snapshot of the table, optionally filtered to `scope`. Later writes do not affect it."""
        commits = self._live_writes()
        if not commits:
            return self.spark.createDataFrame([], self.schema)
        return _drop_tombstones(self._combine(commits, scope))

    def upsert(self, rows: DataFrame, deleted: Column | None = None) -> DataFrame:
        """Upsert rows, deleting the keys of those that match `deleted`, and return the upserted rows.

        If the table has no `precedence`, `rows` must not contain duplicate keys.
        """
        commit_number = self._next_number()
        written_df = self._write(
            rows,
            lit(False) if deleted is None else deleted,
            _Commit(commit_number, since=commit_number),
        )
        if len(self._live_writes()) > self.max_folders:
            self.compact()
        return written_df

    def replace(self, rows: DataFrame) -> DataFrame:
        """Atomically overwrite the table with `rows` and return them as written."""
        return self._write(rows, lit(False), _Commit(self._next_number(), since=1))

    def compact(self) -> None:
        """Compact the active commits into a single commit partitioned by day.

        The output of an earlier compaction is skipped until newer commits total a quarter of its
        size, which avoids rewriting a long history for a few small batches.
        """
        commits = self._live_writes()
        if len(commits) < 2:
            return
        oldest_size, *newer_sizes = (
            files.get_size_in_bytes(self.spark, self._folder(commit))
            for commit in commits
        )
        if commits[0].since < commits[0].number and 4 * sum(newer_sizes) < oldest_size:
            commits = commits[1:]
        compacted_commit = _Commit(self._next_number(), since=commits[0].since)
        compacted_df = self._combine(commits).drop(_WRITE).hint("rebalance", _DAY)
        compacted_df.write.parquet(self._folder(compacted_commit), partitionBy=_DAY)
        self._mark_complete(compacted_commit)

    def obsolete_folders(self) -> list[str]:
        """List superseded or abandoned directories, which are safe to delete once no active reader uses them."""
        active_commits = self._live_writes()
        latest_version = self.version()
        return [
            self._folder(commit)
            for commit in self._all_writes()
            if commit.number < latest_version and commit not in active_commits
        ]

    def _write(self, rows: DataFrame, deleted: Column, commit: _Commit) -> DataFrame:
        rows = rows.select(
            *StructType.fromDDL(self.schema).names, deleted.alias(_DELETED)
        )
        if self.precedence is not None:
            rows = deduplicate_by_precedence(rows, self.keys, self.precedence)
        rows = rows.withColumn(
            _DAY, (bucket_number(self.time, DAY) if self.time else lit(0)).cast("int")
        )
        rows.sortWithinPartitions(_DAY).write.parquet(self._folder(commit))
        self._mark_complete(commit)
        return _drop_tombstones(self._scan(commit))

    def _folder(self, commit: _Commit) -> str:
        return f"{self.path}/{commit.number:08d}-since-{commit.since:08d}"

    def _all_writes(self) -> list[_Commit]:
        matches = map(
            _COMMIT_FOLDER_PATTERN.fullmatch, files.list_names(self.spark, self.path)
        )
        return sorted(
            _Commit(int(match[1]), int(match[2])) for match in matches if match
        )

    def _live_writes(self) -> list[_Commit]:
        active_commits: list[_Commit] = []
        for commit in reversed(self._all_writes()):
            is_superseded = active_commits and commit.number >= active_commits[-1].since
            if not is_superseded and files.exists(
                self.spark, f"{self._folder(commit)}/{_COMMIT_MARKER}"
            ):
                active_commits.append(commit)
        return active_commits[::-1]

    def _next_number(self) -> int:
        return 1 + max((commit.number for commit in self._all_writes()), default=0)

    def _mark_complete(self, commit: _Commit) -> None:
        files.write_bytes(self.spark, f"{self._folder(commit)}/{_COMMIT_MARKER}", b"")

    def _scan(self, commit: _Commit) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.schema}, {_DELETED} boolean, {_DAY} int"
        )
        return reader.parquet(self._folder(commit)).withColumn(
            _WRITE, lit(commit.number)
        )

    def _combine(self, commits: list[_Commit], scope: Scope | None = None) -> DataFrame:
        def merge_commits(selected_commits: list[_Commit]) -> DataFrame:
            df = reduce(DataFrame.unionByName, map(self._scan, selected_commits))
            if scope is not None:
                df = scope.narrow(df.where(scope.covers(col(_DAY))), stamp=self.time)
            precedence = _WRITE if self.precedence is None else self.precedence
            return (
                deduplicate_by_precedence(df, self.keys, precedence)
                if len(selected_commits) > 1
                else df
            )

        if self.precedence is None and len(commits) > 1:
            # The oldest commit holds most of the data; an anti-join avoids shuffling it while newer commits are small.
            base_df = merge_commits(commits[:1])
            return upsert_rows(base_df, merge_commits(commits[1:]), self.keys).select(
                base_df.columns
            )
        return merge_commits(commits)


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return rows.where(~col(_DELETED)).drop(_DAY, _DELETED, _WRITE)
