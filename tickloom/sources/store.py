"""Parquet tables with atomic commits, so interrupted jobs can be restarted safely.

Each write is staged in a hidden directory, then renamed to ``commit=NUMBER-MODE-LABEL``. Readers
never see a partial write, and committed files are never modified or deleted. As with a streaming
checkpoint, the file system must support atomic directory renames, and a table supports only one
writer at a time.
"""

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from tickloom.operators import keyed
from tickloom.session import preferring
from tickloom.sources.folders import Folder
from tickloom.workspace import Action, checkpoint, run_in_parallel

COMMIT = "commit"
APPEND = "append"
REPLACE = "replace"
MERGE = "merge"
_COMMIT_FOLDER_PATTERN = re.compile(
    rf"{COMMIT}=(\d+)-({APPEND}|{REPLACE}|{MERGE})-([\w-]*)"
)

# Metadata column with the number of the commit that first wrote the row. Preserved by compaction.
WRITTEN_IN = "written_in"

# Top-level partition column of a time-partitioned table.
PERIOD = "period"

# Sentinel for empty strings, which Spark would otherwise write to the null partition.
_EMPTY_PARTITION = "__EMPTY__"


def day_partition(timestamp_col: str) -> str:
    """Return a ``period`` expression for the UTC date, which covers a full trading session."""
    return f"date_from_unix_date(int(unix_seconds({timestamp_col}) DIV 86400))"


class Commit(NamedTuple):
    """Metadata for a completed write."""

    number: int
    mode: str
    label: str

    @property
    def folder(self) -> str:
        return f"{COMMIT}={self.number:010d}-{self.mode}-{self.label}"


class Table:
    """A Parquet table stored as a sequence of atomic commits.

    A write may have a label, such as a micro-batch ID. Later writes with the same label are
    skipped, which makes batch replays idempotent. ``period`` is a SQL expression for the top-level
    partition: a date that never changes for a given row, such as its month.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        period: str | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = [PERIOD, *partition_by] if period else list(partition_by)
        self.sort_by = list(sort_by)
        self.period = period

    @classmethod
    def like(cls, df: DataFrame, path: str, **table_options) -> Self:
        """Return a table at ``path`` with the schema of ``df``."""
        return cls(df.sparkSession, path, df.schema, **table_options)

    def commits(self) -> list[Commit]:
        """List all commits, oldest first."""
        matches = (
            _COMMIT_FOLDER_PATTERN.fullmatch(name) for name in self.folder.names()
        )
        return [Commit(int(match[1]), match[2], match[3]) for match in matches if match]

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self.commits())

    def has(self, label: str) -> bool:
        """Return whether a commit with this label exists."""
        return self.written(label) is not None

    def written(self, label: str) -> "Written | None":
        """Return the committed write with this label, if any."""
        return next(
            (Written(self, c) for c in self.commits() if c.label == label), None
        )

    def superseded_folders(self) -> list[str]:
        """List replaced or merged commit directories that a retention policy may delete.

        The latest labelled commit is excluded because its batch might still be replayed.
        """
        commits = self.commits()
        retained = {
            *_get_active_commits(commits),
            *[commit for commit in commits if commit.label][-1:],
        }
        return [
            self.folder.child(commit.folder)
            for commit in commits
            if commit not in retained
        ]

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self.read_commits(_get_active_commits(self.commits()))

    def read_commits(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the rows written by the given commits."""
        return self._public(self._scan(commits))

    def read_stream(self, label_prefix: str = "", **options) -> DataFrame:
        """Stream appends in commit order. Commits are split only if ``options`` cap batch size."""
        reader = self.spark.readStream.schema(self.schema)
        reader = reader.options(recursiveFileLookup=True, **options)
        return reader.parquet(f"{self.folder.path}/{COMMIT}=*-{APPEND}-{label_prefix}*")

    def read_latest(self, keys: Sequence[str]) -> DataFrame:
        """Read the latest row for each key. Keys must be unique within a commit."""
        return self._latest(_get_active_commits(self.commits()), keys)

    def unseen(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table."""
        if not self.exists():
            return df
        df = checkpoint(df)
        return keyed.anti_join(df, keyed.pruned_lookup(self.read(), df, keys), keys)

    def append(self, df: DataFrame, label: str = "") -> "Written":
        """Append ``df`` to the table."""
        return self._write(df, APPEND, label)

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> "Written":
        """Append the rows whose key is not already in the table."""
        return self.append(self.unseen(df, keys))

    def replace(
        self, df: DataFrame, label: str = "", after: Sequence[Action] = ()
    ) -> "Written":
        """Overwrite the table with ``df``, committing once the ``after`` actions succeed."""
        return self._write(df, REPLACE, label, after)

    def compact(self) -> None:
        """Compact all active commits into one, so reads are a plain scan of a few files."""
        self._write(self._scan(_get_active_commits(self.commits())), REPLACE, "")

    def _write(
        self, df: DataFrame, mode: str, label: str, after: Sequence[Action] = ()
    ) -> "Written":
        commits = self.commits()
        commit = next((c for c in commits if label and c.label == label), None)
        if commit is None:
            commit = Commit(commits[-1].number + 1 if commits else 1, mode, label)
            if not _COMMIT_FOLDER_PATTERN.fullmatch(commit.folder):
                raise ValueError(
                    f"A label holds only letters, digits, '_' and '-': {label!r}"
                )
            staging_dir = f"_pending-{uuid.uuid4().hex}"
            df = self._arrange(self._conform(df, commit))
            run_in_parallel(
                self.spark,
                lambda: self._save(df, self.folder.child(staging_dir)),
                *after,
            )
            self.folder.rename(staging_dir, commit.folder)
        return Written(self, commit)

    def _conform(self, df: DataFrame, commit: Commit) -> DataFrame:
        commit_expr = (
            WRITTEN_IN
            if WRITTEN_IN in df.columns
            else f"{commit.number}L AS {WRITTEN_IN}"
        )
        casts = (
            f"CAST({field.name} AS {_sql(field)}) AS {field.name}"
            for field in self.schema
        )
        df = self._with_period(df.selectExpr(*casts, commit_expr))
        return self._rename_partitions(df, "", _EMPTY_PARTITION)

    def _with_period(self, df: DataFrame) -> DataFrame:
        return df.withColumn(PERIOD, F.expr(self.period)) if self.period else df

    def _public(self, df: DataFrame) -> DataFrame:
        return df.drop(WRITTEN_IN, *([PERIOD] if self.period else []))

    def _arrange(self, df: DataFrame) -> DataFrame:
        """Sort rows for data skipping.

        Range partitioning splits a large partition across tasks, each writing only a few files.
        """
        sort_cols = [*self.partition_by, *self.sort_by]
        if self.partition_by and self.sort_by:
            df = df.repartitionByRange(*sort_cols)
        return df.sortWithinPartitions(*sort_cols) if sort_cols else df

    def _save(self, df: DataFrame, path: str) -> None:
        # Spark's default timestamp encoding has no statistics, which prevents data skipping.
        timestamp_conf = "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
        with preferring(df.sparkSession, *timestamp_conf):
            df.write.partitionBy(self.partition_by).parquet(path)

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the given commits, including the internal ``WRITTEN_IN`` and ``PERIOD`` columns."""
        schema = StructType([*self.schema, StructField(WRITTEN_IN, LongType())])
        if self.period:
            schema.add(PERIOD, DateType())
        if not (paths := self._paths(commits)):
            null_exprs = (
                f"CAST(NULL AS {_sql(field)}) AS {field.name}" for field in schema
            )
            return self.spark.range(1).filter("false").selectExpr(*null_exprs)
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )
        return self._rename_partitions(df, _EMPTY_PARTITION, "").selectExpr(
            *schema.names
        )

    def _paths(self, commits: Sequence[Commit]) -> list[str]:
        """List the paths to scan. A merge supersedes the same partitions in all earlier commits."""
        if all(commit.mode != MERGE for commit in commits):
            return [self.folder.child(commit.folder) for commit in commits]
        paths, merged_periods = [], set()
        for commit in reversed(commits):
            periods = self._periods(commit) - merged_periods
            paths += [
                self.folder.child(f"{commit.folder}/{name}") for name in sorted(periods)
            ]
            merged_periods |= periods if commit.mode == MERGE else set()
        return paths

    def _periods(self, commit: Commit) -> set[str]:
        names = Folder(self.spark, self.folder.child(commit.folder)).names()
        return {name for name in names if name.startswith(f"{PERIOD}=")}

    def _latest(self, commits: list[Commit], keys: Sequence[str]) -> DataFrame:
        if [commit.mode for commit in commits] == [APPEND]:
            return self.read_commits(commits)
        return self._public(keyed.latest(self._scan(commits), keys, WRITTEN_IN))

    def _rename_partitions(self, df: DataFrame, old: str, new: str) -> DataFrame:
        partition_fields = (
            field for field in self.schema if field.name in self.partition_by
        )
        string_cols = [
            field.name for field in partition_fields if field.dataType == StringType()
        ]
        replacements = {
            c: F.when(F.col(c) == old, new).otherwise(F.col(c)) for c in string_cols
        }
        return df.withColumns(replacements) if replacements else df


class Written(NamedTuple):
    """The result of a committed write."""

    table: Table
    commit: Commit

    def read(self) -> DataFrame:
        """Read the rows stored by this commit."""
        return self.table.read_commits([self.commit])


class KeyedTable(Table):
    """A merge-on-read table with one row per key and last-write-wins semantics.

    Each upsert writes a delta commit, which ``read`` applies on top of the base data. Once there
    are ``max_commits`` deltas, they are compacted into the base, rewriting only the affected period
    partitions. ``keep`` is a SQL predicate; upserting a row that fails it deletes the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        keep: str = "true",
        max_commits: int = 200,
        **table_options,
    ):
        super().__init__(spark, path, schema, **table_options)
        self.keys = list(keys)
        self.keep = keep
        self.max_commits = max_commits

    def read(self) -> DataFrame:
        base_commits, delta_commits = self._bulk_and_layers()
        df = self.read_commits(base_commits)
        if delta_commits:
            df = keyed.upsert(df, self._latest(delta_commits, self.keys), self.keys)
        return df.filter(self.keep)

    def lookup(self, batch_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Return the rows matching ``batch_df`` on all key columns, or on the subset in ``by``.

        Only matching rows are merged. If the lookup columns determine the period, other partitions
        are pruned. A lookup on the table's leading string sort column also skips row groups.
        """
        by = list(by or self.keys)
        versions = self._scan(_get_active_commits(self.commits()))
        if by == self.sort_by[:1] and self.schema[by[0]].dataType == StringType():
            versions = versions.filter(keyed.build_pushdown_filter(batch_df, by[0]))
        if self.period and set(re.findall(r"\w+", self.period)) & set(by):
            batch_df = self._with_period(batch_df)
            by = [*by, PERIOD]
        versions = keyed.pruned_lookup(versions, batch_df, by)
        return self._public(keyed.latest(versions, self.keys, WRITTEN_IN)).filter(
            self.keep
        )

    def compact(self) -> None:
        base_commits, delta_commits = self._bulk_and_layers()
        if not self.period:
            df = self.read()
            sort_cols = dict.fromkeys([*self.sort_by, *self.keys])
            self.replace(df.repartitionByRange(*sort_cols) if self.sort_by else df)
        elif delta_commits:
            # Safe to collect: at most one row per calendar day. Tombstones are retained so that
            # every affected partition appears in the merge commit.
            days = (
                self._scan(delta_commits)
                .select(F.unix_date(PERIOD))
                .distinct()
                .collect()
            )
            days = [day for (day,) in days]
            is_affected = F.unix_date(PERIOD).isin(days) | F.isnull(PERIOD) & F.lit(
                None in days
            )
            versions = self._scan(base_commits + delta_commits).filter(is_affected)
            self._write(keyed.latest(versions, self.keys, WRITTEN_IN), MERGE, "")

    def upsert(
        self, df: DataFrame, label: str = "", after: Sequence[Action] = ()
    ) -> Written:
        """Upsert ``df``, which must have unique keys.

        The ``after`` actions run in parallel with the write, which is committed only once they
        succeed. If the label is already committed, both the write and the actions are skipped.
        """
        result = self._write(df, APPEND, label, after)
        if len(self._bulk_and_layers()[1]) >= self.max_commits:
            self.compact()
        return result

    def _bulk_and_layers(self) -> tuple[list[Commit], list[Commit]]:
        commits = _get_active_commits(self.commits())
        base_count = 1 + sum(commit.mode == MERGE for commit in commits)
        return commits[:base_count], commits[base_count:]


def _get_active_commits(commits: list[Commit]) -> list[Commit]:
    """Return the commits from the latest overwrite onward, excluding compacted deltas."""
    start = max(
        (i for i, commit in enumerate(commits) if commit.mode == REPLACE), default=0
    )
    last_merge = max(
        (commit.number for commit in commits if commit.mode == MERGE), default=0
    )
    later = commits[start + 1 :]
    return commits[start : start + 1] + [
        c for c in later if c.mode == MERGE or c.number > last_merge
    ]


def _sql(field: StructField) -> str:
    return field.dataType.simpleString()
