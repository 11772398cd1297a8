"""A Parquet table that applies named batches of changes, each exactly once.

A batch writes new folders under ``data/`` and then publishes a small manifest under ``commits/``
listing the folders that now make up the table. Changes become visible only once that file exists,
and it also marks the batch as committed, so a job can fail at any point and be rerun safely.
Assumes a single writer.

The cost of a batch scales with its own size, not the table's: the manifest records each folder's
key range so that unaffected folders are skipped, and small folders are compacted as they
accumulate.
"""

import math
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartpath.plans.skew import null_safe_join
from cartpath.sources.folders import Location
from cartpath.sources.tables import empty_table

BatchId = int | str
MergeFunction = Callable[[DataFrame], DataFrame]

# Number of similarly sized folders in a partition that triggers compaction into one.
FOLDERS_PER_COMPACTION = 8

_PARTITION_COLUMN = "part"

# Per-folder statistics: the row count (``rows``) and the min and max of each indexed column.
_Manifest = dict[str, dict]


def _source_folder_column() -> Column:
    relative_path = F.substring_index("_metadata.file_path", "/data/", -1)
    return F.substring_index(relative_path, "/part-", 1).alias("_folder")


def _to_range_key(name: str) -> Column:
    """Cast a column to the string form used for key ranges; null sorts first."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def _preaggregate_key_ranges(df: DataFrame, indexed: Sequence[str]) -> DataFrame:
    """Pre-aggregate rows, preserving each ``_folder``'s key ranges, with counts in ``_rows``.

    Spark sorts all rows to compute a group's minimum string, but not for dates or timestamps.
    Within a year these sort like their strings, so each year's min and max are sufficient.
    """
    key_types = {dtype for _, dtype in df.select(*indexed).dtypes}
    if not key_types <= {"date", "timestamp_ntz"}:
        return df.withColumn("_rows", F.lit(1))
    min_row = F.struct(
        F.count("*").alias("_rows"), *(F.min(c).alias(c) for c in indexed)
    )
    max_row = F.struct(
        F.lit(0).cast("long").alias("_rows"), *(F.max(c).alias(c) for c in indexed)
    )
    by_year = df.groupBy("_folder", *map(F.year, indexed))
    return by_year.agg(F.array(min_row, max_row).alias("_ends")).select(
        "_folder", F.inline("_ends")
    )


class BatchTable:
    """An incrementally updated table stored at ``location``.

    Rows are partitioned by ``partition_expr``, typically a day or month, and sorted by the
    ``indexed`` columns.
    """

    def __init__(
        self,
        location: Location,
        partition_expr: Column | None = None,
        indexed: Sequence[str] = (),
    ):
        self._spark = location.spark
        self._data = location / "data"
        self._commits = location / "commits"
        self._part = partition_expr
        self._indexed = indexed

    def batches(self) -> list[str]:
        """Return the IDs of the committed batches, oldest first."""
        return [
            name.removesuffix(".json").split("-", 1)[1] for name in self._commit_names()
        ]

    def has(self, batch_id: BatchId) -> bool:
        """Return whether the batch has been committed."""
        return str(batch_id) in self.batches()

    def read(
        self, default_schema: StructType | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest snapshot. A table with no commits is empty, with ``default_schema``.

        If ``near`` is given, skip folders that cannot contain its values of the indexed columns.
        """
        latest = self._commit_at(-1)
        if latest is None:
            if default_schema is None:
                raise FileNotFoundError(f"no batch is recorded in {self._commits.path}")
            return empty_table(self._spark, default_schema)
        folders = (
            latest["folders"] if near is None else self._near(latest["folders"], near)
        )
        return self._read(folders, StructType.fromJson(latest["schema"]))

    def append(self, batch_id: BatchId, df: DataFrame) -> None:
        """Append rows, unless the batch is already committed."""
        if not self.has(batch_id):
            self._commit(batch_id, df, keep=self._folders(df))

    def replace(self, batch_id: BatchId, df: DataFrame) -> None:
        """Overwrite all rows, unless the batch is already committed. ``df`` may read this table."""
        if not self.has(batch_id):
            self._commit(batch_id, df, keep={})

    def merge(
        self,
        batch_id: BatchId,
        df: DataFrame,
        key_columns: Sequence[str],
        merge_fn: MergeFunction | None = None,
        *,
        replacing: DataFrame | None = None,
    ) -> None:
        """Upsert rows with null-safe key matching, unless the batch is already committed.

        ``merge_fn`` reduces existing and new rows to one per key. Without it, ``df`` replaces the
        existing rows whose keys are in ``replacing``, which defaults to ``df``. Only folders that
        contain a matching key are rewritten.
        """
        if self.has(batch_id):
            return
        keys = (df if replacing is None else replacing).select(*key_columns)
        folders, stale_folders = self._folders(df), []
        if candidates := self._near(folders, keys):
            stored_keys = self._read(candidates, df.schema).select(
                *key_columns, _source_folder_column()
            )
            matched_keys = null_safe_join(
                stored_keys, keys.distinct(), key_columns, "left_semi"
            )
            [[stale_folders]] = matched_keys.agg(F.collect_set("_folder")).collect()

        affected_df = self._read(stale_folders, df.schema)
        if merge_fn is None:
            merged_df = null_safe_join(
                affected_df, keys, key_columns, "left_anti"
            ).unionByName(df)
        else:
            merged_df = merge_fn(affected_df.unionByName(df))
        self._commit(
            batch_id,
            merged_df,
            {name: folders[name] for name in folders.keys() - stale_folders},
        )

    def _near(self, folders: _Manifest, keys: DataFrame) -> list[str]:
        """Return the folders whose ranges contain any of the keys; all if no column is indexed."""
        names = sorted(folders)
        for column in (
            column for column in self._indexed if column in keys.columns and names
        ):
            key, bounds = _to_range_key(column), (
                folders[name][column] for name in names
            )
            [matches] = keys.agg(
                *(F.bool_or(key.between(*bound)) for bound in bounds)
            ).collect()
            names = [name for name, is_match in zip(names, matches) if is_match]
        return names

    def _commit_names(self) -> list[str]:
        return [name for name in self._commits.names() if name.endswith(".json")]

    def _commit_at(self, index: int) -> dict | None:
        """Return the commit at a negative index (-1 is the latest), or None if there is none."""
        names = self._commit_names()
        return (
            (self._commits / names[index]).read_json() if len(names) >= -index else None
        )

    def _folders(self, new_df: DataFrame) -> _Manifest:
        latest = self._commit_at(-1)
        if latest is None:
            return {}
        columns = StructType.fromJson(latest["schema"]).names
        if columns != new_df.columns:
            raise ValueError(
                f"the table has the columns {columns}, not {new_df.columns}"
            )
        return latest["folders"]

    def _read(self, folders: Collection[str], schema: StructType) -> DataFrame:
        if not folders:
            return empty_table(self._spark, schema)
        paths = [(self._data / folder).path for folder in folders]
        return self._spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _commit(self, batch_id: BatchId, df: DataFrame, keep: _Manifest) -> None:
        if not re.fullmatch(r"[\w.-]+", str(batch_id)):
            raise ValueError(
                f"the batch name {batch_id!r} cannot be part of a file name"
            )
        folders = keep | self._write(df)
        for compaction_group in _plan_compaction(keep):
            folders = {
                name: folders[name] for name in folders.keys() - compaction_group
            }
            folders |= self._write(
                self._read(compaction_group, df.schema).hint("rebalance")
            )

        staged_commit = self._commits / f"{uuid.uuid4().hex}.draft"
        staged_commit.write_json({"folders": folders, "schema": df.schema.jsonValue()})
        staged_commit.publish_as(
            self._commits / f"{len(self._commit_names()):010d}-{batch_id}.json"
        )
        self._expire()

    def _write(self, df: DataFrame) -> _Manifest:
        """Write rows to new folders and return manifest entries for the non-empty ones."""
        attempt_id = uuid.uuid4().hex
        target = self._data / attempt_id
        target.claim()
        if self._part is None:
            sorted_df = df.sortWithinPartitions(*self._indexed) if self._indexed else df
            sorted_df.write.parquet(target.path)
        else:
            # Restrict folder names to characters that are identical in a path and in a URI.
            name = F.regexp_replace(self._part.cast("string"), r"[^\w-]", "_")
            partitioned_df = df.withColumn(
                _PARTITION_COLUMN, name
            ).sortWithinPartitions(_PARTITION_COLUMN, *self._indexed)
            partitioned_df.write.partitionBy(_PARTITION_COLUMN).parquet(target.path)
        ranges = [
            F.array(F.min(_to_range_key(c)), F.max(_to_range_key(c))).alias(c)
            for c in self._indexed
        ]
        written_df = self._read([attempt_id], df.schema).select(
            _source_folder_column(), *self._indexed
        )
        stats_expr = F.struct(F.sum("_rows").alias("rows"), *ranges)
        stats_df = (
            _preaggregate_key_ranges(written_df, self._indexed)
            .groupBy("_folder")
            .agg(stats_expr)
        )
        return {folder: stats.asDict() for folder, stats in stats_df.collect()}

    def _expire(self) -> None:
        """Delete folders written by this run that the last two snapshots no longer reference.

        The previous snapshot is retained for in-flight readers. Folders from earlier runs are
        never deleted; orphaned ones are left to the retention policy.
        """
        if expired_commit := self._commit_at(-3):
            for folder in (
                expired_commit["folders"].keys() - self._commit_at(-2)["folders"].keys()
            ):
                (self._data / folder).remove_if_own()


def _plan_compaction(folders: _Manifest) -> list[list[str]]:
    """Group folders for size-tiered compaction, so each row is rewritten only O(log n) times."""
    tiers = defaultdict(list)
    for name, stats in folders.items():
        size_tier = int(math.log(stats["rows"], FOLDERS_PER_COMPACTION))
        tiers[name.partition("/")[2], size_tier].append(name)
    return [names for names in tiers.values() if len(names) >= FOLDERS_PER_COMPACTION]
