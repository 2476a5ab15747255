"""Parquet tables with exactly-once writes keyed by batch ID.

Each batch is written to a hidden staging folder and then renamed to `batch=N`, so readers never see
a partial batch and a replayed batch is skipped because its folder already exists. Like Spark's
streaming checkpoints, this requires atomic renames and a single writer per table.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, when

from shoptrail.sources import files
from shoptrail.sources.scratch import make_unique_name
from shoptrail.sources.warehouse import Warehouse, quote_identifier

_log = logging.getLogger(__name__)

# Batch ID for a table's initial rows, written before the first micro-batch.
SEED_BATCH = -1

# A tier K folder, `batch=N_K`, compacts and supersedes the tier K-1 folders up to batch N.
_MAX_TIER = 3


def write_atomically(writer: DataFrameWriter, spark: SparkSession, path: str) -> None:
    """Write Parquet to a staging folder, then atomically rename it to the new `path`."""
    staging_path = f"{path.rpartition('/')[0]}/{make_unique_name('_pending')}"
    writer.parquet(staging_path)
    files.rename(spark, staging_path, path)


@dataclass(frozen=True)
class BatchTable:
    """Base class for tables stored as batch folders under `path`, with a DDL `schema`."""

    spark: SparkSession
    path: str
    schema: str

    def batches(self, before: int | None = None) -> list[int]:
        """Return the sorted batch IDs of tier 0 folders, optionally only those below `before`."""
        return [batch_id for batch_id, tier in self._folders(before) if tier == 0]

    def next_batch(self) -> int:
        """Return the next batch ID, for tables whose IDs are not assigned by a streaming query."""
        return max(self.batches(), default=SEED_BATCH) + 1

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has a tier 0 folder. Recently committed batches always do."""
        return files.exists(self.spark, self._path_of(batch_id))

    def _folders(self, before: int | None = None) -> list[tuple[int, int]]:
        """Return (last batch ID, tier) for each folder, in ascending order."""
        names = [
            name
            for name in files.list_entry_names(self.spark, self.path)
            if "=" in name
        ]
        parts = (name.removeprefix("batch=").partition("_") for name in names)
        folders = sorted((int(batch_id), int(tier or 0)) for batch_id, _, tier in parts)
        return [folder for folder in folders if before is None or folder[0] < before]

    def _path_of(self, batch_id: int, tier: int = 0) -> str:
        return f"{self.path}/batch={batch_id}" + (f"_{tier}" if tier else "")

    def _write_once(self, df: DataFrame, batch_id: int) -> None:
        if not self.has(batch_id):
            write_atomically(df.write, self.spark, self._path_of(batch_id))

    def _scan(self, folders: Sequence[tuple[int, int]], schema: str) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(
            *(self._path_of(*entry) for entry in folders)
        )


@dataclass(frozen=True)
class AppendTable(BatchTable):
    """An append-only table that any Parquet reader can load from `path`."""

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append `df`, unless this batch is already committed."""
        self._write_once(df, batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, or only those committed prior to batch `before`."""
        return self._scan(self._folders(before), self.schema)


@dataclass(frozen=True)
class SnapshotTable(BatchTable):
    """A small table, such as a leaderboard, where each batch writes a full snapshot."""

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Write `df` as the new snapshot, unless this batch is already committed."""
        self._write_once(df, batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the last one prior to batch `before`."""
        return self._scan(self._folders(before)[-1:], self.schema)


def _get_active_folders(folders: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """Return the folders not superseded by a later, higher-tier folder."""
    active_folders = []
    for batch_id, tier in reversed(folders):
        if not active_folders or tier >= active_folders[-1][1]:
            active_folders.append((batch_id, tier))
    return active_folders[::-1]


@dataclass(frozen=True, kw_only=True)
class _TieredTable(BatchTable):
    """A changelog table that compacts every `fan_in` folders of a tier into one in the next tier.

    Reads therefore open few folders, and each row is written at most once per tier. Data is sorted
    by `sort_by` to enable data skipping on the first sort column. Folders compacted more than
    `grace_batches` batches ago are moved to `_retired` to keep the directory listing short.
    """

    fan_in: int = 32
    grace_batches: int = 128
    sort_by: Sequence[str | Column] = ()

    def read(self, before: int | None = None, among: Column | None = None) -> DataFrame:
        """Read the table's current state, or its state prior to batch `before`.

        `among` filters change records before they are merged. Once it matches a key, it must also
        match all later changes to that key.
        """
        return self._content(_get_active_folders(self._folders(before)), among)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by a single batch."""
        return self._content([(batch_id, 0)])

    def lookup(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows matching `keys_df`, using a null-safe semi join on all its columns.

        For keyed tables, `keys_df` must contain only key columns.
        """
        return self._content(_get_active_folders(self._folders(before)), keys_df)

    def _store(self, changes_df: DataFrame, batch_id: int) -> None:
        folders = self._folders()
        batch_ids = [committed_id for committed_id, tier in folders if tier == 0]
        already_compacted = len(batch_ids) < len(folders) and batch_id < batch_ids[0]
        if batch_id in batch_ids or already_compacted:
            _log.info("skipping batch %d, which %s has already", batch_id, self.path)
            return
        if batch_ids and batch_ids[-1] > batch_id:
            raise ValueError(f"batch {batch_id} comes after a later one in {self.path}")
        metadata_cols = {"_batch": lit(batch_id).cast("bigint")}
        if "_removed" not in changes_df.columns:
            metadata_cols["_removed"] = lit(None).cast("boolean")
        sorted_df = (
            changes_df.sortWithinPartitions(*self.sort_by)
            if self.sort_by
            else changes_df
        )
        self._write_once(sorted_df.withColumns(metadata_cols), batch_id)
        self._merge([*folders, (batch_id, 0)])

        if len(batch_ids) > self.grace_batches:
            past_grace = [
                folder
                for folder in folders
                if folder[0] < batch_ids[-self.grace_batches]
            ]
            for folder in sorted(
                set(past_grace) - set(_get_active_folders(past_grace))
            ):
                files.retire_folder(self.spark, self._path_of(*folder))

    def _merge(self, folders: list[tuple[int, int]]) -> None:
        batch_id, tier = folders[-1]
        tier_folders = [
            folder for folder in _get_active_folders(folders) if folder[1] == tier
        ]
        if tier < _MAX_TIER and len(tier_folders) >= self.fan_in:
            merged_df = self._fold(self._changes(tier_folders))
            sorted_df = merged_df.orderBy(*self.sort_by) if self.sort_by else merged_df
            write_atomically(
                sorted_df.write, self.spark, self._path_of(batch_id, tier + 1)
            )
            self._merge([*folders, (batch_id, tier + 1)])

    def _changes(self, folders: Sequence[tuple[int, int]]) -> DataFrame:
        return self._scan(folders, f"{self.schema}, _batch bigint, _removed boolean")

    def _content(
        self,
        folders: Sequence[tuple[int, int]],
        row_filter: DataFrame | Column | None = None,
    ) -> DataFrame:
        df = self._changes(folders)
        if isinstance(row_filter, DataFrame):
            join_conditions = [
                df[name].eqNullSafe(row_filter[name]) for name in row_filter.columns
            ]
            df = df.join(row_filter, join_conditions, "left_semi")
        elif row_filter is not None:
            df = df.filter(row_filter)
        if len(folders) > 1:
            df = self._fold(df)
        return df.filter(col("_removed").isNull()).drop("_batch", "_removed")

    def _fold(self, changes_df: DataFrame) -> DataFrame:
        return changes_df


@dataclass(frozen=True)
class HistoryTable(_TieredTable):
    """An append-only history of processed rows that a job can query in later batches."""

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append `df`, unless this batch is already committed."""
        self._store(df, batch_id)


@dataclass(frozen=True)
class _KeyedMergeMixin(_TieredTable):
    keys: Sequence[str]

    def _fold(self, changes_df: DataFrame) -> DataFrame:
        value_cols = [name for name in changes_df.columns if name not in self.keys]
        agg_exprs = (self._folded(name).alias(name) for name in value_cols)
        return (
            changes_df.groupBy(*self.keys).agg(*agg_exprs).select(*changes_df.columns)
        )

    def _folded(self, column: str) -> Column:
        return max_by(column, "_batch")


@dataclass(frozen=True)
class KeyedTable(_KeyedMergeMixin):
    """A merge-on-read table: batches write only changes and reads return the latest row per key."""

    def upsert(
        self, df: DataFrame, batch_id: int, superseded: DataFrame | None = None
    ) -> None:
        """Upsert `df`, which must have one row per key, unless this batch is already committed.

        Keys in `superseded` that are absent from `df` are deleted.
        """
        if superseded is not None:
            deleted_keys_df = superseded.select(*self.keys).subtract(
                df.select(*self.keys)
            )
            tombstones_df = deleted_keys_df.withColumn("_removed", lit(True))
            df = df.unionByName(tombstones_df, allowMissingColumns=True)
        self._store(df, batch_id)

    def upsert_or_remove(
        self, df: DataFrame, batch_id: int, delete_condition: Column
    ) -> None:
        """Upsert `df`, treating rows that match `delete_condition` as deletes."""
        self._store(df.withColumn("_removed", when(delete_condition, True)), batch_id)

    def create_view(
        self, warehouse: Warehouse, name: str, condition: str = "true"
    ) -> None:
        """Create a plain SQL view over the table's folder that always returns the current rows."""
        empty_df = self._content([])
        if not self.batches():
            self.upsert(empty_df, SEED_BATCH)
        warehouse.create_view(
            name,
            f"""SELECT {", ".join(empty_df.columns)}
            FROM (SELECT *, row_number() OVER (
                      PARTITION BY {", ".join(self.keys)} ORDER BY _batch DESC) AS _recency
                  FROM parquet.{quote_identifier(self.path)})
            WHERE _recency = 1 AND _removed IS NULL AND {condition}""",
        )


@dataclass(frozen=True)
class CounterTable(_KeyedMergeMixin):
    """A table of per-key counters that a batch can increment without reading current values."""

    def add(self, increments_df: DataFrame, batch_id: int) -> None:
        """Insert new keys and increment existing counters, unless this batch is already committed.

        `increments_df` must have one row per key.
        """
        self._store(increments_df, batch_id)

    def _folded(self, column: str) -> Column:
        return F.max(column) if column in ("_batch", "_removed") else F.sum(column)
