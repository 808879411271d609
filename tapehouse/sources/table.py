"""Parquet tables with atomic writes.

Each batch is written to a new directory and then committed with an empty marker file. The directory name
records what the batch overwrites: nothing, specific year partitions, or the whole table. A read is a single scan
of the committed batches. Files are never modified or deleted, so a failed write leaves the table unchanged.

Concurrent writers to the same table are not supported.
"""

import logging
import uuid
from copy import copy
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    unix_date,
)

from tapehouse.operators.keys import (
    is_broadcastable,
    broadcast_if_small,
    repartition_for_write,
)
from tapehouse.runtime import cached
from tapehouse.schemas import TableSpec
from tapehouse.settings import DateRange
from tapehouse.sources.files import conform_to_schema, empty_dataframe
from tapehouse.sources.filesystem import FileSystem

log = logging.getLogger(__name__)

COMMIT_MARKER_GLOB = "_batch=*/_PUBLISHED"
WRITE_MODES = ("fail", "append", "replace")

_NOTHING, _EVERYTHING = "none", "all"


class TableExists(Exception):
    """Raised when writing to an existing table in 'fail' mode."""


@dataclass(frozen=True)
class WriteResult:
    """The rows a write produced, read back from storage."""

    rows: DataFrame

    @cached_property
    def count(self) -> int:
        """The number of rows written, computed lazily because it requires scanning the new files."""
        return self.rows.count()


class _Batch(NamedTuple):
    """A parsed batch directory name, such as `_batch=0000000007-2024_2025-9f1c`."""

    number: str
    replaces: str
    suffix: str

    @property
    def name(self) -> str:
        return "-".join(self)

    @property
    def years(self) -> list[int]:
        return [int(year) for year in self.replaces.split("_") if year.isdigit()]


class StoredTable:
    """A table stored at `root` and defined by `spec`. `initial` supplies its rows before the first write."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: TableSpec,
        initial: DataFrame | None = None,
    ):
        self.spark = spark
        self.root = root
        self.spec = spec
        self._initial = initial
        self._files = FileSystem(spark, root)
        self._pinned: list[_Batch] | None = None

    def snapshot(self) -> "StoredTable":
        """Return the table pinned to its current version, for consistent reads while another job writes."""
        table = copy(self)
        table._pinned = self._batches()
        return table

    def version(self) -> int:
        """Return the number of committed writes."""
        return max((int(batch.number) for batch in self._batches()), default=0)

    def exists(self) -> bool:
        return self._initial is not None or self.version() > 0

    def read(
        self, start_date: date | None = None, end_date: date | None = None
    ) -> DataFrame:
        """Read the table (empty if it doesn't exist). Date bounds are inclusive and prune year partitions."""
        batches = self._batches()
        date_column = self.spec.date_column
        df = self._scan(batches, start_date, end_date)
        if self._initial is not None and not (
            batches and batches[0].replaces == _EVERYTHING
        ):
            replaced_years = [year for batch in batches for year in batch.years]
            df = df.unionByName(
                self._initial.filter(~F.year(date_column).isin(replaced_years))
                if replaced_years
                else self._initial
            )
        if start_date:
            df = df.filter(col(date_column) >= start_date)
        return df.filter(col(date_column) <= end_date) if end_date else df

    def appended_after(self, version: int) -> DataFrame | None:
        """Return the rows appended after `version`, or None if any later write was not an append."""
        newer_batches = [
            batch for batch in self._batches() if int(batch.number) > version
        ]
        return (
            self._scan(newer_batches)
            if all(batch.replaces == _NOTHING for batch in newer_batches)
            else None
        )

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Semi-join the table to `keys_df`, using all of its columns as the join key.

        The keys are counted and broadcast if small enough, so that a small batch never causes a shuffle
        of a large table.
        """
        existing_df, key_count = self._in_range_of(keys_df)
        return existing_df.join(
            broadcast_if_small(keys_df, key_count), keys_df.columns, "left_semi"
        )

    def last_serial(self) -> int:
        """Return the maximum ID. IDs increase across loads, so only the latest batch is scanned if it is an append."""
        latest_append = [
            batch for batch in self._batches()[-1:] if batch.replaces == _NOTHING
        ]
        return (self._scan(latest_append) if latest_append else self.read()).agg(
            F.max(self.spec.serial_column)
        ).first()[0] or 0

    def latest_date(self) -> date | None:
        """Return the maximum date, checking the latest year partition first to avoid a full scan."""
        active_dirs = {f"_batch={batch.name}" for batch in self._batches()}
        partition_dirs = (
            path.split("/")[-2:]
            for path in self._files.glob(self.root, "_batch=*/_year=*")
        )
        years = {
            int(year_dir.removeprefix("_year="))
            for batch_dir, year_dir in partition_dirs
            if batch_dir in active_dirs
        }
        start_dates = [date(max(years), 1, 1), None] if years else [None]
        max_dates = (
            self.read(start).agg(F.max(self.spec.date_column)).first()[0]
            for start in start_dates
        )
        return next(filter(None, max_dates), None)

    def write(self, df: DataFrame, mode: str = "append") -> WriteResult:
        """Bulk-write `df`. `mode` sets the behavior if the table exists: 'fail', 'append' or 'replace'."""
        if mode not in WRITE_MODES:
            raise ValueError(
                f"Unknown write mode {mode!r}; use one of {', '.join(WRITE_MODES)}"
            )
        if mode == "fail" and self.exists():
            raise TableExists(f"{self.spec.name} already exists in {self.root}")
        return self.append(df) if mode == "append" else self.replace(df)

    def append(self, df: DataFrame, rebalance: bool = True) -> WriteResult:
        """Append rows whose keys are known to be new. `rebalance` is unnecessary if `df` is evenly partitioned."""
        return self._store(df, _NOTHING, rebalance=rebalance)

    def replace(self, df: DataFrame, rebalance: bool = True) -> WriteResult:
        """Overwrite the table with `df`, which may be derived from the table itself. See `append` for `rebalance`."""
        return self._store(df, _EVERYTHING, rebalance=rebalance)

    def truncate(self) -> WriteResult:
        """Remove all rows, keeping the schema."""
        return self.replace(empty_dataframe(self.spark, self.spec))

    def insert_absent(self, df: DataFrame) -> WriteResult:
        """Idempotently insert rows with new keys, leaving existing rows unchanged. `df` must have unique keys."""
        if not self.exists():
            return self.append(df)
        key_columns = list(self.spec.key)
        with cached(df):
            existing_df, row_count = self._in_range_of(df)
            if is_broadcastable(row_count):
                existing_df = existing_df.join(
                    broadcast(df.select(*key_columns)), key_columns, "left_semi"
                )
            return self.append(df.join(existing_df, key_columns, "left_anti"))

    def upsert(
        self,
        df: DataFrame,
        is_delete: Column | None = None,
        diff_range: DateRange | None = None,
    ) -> WriteResult:
        """Upsert `df`, which must have unique keys. Only year partitions with matching keys are rewritten.

        Rows matching `is_delete` delete their key and are not written. A table without a date column is
        fully rewritten if any key matches.

        A caller that has already diffed a date range against the table can pass it as `diff_range` to skip the
        join and shuffle. `df` must then contain all rows in that range, evenly partitioned, with the flags
        `was_stored` and `is_changed`.
        """
        if diff_range:
            return self._upsert_compared(
                df, lit(False) if is_delete is None else is_delete, diff_range
            )
        if not self.exists() and is_delete is None:
            return self.append(df)
        key_columns = list(self.spec.key)
        date_column = self.spec.date_column
        with cached(df):
            existing_df, row_count = self._in_range_of(df)
            keys_df = broadcast_if_small(df.select(*key_columns), row_count)
            affected_df = existing_df.join(keys_df, key_columns, "left_semi").select(
                F.year(date_column) if date_column else lit(_EVERYTHING)
            )
            partitions = sorted(
                partition for (partition,) in affected_df.distinct().collect()
            )
            upserts_df = df if is_delete is None else df.filter(~is_delete)
            if not partitions:
                return self.append(upserts_df)
            target_df = self.read()
            if date_column:
                target_df = self.read(
                    date(partitions[0], 1, 1), date(partitions[-1], 12, 31)
                ).filter(F.year(date_column).isin(partitions))
            return self._store(
                upserts_df,
                "_".join(map(str, partitions)),
                carried=target_df.join(keys_df, key_columns, "left_anti"),
            )

    def _upsert_compared(
        self, df: DataFrame, is_delete: Column, diff_range: DateRange
    ) -> WriteResult:
        row_date = col(self.spec.date_column)
        is_changed = col("is_changed")
        with cached(df, on_disk=False):
            changes_by_year = (
                df.filter(is_changed)
                .groupBy(F.year(row_date))
                .agg(F.max("was_stored"))
                .collect()
            )
            years = sorted(
                year for year, needs_rewrite in changes_by_year if needs_rewrite
            )
            is_rewritten = F.year(row_date).isin(years)
            output_df = df.filter(~is_delete & (is_changed | is_rewritten)).withColumn(
                "_is_carried", ~is_changed
            )
            if not years:
                return self.append(output_df, rebalance=False)
            out_of_range_df = self.read(
                date(years[0], 1, 1), date(years[-1], 12, 31)
            ).filter(is_rewritten & ~row_date.between(*diff_range))
            return self._store(
                output_df,
                "_".join(map(str, years)),
                carried=out_of_range_df,
                rebalance=False,
            )

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted batch directories, for retention cleanup while no job is running."""
        active_dirs = {f"_batch={batch.name}" for batch in self._batches()}
        return [
            path
            for path in self._files.glob(self.root, "_batch=*")
            if path.rpartition("/")[2] not in active_dirs
        ]

    def _batches(self) -> list[_Batch]:
        """Return the committed batches in order, starting from the latest full overwrite."""
        if self._pinned is not None:
            return self._pinned
        batch_dirs = (
            marker.split("/")[-2]
            for marker in self._files.glob(self.root, COMMIT_MARKER_GLOB)
        )
        batches = [
            _Batch(*batch_dir.removeprefix("_batch=").split("-"))
            for batch_dir in batch_dirs
        ]
        return batches[
            max(
                (i for i, batch in enumerate(batches) if batch.replaces == _EVERYTHING),
                default=0,
            ) :
        ]

    def _scan(
        self,
        batches: list[_Batch],
        start_date: date | None = None,
        end_date: date | None = None,
    ) -> DataFrame:
        """Read `batches`, filtering only on partition columns so that pruned files are never opened."""
        if not batches:
            return empty_dataframe(self.spark, self.spec)
        reader = self.spark.read.schema(
            f"{self.spec.ddl}, _batch string, _year int"
        ).option("basePath", self.root)
        df = reader.parquet(*(f"{self.root}/_batch={batch.name}" for batch in batches))
        for year, name in {
            year: batch.name for batch in batches for year in batch.years
        }.items():
            df = df.filter(f"_year != {year} OR _batch >= '{name}'")
        if start_date:
            df = df.filter(col("_year") >= start_date.year)
        if end_date:
            df = df.filter(col("_year") <= end_date.year)
        return df.drop("_batch", "_year")

    def _in_range_of(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Return the existing rows within the date and ID bounds of `df`, and the row count of `df`."""
        date_column = self.spec.date_column
        id_columns = [
            name
            for name in self.spec.key
            if name in df.columns and self.spec.columns[name] == "bigint"
        ]
        date_bounds = (
            [unix_date(F.min(date_column)), unix_date(F.max(date_column))]
            if date_column in df.columns
            else []
        )
        row_count, date_bounds, *id_bounds = df.agg(
            F.count("*"),
            array(*date_bounds),
            *(array(F.min(name), F.max(name)) for name in id_columns),
        ).first()
        if row_count == 0:
            return empty_dataframe(self.spark, self.spec), 0
        existing_df = self.read(*map(_date_if_representable, date_bounds))
        for name, bounds in zip(id_columns, id_bounds, strict=True):
            existing_df = existing_df.filter(col(name).between(*bounds))
        return existing_df, row_count

    def _store(
        self,
        df: DataFrame,
        overwrite_scope: str,
        carried: DataFrame | None = None,
        rebalance: bool = True,
    ) -> WriteResult:
        """Write and commit one batch containing `df` and any unchanged rows (`carried` or flagged `_is_carried`).

        Files are sorted by date so that date filters can skip most of a year using Parquet statistics. Missing
        IDs are assigned after the shuffle, where a retried task replaces all the IDs it previously assigned.
        """
        date_column = self.spec.date_column
        serial_column = self.spec.serial_column
        needs_ids = serial_column is not None and serial_column not in df.columns
        flag_columns = ["_is_carried"] if "_is_carried" in df.columns else []
        batch_df = conform_to_schema(
            df.withColumn(serial_column, lit(None)) if needs_ids else df,
            self.spec,
            *flag_columns,
        )
        if carried is not None:
            batch_df = batch_df.unionByName(
                carried.withColumn("_is_carried", lit(True)), allowMissingColumns=True
            )
        if date_column:
            entity_columns = [name for name in self.spec.key if name != date_column]
            batch_df = batch_df.withColumn("_year", F.year(date_column))
            batch_df = (
                repartition_for_write(batch_df, "_year", entity_columns)
                if rebalance
                else batch_df
            ).sortWithinPartitions("_year", date_column)
        elif rebalance:
            batch_df = batch_df.hint("rebalance")
        if needs_ids:
            new_id = monotonically_increasing_id() + (self.last_serial() + 1)
            batch_df = batch_df.withColumn(
                serial_column, coalesce(serial_column, new_id)
            )

        batch_dir = f"{self.root}/_batch={self.version() + 1:010d}-{overwrite_scope}-{uuid.uuid4().hex}"
        batch_df.write.parquet(
            batch_dir,
            partitionBy=["_year"] if date_column else None,
            compression="zstd",
        )
        written_df = self.spark.read.schema(
            f"{self.spec.ddl}, _is_carried boolean"
        ).parquet(batch_dir)
        result = WriteResult(
            written_df.filter("_is_carried IS NOT TRUE").selectExpr(*self.spec.columns)
        )
        if log.isEnabledFor(logging.INFO):
            log.info("%s: wrote %d rows", self.spec.name, result.count)
        if overwrite_scope == _EVERYTHING or not self.exists() or result.count:
            self._files.publish(f"{batch_dir}/_PUBLISHED")
        return result


def _date_if_representable(days_since_epoch: int) -> date | None:
    """Convert epoch days to a date, or None (unbounded) for feed values outside Python's date range."""
    ordinal = date(1970, 1, 1).toordinal() + days_since_epoch
    return date.fromordinal(ordinal) if 1 <= ordinal <= date.max.toordinal() else None
