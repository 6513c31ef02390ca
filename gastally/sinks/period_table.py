"""A Parquet table partitioned by period and account bucket, with idempotent overwrites by key."""

from __future__ import annotations

import logging
import secrets
from collections.abc import Collection, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gastally.functions.joins import null_safe_join
from gastally.session import run_concurrently
from gastally.sinks.catalog import register_table
from gastally.storage import Folder, TempFolder

_log = logging.getLogger(__name__)

# (period, account bucket number)
Partition = tuple[str, int]

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_BUCKET_COLUMN_PREFIX = "bucket_of_"
_EMPTY_PARTITION_PREFIX = "_EMPTIES_"
_READY_MARKER = "_READY"
_PUBLISHED_MARKER = "_PUBLISHED"
_OUTPUT_BASENAME_KEY = "mapreduce.output.basename"


class PeriodTable:
    """A plain Parquet table, readable by any tool, with one partition per period and account bucket.

    A write rewrites only the partitions affected by a replacement. Accounts are hashed into ``num_buckets``
    buckets, so the number of directories and Spark jobs per write does not depend on the cardinality or
    distribution of account IDs. The null-period partition holds zero-row files that record the schema, so the
    table keeps its full schema even when empty.

    With ``order_by``, rows are rebalanced into evenly sized files and sorted; otherwise they are written
    without a shuffle. With ``catalog_name``, every write also updates that catalog table.
    Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        num_buckets: int,
        period_column: str = "check_month",
        order_by: Sequence[str] = ("account_id",),
        catalog_name: str | None = None,
    ) -> None:
        self.period_column = period_column
        # The column name includes the bucket count to prevent accidental writes with a different count.
        self._keys = (period_column, f"{_BUCKET_COLUMN_PREFIX}{num_buckets}")
        self._buckets = num_buckets
        self._spark = spark
        self._order_by = order_by
        self._catalog_name = catalog_name
        self._folder = Folder(spark, path)
        self._layouts = self._folder.child(
            self._subfolder((_NULL_PARTITION_VALUE, _NULL_PARTITION_VALUE))
        )
        self._staged = self._folder.child("_staged")
        self._schemas: dict[tuple[str, ...], StructType] = {}

    def exists(self) -> bool:
        return bool(self._layout_files())

    def placement(self) -> tuple[Column, Column]:
        """Return the period and bucket expressions that determine a row's partition."""
        return F.col(self.period_column), self._bucket()

    def partitions_of(self, keys_df: DataFrame) -> set[Partition]:
        """Return the partitions for the given accounts and periods, for pruning a read or write."""
        partition_rows = keys_df.select(*self.placement()).distinct().collect()
        return {(period, bucket) for period, bucket in partition_rows if period}

    def buckets_of(self, accounts_df: DataFrame) -> set[int]:
        """Return the buckets that the given accounts hash to."""
        if self._buckets == 1:
            return {0}
        return {
            bucket
            for (bucket,) in accounts_df.select(self._bucket()).distinct().collect()
        }

    def partitions_in(self, buckets: Collection[int]) -> set[Partition]:
        """Return the partitions for the given buckets across all stored periods."""
        return {
            (period, bucket)
            for period in self._periods(self._folder)
            for bucket in buckets
        }

    def read(self, periods: Collection[str] | None = None) -> DataFrame:
        """Read the table, optionally limited to ``periods``. Columns added later are null in older rows."""
        return self._scan(
            self._stored_schema(),
            None if periods is None else self._list(self._folder, periods),
        )

    def read_partitions(self, partitions: Collection[Partition] | None) -> DataFrame:
        """Read the given partitions, or the whole table if ``partitions`` is ``None``."""
        return self._scan(self._stored_schema(), partitions)

    def read_appended(
        self, write_id: str, within: Collection[Partition] | None
    ) -> DataFrame:
        """Read the rows that ``append_to_siblings`` just wrote under ``write_id``, without opening older files."""
        return self._scan(
            self._stored_schema(), within, pathGlobFilter=f"part-{write_id}-*"
        )

    def read_accounts(self, accounts_df: DataFrame) -> DataFrame:
        """Read all periods of the buckets that contain the given accounts."""
        return self.read_partitions(self.partitions_in(self.buckets_of(accounts_df)))

    def replace(
        self,
        rows: DataFrame,
        *scopes: DataFrame,
        within: Collection[Partition] | None = None,
    ) -> None:
        """Replace the existing rows that match any of the ``scopes`` with ``rows``.

        A scope is a DataFrame of key columns, such as account and month. Keys with no new rows are
        deleted. If no existing row matches, ``rows`` are appended. The table is created if it does
        not exist, and any new columns in ``rows`` are added to its schema. If the partitions holding
        the existing rows are known, pass them as ``within`` to avoid scanning the others.

        As long as the scopes cover ``rows``, the write is idempotent and can safely be retried after
        an interruption at any point.
        """
        if not self._folder.exists():
            self._create(rows)
        elif stale_partitions := self._stale_partitions(
            self._prepare_for(rows), scopes, within
        ):
            self._displace(stale_partitions | self.partitions_of(rows), rows, scopes)
        else:
            self._append(rows, self._folder.path)
            _log.info("Appended to %s", self._folder.path)
        self.register()

    def replace_all(self, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        self.recover()
        self.replace(
            rows, (self.read() if self.exists() else rows).select(self.period_column)
        )

    def delete(self, scope: DataFrame) -> None:
        """Delete the rows that match a key in ``scope``."""
        self.replace(self.read_partitions([]).limit(0), scope)

    def rewrite(
        self, within: Collection[Partition], rows: DataFrame, *scopes: DataFrame
    ) -> None:
        """Replace rows like ``replace``, for when matches are expected and all old and new rows are in ``within``.

        Skips the check for whether an append would suffice. ``rows`` is evaluated only once, before
        the table is modified, so it may be derived from the table itself.
        """
        if self._folder.exists():
            self._displace(within, rows, scopes)
        else:
            self._create(rows)
        self.register()

    def make_room(
        self, rows: DataFrame, scope: DataFrame, within: Collection[Partition] | None
    ) -> None:
        """Prepare the schema and delete rows matching ``scope``; ``append_to_siblings`` then computes and writes ``rows``."""
        if not self._folder.exists():
            self._declare(rows)
        elif stale_partitions := self._stale_partitions(
            self._prepare_for(rows), [scope], within
        ):
            self._displace(stale_partitions, rows.limit(0), [scope])

    def append_to_siblings(self, rows: DataFrame) -> str:
        """Append to this table and its sibling ``column=value`` tables in one pass, routing rows by that column.

        Returns a unique write ID that appears only in the names of the new files.
        """
        parent, _, name = self._folder.path.rpartition("/")
        write_id = secrets.token_hex(8)
        self._append(
            rows,
            parent,
            name.partition("=")[0],
            **{_OUTPUT_BASENAME_KEY: f"part-{write_id}"},
        )
        return write_id

    def compact(self, periods: Collection[str]) -> None:
        """Compact the small files that frequent appends leave in ``periods``."""
        self.recover()
        self._exchange(self._list(self._folder, periods), self.read(periods))
        self.register()

    def recover(self) -> None:
        """Complete any write that was interrupted while overwriting partitions. Runs at the start of every write."""
        for name in self._staged.names():
            staging_dir = self._staged.child(name)
            if staging_dir.is_marked(_READY_MARKER) and not staging_dir.is_marked(
                _PUBLISHED_MARKER
            ):
                self._publish(staging_dir, self._stored_schema())
                staging_dir.mark(_PUBLISHED_MARKER)
                _log.warning(
                    "Finished an interrupted save; %s is no longer needed",
                    staging_dir.path,
                )

    def register(self) -> None:
        """Create or update the catalog table, if one is configured. Runs at the end of every write."""
        if self._catalog_name:
            schema = self._with_bucket(self._stored_schema())
            register_table(
                self._spark, self._catalog_name, self._folder.uri, schema, self._keys
            )

    def _with_bucket(self, schema: StructType) -> StructType:
        return StructType(list(schema)).add(self._keys[1], "long")

    def _bucket(self) -> Column:
        return F.expr(f"pmod(xxhash64(bigint(account_id)), {self._buckets})")

    def _subfolder(self, partition: tuple[str, object]) -> str:
        return "/".join(f"{key}={value}" for key, value in zip(self._keys, partition))

    def _periods(self, folder: Folder) -> list[str]:
        return _list_partition_values(folder, self.period_column)

    def _list(self, folder: Folder, periods: Collection[str]) -> set[Partition]:
        return {
            (period, int(bucket))
            for period in periods
            for bucket in _list_partition_values(
                folder.child(f"{self.period_column}={period}"), self._keys[1]
            )
        }

    def _present(self, partitions: Collection[Partition]) -> list[Partition]:
        return sorted(
            self._list(self._folder, {period for period, _ in partitions}).intersection(
                partitions
            )
        )

    def _layout_files(self) -> tuple[str, ...]:
        return tuple(
            name for name in self._layouts.names() if name.endswith(".parquet")
        )

    def _require_own_partitioning(self) -> None:
        folder = self._folder
        for key in self._keys:
            names = [name for name in folder.names() if name[0] not in "._"]
            if unexpected_keys := {
                name.partition("=")[0] if "=" in name else "nothing" for name in names
            } - {key}:
                raise ValueError(
                    f"{folder.path} is partitioned by {min(unexpected_keys)}, not {key}"
                )
            folder = folder.child(f"{key}={_NULL_PARTITION_VALUE}")

    def _stored_schema(self) -> StructType:
        schema_files = self._layout_files()
        if not schema_files:
            self._require_own_partitioning()
            raise FileNotFoundError(f"No table has been saved in {self._folder.path}")
        if schema_files not in self._schemas:
            self._schemas[schema_files] = self._spark.read.parquet(
                self._layouts.path, mergeSchema=True
            ).schema
        return self._schemas[schema_files]

    def _load(
        self, base_path: str, schema: StructType, *paths: str, **options: str
    ) -> DataFrame:
        reader = self._spark.read.schema(self._with_bucket(schema)).options(
            basePath=base_path, **options
        )
        return reader.parquet(*(paths or [base_path]))

    def _scan(
        self,
        schema: StructType,
        partitions: Collection[Partition] | None,
        **options: str,
    ) -> DataFrame:
        """Read the table. If ``partitions`` is given, skip file listing for all other partitions."""
        paths = []
        if partitions is not None:
            existing_partitions = self._present(partitions)
            paths = [
                f"{self._folder.path}/{self._subfolder(part)}"
                for part in existing_partitions
            ] or [self._layouts.path]
        stored_df = self._load(self._folder.path, schema, *paths, **options)
        # Restore the column order, since Spark moves partition columns to the end.
        return stored_df.selectExpr(*[f"`{name}`" for name in schema.names])

    def _declare(self, rows: DataFrame) -> None:
        _create_append_writer(rows.limit(0)).parquet(self._layouts.path)
        self._schemas[self._layout_files()] = rows.schema.toNullable()

    def _create(self, rows: DataFrame) -> None:
        run_concurrently(
            [
                partial(self._declare, rows),
                partial(self._append, rows, self._folder.path),
            ]
        )
        _log.info("Created %s", self._folder.path)

    def _prepare_for(self, rows: DataFrame) -> StructType:
        """Recover interrupted writes, add any new columns from ``rows``, and return the merged schema."""
        if not self.exists():
            self._require_own_partitioning()
            self._declare(rows)
        self.recover()
        schema = self._stored_schema()
        stored_types = {field.name: field.dataType.simpleString() for field in schema}
        for name, data_type in rows.dtypes:
            if stored_types.get(name, data_type) != data_type:
                raise TypeError(
                    f"{self._folder.path} holds {name} as {stored_types[name]}, not {data_type}"
                )
        if not stored_types.keys() >= set(rows.columns):
            self._declare(
                self._scan(schema, []).unionByName(rows, allowMissingColumns=True)
            )
            schema = self._stored_schema()
        return schema

    def _stale_partitions(
        self,
        schema: StructType,
        scopes: Sequence[DataFrame],
        within: Collection[Partition] | None,
    ) -> set[Partition]:
        key_columns = {
            self.period_column,
            "account_id",
            *(name for scope in scopes for name in scope.columns),
        }
        # Deduplicate first: many rows share a key, and a scope too large to broadcast would shuffle them all.
        stored_keys_df = (
            self._scan(schema, within).select(*sorted(key_columns)).distinct()
        )
        matched_dfs = [
            _join_scope(stored_keys_df, scope, "left_semi") for scope in scopes
        ]
        return (
            self.partitions_of(reduce(DataFrame.union, matched_dfs))
            if scopes
            else set()
        )

    def _append(
        self, rows: DataFrame, path: str, *outer_partition_cols: str, **options: str
    ) -> None:
        period_col, bucket_col = self._keys
        null_period_error = F.raise_error(
            f"A row for {self._folder.path} has no {period_col}"
        )
        rows = rows.withColumns(
            {
                period_col: F.coalesce(period_col, null_period_error),
                bucket_col: self._bucket(),
            }
        )
        if self._order_by:
            # Unlike repartition, rebalance splits a skewed partition across multiple tasks.
            rows = rows.hint("rebalance", *self._keys).sortWithinPartitions(
                *self._keys, *self._order_by
            )
        _create_append_writer(rows).options(**options).parquet(
            path, partitionBy=[*outer_partition_cols, *self._keys]
        )

    def _displace(
        self,
        partitions: Collection[Partition],
        rows: DataFrame,
        scopes: Sequence[DataFrame],
    ) -> None:
        retained_df = self._scan(self._prepare_for(rows), partitions)
        for scope in scopes:
            retained_df = _join_scope(retained_df, scope, "left_anti")
        self._exchange(
            partitions, retained_df.unionByName(rows, allowMissingColumns=True)
        )

    def _exchange(self, partitions: Collection[Partition], df: DataFrame) -> None:
        """Overwrite entire partitions with ``df``.

        Spark deletes a partition before moving its replacement into place. The partitions also hold rows
        that this run cannot recompute, so the data is staged first, where ``recover`` can find it.
        """
        staging_dir = TempFolder(self._spark, self._staged.path, "save")
        try:
            self._append(df, staging_dir.path)
            staged_partitions = self._list(staging_dir, self._periods(staging_dir))
            if unexpected := sorted(staged_partitions.difference(partitions)):
                raise ValueError(
                    f"Rows for {unexpected} lie outside the partitions to rewrite in {self._folder.path}"
                )
        except Exception:
            staging_dir.discard()
            raise
        for period, bucket in self._present(set(partitions) - staged_partitions):
            staging_dir.mark(f"{_EMPTY_PARTITION_PREFIX}{bucket}_{period}")
        staging_dir.mark(_READY_MARKER)
        self._publish(staging_dir, df.schema)
        staging_dir.unmark(_READY_MARKER)
        staging_dir.discard()
        _log.info("Rewrote %d partitions of %s", len(partitions), self._folder.path)

    def _publish(self, staging_dir: Folder, schema: StructType) -> None:
        writer = self._load(staging_dir.path, schema).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self._folder.path, mode="overwrite", partitionBy=self._keys)
        if to_clear := [
            name.removeprefix(_EMPTY_PARTITION_PREFIX).split("_", 1)
            for name in staging_dir.names()
            if name.startswith(_EMPTY_PARTITION_PREFIX)
        ]:
            self._clear([(period, int(bucket)) for bucket, period in to_clear])

    def _clear(self, partitions: Collection[Partition]) -> None:
        """Truncate partitions by writing a hidden file to each, as dynamic overwrite skips those with no output."""
        partitions_df = self._spark.createDataFrame(
            pa.table(dict(zip(self._keys, zip(*partitions))))
        )
        options = {
            "partitionOverwriteMode": "dynamic",
            _OUTPUT_BASENAME_KEY: "_emptied",
        }
        partitions_df.withColumn("value", F.lit("")).write.save(
            self._folder.path, "text", "overwrite", self._keys, **options
        )


def get_stored_bucket_count(folder: Folder) -> int | None:
    """Return the bucket count of the tables one or two levels below ``folder``, or ``None`` if there are none."""
    schema_dir_glob = f"*={_NULL_PARTITION_VALUE}/{_BUCKET_COLUMN_PREFIX}*"
    matches = folder.glob(f"*/{schema_dir_glob}") or folder.glob(
        f"*/*/{schema_dir_glob}"
    )
    return (
        int(matches[0].removeprefix(_BUCKET_COLUMN_PREFIX).partition("=")[0])
        if matches
        else None
    )


def _list_partition_values(folder: Folder, key: str) -> list[str]:
    values = [
        name.removeprefix(f"{key}=")
        for name in folder.names()
        if name.startswith(f"{key}=")
    ]
    return [value for value in values if value != _NULL_PARTITION_VALUE]


def _join_scope(stored_df: DataFrame, scope: DataFrame, how: str) -> DataFrame:
    return null_safe_join(stored_df, scope.distinct(), scope.columns, how)


def _create_append_writer(rows: DataFrame) -> DataFrameWriter:
    """Create an append-mode writer with its own temporary directory.

    By default, all appends to a path share one temporary directory, so the next append would commit
    task files left behind by a killed run.
    """
    return rows.write.mode("append").option(
        "mapreduce.job.application.attempt.id", secrets.randbits(31)
    )
