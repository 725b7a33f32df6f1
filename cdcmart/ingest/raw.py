"""The raw zone: one append-only table per source table, with each row image stored as a VARIANT `v`.

Rows are not validated or deduplicated here, and images from the feed retain undeclared fields, so
every downstream layer can be rebuilt from these tables.
"""

from __future__ import annotations

import copy
import logging
import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    struct,
    substring,
    to_variant_object,
    xxhash64,
)
from pyspark.sql.types import StructType

from cdcmart.functions.fields import id_field, text_field, typed_field_sql
from cdcmart.ingest.drift import (
    find_file_errors,
    list_files,
    read_by_layout,
    read_files,
    read_footers,
)
from cdcmart.ingest.landing import POSITION_SCHEMA, get_receipt_logs
from cdcmart.ingest.revisions import get_latest_revisions, original_path
from cdcmart.parallel import run_in_parallel
from cdcmart.schema import ARRIVAL_ORDER, TABLES, TRANSACTIONS, SourceTable
from cdcmart.session import FILE_LISTING_SETTINGS, defaults
from cdcmart.storage.files import FileSystem
from cdcmart.storage.log import CommitLog
from cdcmart.storage.scratch import held
from cdcmart.storage.table import Table, create_empty_df
from cdcmart.storage.views import (
    publish_views,
    build_select_all_sql,
    build_empty_select_sql,
)

logger = logging.getLogger(__name__)

# Metadata stored alongside `v`: the row's position in a flat file or the feed, and how it was loaded.
_LINEAGE_COLUMNS = {
    "change_pos": "bigint",
    "file_name": "string",
    "landed_at": "timestamp_ntz",
    "broker_time": "timestamp_ntz",
    "msg_partition": "int",
    "msg_offset": "bigint",
    "source_file": "string",
    "load_no": "int",
    "raw_version": "bigint",
}

# Per-step limits that bound driver memory. A load runs as many steps as it needs.
_RECEIPT_BATCH_SIZE = 1000
_FOLDERS_AT_ONCE = 64
_FILES_AT_ONCE = 20_000

# Approximate row limit per sort task. A row takes about 600 bytes while sorting, versus 30 in Parquet.
_ROWS_PER_SORT = 500_000

# Index of the file-listing step in a raw table's progress, which follows one offset per receipt log.
_LISTED = 2
_UNREADABLE_SCHEMA = "path string, error string"

# Loads the given files or directories into a raw table and commits the given progress.
LoadCallback = Callable[[list[str], list[int]], None]


def to_raw(landed_df: DataFrame, table: SourceTable) -> DataFrame:
    """Convert landed rows to the raw schema, reading the row image from flat columns or from `image`.

    `created_day` copies the date part of the image's `created_at` string into a top-level column.
    Transactions are sorted by it so that loads of recent facts can skip old rows using Parquet statistics.
    """
    input_columns = set(landed_df.columns)
    image = to_variant_object(struct(*table.columns))
    if "image" in input_columns:
        image = coalesce("image", image)
    raw_df = landed_df.select(
        image.alias("v"),
        substring(_created_at(landed_df), 1, len("YYYY-MM-DD")).alias("created_day"),
        *(
            expr(name if name in input_columns else f"CAST(NULL AS {dtype}) AS {name}")
            for name, dtype in _LINEAGE_COLUMNS.items()
        ),
    )
    return (
        raw_df.sortWithinPartitions("created_day") if table is TRANSACTIONS else raw_df
    )


def _created_at(landed_df: DataFrame) -> Column:
    flat_column = col("created_at")
    return (
        coalesce(flat_column, text_field("image", "$.created_at"))
        if "image" in landed_df.columns
        else flat_column
    )


def _repartition_for_sort(landed_df: DataFrame) -> DataFrame:
    """Range-partition by creation time to bound the size of each sort. Small inputs are returned as is.

    Scan tasks are sized by compressed bytes, so one task may read millions of rows. A hash breaks ties
    between equal or null timestamps, so that those rows can also span several partitions.
    """
    if (num_partitions := math.ceil(landed_df.count() / _ROWS_PER_SORT)) <= 1:
        return landed_df
    tiebreakers = [
        col(name) for name in ("id", *ARRIVAL_ORDER) if name in landed_df.columns
    ]
    if "image" in landed_df.columns:
        tiebreakers.append(id_field("image", "$.id"))
    parallelism = landed_df.sparkSession.sparkContext.defaultParallelism
    return landed_df.repartitionByRange(
        max(num_partitions, parallelism), _created_at(landed_df), xxhash64(*tiebreakers)
    )


class RawZone:
    """Manages the raw tables under `root` and tracks which landed files have been loaded.

    Each row's `raw_version` is the table version that added it. Once a load has finished for all three
    tables, it commits their versions as a consistent snapshot and points the published views at it.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.tables = {table: Table(spark, f"{root}/{table.name}") for table in TABLES}
        self._listed = {
            table: Table(spark, f"{root}/listed_files/{table.name}") for table in TABLES
        }
        self._unreadable = {
            table: Table(spark, f"{root}/unreadable_files/{table.name}")
            for table in TABLES
        }
        self._cuts = CommitLog(spark, f"{root}/_cuts")
        self._namespaces = CommitLog(spark, f"{root}/_namespaces")

    def pinned(self) -> RawZone:
        """Return a snapshot as of the last completed load, in which all tables reflect the same landed batches."""
        snapshot = copy.copy(self)
        versions = self._cuts.latest()
        snapshot.tables = {
            table: raw_table.at(versions.get(table.name, 0))
            for table, raw_table in self.tables.items()
        }
        return snapshot

    def read(self, table: SourceTable, after: int = 0) -> DataFrame:
        """Read a table's raw rows, optionally only those added `after` a version. Empty before the first load."""
        if not (raw_table := self.tables[table]).exists():
            return to_raw(create_empty_df(self.spark, file_schema(table)), table)
        if not after:
            return raw_table.read()
        return raw_table.read(after=after if raw_table.has_version(after) else 0).where(
            col("raw_version") > after
        )

    def images(
        self,
        table: SourceTable,
        after: int = 0,
        where: str = "true",
        **cast_options: bool,
    ) -> DataFrame:
        """Read the raw rows that match `where`, extracting their fields from `v` with `typed_field_sql`."""
        field_exprs = [
            typed_field_sql("v", field, **cast_options) for field in table.fields
        ]
        return (
            self.read(table, after)
            .where(where)
            .selectExpr(*field_exprs, *_LINEAGE_COLUMNS, "created_day")
        )

    def unreadable_files(self, table: SourceTable) -> DataFrame:
        """Return the `path` and `error` of each landed file that a load had to skip."""
        error_table = self._unreadable[table]
        return (
            error_table.read()
            if error_table.exists()
            else create_empty_df(self.spark, StructType.fromDDL(_UNREADABLE_SCHEMA))
        )

    def publish(self, namespace: str, tables: Sequence[SourceTable] = TABLES) -> None:
        """Create the catalog views `<namespace>.<table>`. Later loads refresh them, from any process."""
        registered = self._namespaces.latest()
        if (
            namespaces := registered | {table.name: namespace for table in tables}
        ) != registered:
            self._namespaces.append(namespaces)
        self._show(tables)

    def append(self, landed_dfs: Mapping[SourceTable, DataFrame]) -> None:
        """Append landed rows directly from DataFrames instead of from a landing zone."""
        self._for_each(
            list(landed_dfs),
            lambda table: self._add(table, landed_dfs[table], None, None),
        )

    def load(
        self,
        landing_root: str,
        load_no: int | None = None,
        *,
        drifting: bool = False,
        foreign_files: bool = False,
    ) -> None:
        """Incrementally load new files, tagging their rows with `load_no`. Idempotent and safe to retry.

        `Landing` batches are discovered from their receipts, regardless of date partition, so a
        load with no new data lists nothing. Files from other writers need a directory listing, which runs
        if `foreign_files` is set or no `Landing` has written to the zone. Missing tables are skipped.

        Files are read with the declared schema, falling back to each file's footer schema on failure.
        Corrupt files are skipped entirely and recorded in `unreadable_files`. Set `drifting` to skip
        the first attempt for directories with known schema drift.
        """
        logs = get_receipt_logs(self.spark, landing_root)
        end_offsets = [log.last() for log in logs]
        needs_listing = foreign_files or not FileSystem(
            self.spark, landing_root
        ).exists(logs[0].folder)

        def load_table(table: SourceTable) -> None:
            load_paths = partial(
                self._load_by_footer if drifting else self._load_as_declared,
                table,
                load_no,
            )
            for source_index, (log, end_offset) in enumerate(zip(logs, end_offsets)):
                for committed_offset in range(
                    self._progress(table)[source_index], end_offset, _RECEIPT_BATCH_SIZE
                ):
                    offsets = range(
                        committed_offset + 1,
                        min(committed_offset + _RECEIPT_BATCH_SIZE, end_offset) + 1,
                    )
                    paths = [
                        path for offset in offsets for path in log.read(offset)["paths"]
                    ]
                    table_paths = [
                        f"{landing_root}/{path}"
                        for path in paths
                        if path.startswith(f"{table.name}/")
                    ]
                    load_paths(
                        table_paths, self._progress(table, source_index, offsets[-1])
                    )
            if needs_listing:
                self._load_listed(table, f"{landing_root}/{table.name}", load_paths)

        with defaults(self.spark, FILE_LISTING_SETTINGS):
            self._for_each(TABLES, load_table)

    def retry_unreadable(self, load_no: int | None = None) -> None:
        """Load any files that have since been repaired and remove them from `unreadable_files`."""

        def retry_table(table: SourceTable) -> None:
            load_paths = partial(self._load_by_footer, table, load_no)
            self._finish_listed(table, load_paths)
            if paths := [row.path for row in self.unreadable_files(table).collect()]:
                self._take_listed(table, paths, load_paths)

        self._for_each(TABLES, retry_table)

    def revise(self, table: SourceTable, rewrite: Callable[[Table], None]) -> None:
        """Apply `rewrite`, which must preserve `raw_version`, to a table and publish the result as a load would."""
        self._for_each([table], lambda source_table: rewrite(self.tables[source_table]))

    def _for_each(
        self,
        tables: Sequence[SourceTable],
        process_table: Callable[[SourceTable], None],
    ) -> None:
        """Process the tables in parallel, then refresh the views and commit a snapshot if any changed."""
        run_in_parallel(self.spark, [partial(process_table, table) for table in tables])
        snapshot = self._cuts.latest()
        if changed := [
            table
            for table, raw_table in self.tables.items()
            if raw_table.version != snapshot.get(table.name, 0)
        ]:
            self._show(changed)
            self._cuts.append(
                {
                    table.name: raw_table.version
                    for table, raw_table in self.tables.items()
                }
            )

    def _show(self, tables: Sequence[SourceTable]) -> None:
        def refresh_view(table: SourceTable) -> None:
            raw_table = self.tables[table]
            view_sql = (
                build_select_all_sql(raw_table)
                if raw_table.exists()
                else build_empty_select_sql(self.read(table).schema)
            )
            publish_views(
                self.spark, namespaces[table.name], self.root, {table.name: view_sql}
            )

        namespaces = self._namespaces.latest()
        run_in_parallel(
            self.spark,
            [
                partial(refresh_view, table)
                for table in tables
                if table.name in namespaces
            ],
        )

    def _progress(
        self, table: SourceTable, source_index: int | None = None, offset: int = 0
    ) -> list[int]:
        """Return the table's committed offsets, with the one at `source_index`, if given, replaced by `offset`."""
        committed_offsets = self.tables[table].progress or [0] * (_LISTED + 1)
        return [
            offset if i == source_index else committed
            for i, committed in enumerate(committed_offsets)
        ]

    def _load_listed(
        self, table: SourceTable, table_dir: str, load_paths: LoadCallback
    ) -> None:
        """List date partitions in batches and load the files that are not yet in the table's manifest."""
        self._finish_listed(table, load_paths)
        manifest = self._listed[table]
        partitions = FileSystem(self.spark, table_dir).names(table_dir)
        for start in range(0, len(partitions), _FOLDERS_AT_ONCE):
            files_df = list_files(
                self.spark,
                [
                    f"{table_dir}/{name}"
                    for name in partitions[start : start + _FOLDERS_AT_ONCE]
                ],
            )
            new_files_df = external_files_df = get_latest_revisions(
                files_df.select("path").where(~col("path").rlike("/batch=[^/]+/[^/]+$"))
            )
            has_more = True
            while has_more:
                if manifest.exists():
                    loaded_files_df = manifest.read().select(
                        original_path("path").alias("original")
                    )
                    new_files_df = external_files_df.join(
                        loaded_files_df, "original", "left_anti"
                    )
                if paths := [
                    row.path
                    for row in new_files_df.orderBy("path").take(_FILES_AT_ONCE)
                ]:
                    self._take_listed(table, paths, load_paths)
                has_more = len(paths) == _FILES_AT_ONCE

    def _take_listed(
        self, table: SourceTable, paths: list[str], load_paths: LoadCallback
    ) -> None:
        step = self._progress(table)[_LISTED] + 1
        paths_df = self.spark.createDataFrame(pa.table({"path": paths})).withColumn(
            "step", lit(step)
        )
        self._listed[table].append(paths_df.coalesce(1), step)
        load_paths(paths, self._progress(table, _LISTED, step))

    def _finish_listed(self, table: SourceTable, load_paths: LoadCallback) -> None:
        """Load the files that an interrupted load added to the manifest but did not commit."""
        manifest = self._listed[table]
        step = self._progress(table)[_LISTED] + 1
        if manifest.has_applied(step):
            paths = [
                row.path for row in manifest.read().where(col("step") == step).collect()
            ]
            load_paths(paths, self._progress(table, _LISTED, step))

    def _load_as_declared(
        self,
        table: SourceTable,
        load_no: int | None,
        paths: list[str],
        progress: list[int],
    ) -> None:
        schema = file_schema(table)
        try:
            landed_df = (
                read_files(self.spark, paths, schema)
                if paths
                else create_empty_df(self.spark, schema)
            )
            self._add(table, landed_df, load_no, progress)
        except (PySparkException, Py4JJavaError) as error:
            if "FAILED_READ_FILE" not in str(error):
                raise
            self._load_by_footer(table, load_no, paths, progress)

    def _load_by_footer(
        self,
        table: SourceTable,
        load_no: int | None,
        paths: list[str],
        progress: list[int],
    ) -> None:
        """Load files by their footer schemas, recording unreadable ones first so a crash cannot lose the errors."""
        schema = file_schema(table)
        footers = read_footers(list_files(self.spark, paths), schema) if paths else []
        with held(read_by_layout(self.spark, footers, schema)) as landed_df:
            errors = find_file_errors(footers, landed_df)
            if errors:
                logger.warning("skipped unreadable files of %s: %s", table.name, errors)
            if errors or self._unreadable[table].exists():
                new_errors_df = self.spark.createDataFrame(
                    list(errors.items()), _UNREADABLE_SCHEMA
                ).coalesce(1)
                prior_errors_df = self.unreadable_files(table).where(
                    ~col("path").isin([footer.path for footer in footers])
                )
                self._unreadable[table].replace(prior_errors_df.union(new_errors_df))
            is_corrupt = col("source_file").isin(
                [footer.uri for footer in footers if footer.path in errors]
            )
            self._add(table, landed_df.where(~is_corrupt), load_no, progress)

    def _add(
        self,
        table: SourceTable,
        landed_df: DataFrame,
        load_no: int | None,
        progress: list[int] | None,
    ) -> None:
        raw_table = self.tables[table].tidy()
        audit_columns = {
            "load_no": lit(load_no).cast("int"),
            "raw_version": lit(raw_table.version + 1).cast("bigint"),
        }
        if table is TRANSACTIONS:
            landed_df = _repartition_for_sort(landed_df)
        raw_table.append(to_raw(landed_df.withColumns(audit_columns), table), progress)


def file_schema(table: SourceTable) -> StructType:
    """Return the landed file schema, covering both flat images and VARIANT images with their feed position."""
    return StructType.fromDDL(
        f"{table.landed_schema}, image variant, {POSITION_SCHEMA}"
    )
