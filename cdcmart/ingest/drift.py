"""Read landed files that may have schema drift or be corrupt.

A writer that infers a schema per micro-batch may store a nullable ID as a double in one file and an
integer in the next, or omit columns. Spark cannot read such files with either a fixed schema or
schema merging. This module reads the Parquet footers on executors, groups the files by schema, then
scans each group with its own schema and casts it to the target types.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnan, lit, when
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type
from pyspark.sql.types import StructType, VariantType

from cdcmart.operators.latest import union_by_name
from cdcmart.storage.table import create_empty_df

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_FOOTER_SCHEMA = pa.schema(
    {
        "path": "string",
        "uri": "string",
        "layout": "string",
        "rows": "int64",
        "error": "string",
    }
)


class Footer(NamedTuple):
    """Parquet footer metadata: the target columns' stored schema (`layout`) and row count (`rows`), or an `error`."""

    path: str
    uri: str
    layout: str | None
    rows: int | None
    error: str | None


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return the `path`, `uri` and `content` of every file at or under the given paths."""
    files_df = (
        spark.read.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .load(_escape_globs(paths), recursiveFileLookup=True)
    )
    return files_df.selectExpr("path", "_metadata.file_path AS uri", "content")


def read_files(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType | str | None,
    **options: bool,
) -> DataFrame:
    """Read Parquet files or directories without glob expansion, adding `source_file`. Infer `schema` if None."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.options(recursiveFileLookup=True, **options).parquet(
        *_escape_globs(paths)
    )
    return df.withColumn("source_file", col("_metadata.file_path"))


def read_footers(files_df: DataFrame, target_schema: StructType) -> list[Footer]:
    """Parse footers from `list_files` output on executors, collecting one small record per file to the driver."""

    def get_stored_type(field: pa.Field) -> str:
        if target_schema[field.name].dataType == VariantType():
            return "variant"
        return from_arrow_type(field.type, prefer_timestamp_ntz=True).simpleString()

    def parse_footer(content: pa.Buffer) -> dict:
        try:
            parquet_file = pq.ParquetFile(pa.BufferReader(content))
        except (pa.ArrowInvalid, OSError) as error:
            return {"error": str(error)}
        typed_fields = [
            field
            for field in parquet_file.schema_arrow
            if field.name in target_schema.names and field.type != pa.null()
        ]
        schema_ddl = ", ".join(
            sorted(f"{field.name} {get_stored_type(field)}" for field in typed_fields)
        )
        return (
            {"layout": schema_ddl, "rows": parquet_file.metadata.num_rows}
            if schema_ddl
            else {"error": "has no declared column"}
        )

    def parse_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files = zip(batch.drop_columns("content").to_pylist(), batch["content"])
            yield pa.RecordBatch.from_pylist(
                [
                    metadata | parse_footer(content.as_buffer())
                    for metadata, content in files
                ],
                _FOOTER_SCHEMA,
            )

    return [
        Footer(*row)
        for row in files_df.mapInArrow(
            parse_footers, from_arrow_schema(_FOOTER_SCHEMA)
        ).collect()
    ]


def read_by_layout(
    spark: SparkSession, footers: Sequence[Footer], target_schema: StructType
) -> DataFrame:
    """Load readable files and cast them to `target_schema`. A corrupt file yields the rows before the corruption."""
    paths_by_schema = defaultdict(list)
    for footer in footers:
        if not footer.error:
            paths_by_schema[footer.layout].append(footer.path)
    dfs = [
        read_files(spark, paths, schema_ddl, ignoreCorruptFiles=True)
        for schema_ddl, paths in paths_by_schema.items()
    ]
    empty_df = create_empty_df(spark, StructType().add("source_file", "string"))
    return union_by_name(_cast_to_schema(df, target_schema) for df in dfs or [empty_df])


def find_file_errors(footers: Sequence[Footer], loaded_df: DataFrame) -> dict[str, str]:
    """Return errors by path for files that are unreadable or have fewer rows in `loaded_df` than expected."""
    row_counts = Counter(dict(loaded_df.groupBy("source_file").count().collect()))
    return {
        footer.path: footer.error
        or f"gave {row_counts[footer.uri]} of its {footer.rows} rows"
        for footer in footers
        if footer.error or row_counts[footer.uri] < footer.rows
    }


def _escape_globs(paths: Sequence[str]) -> list[str]:
    return [_GLOB_CHARACTER.sub(r"\\\g<0>", path) for path in paths]


def _cast_to_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    stored_types = dict(df.dtypes)
    columns = []
    for field in target_schema:
        value = col(field.name) if field.name in stored_types else lit(None)
        if stored_types.get(field.name) in ("float", "double"):
            value = when(~isnan(value), value)
        columns.append(value.try_cast(field.dataType).alias(field.name))
    return df.select(*columns, "source_file")
