"""Catalog views over stored tables, for SQL users and other sessions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from cdcmart.storage.table import WRITE_ID_COLUMN, Table


def publish_views(
    spark: SparkSession, namespace: str, location: str, queries: Mapping[str, str]
) -> None:
    """Create or update a view `<namespace>.<name>` for each query."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION '{location}'")
    for name, query in queries.items():
        # Replacing a view drops it first, so readers could find it missing. ALTER VIEW is atomic.
        command = (
            "ALTER" if spark.catalog.tableExists(f"{namespace}.{name}") else "CREATE"
        )
        spark.sql(f"{command} VIEW {namespace}.{name} AS {query}")


def build_select_all_sql(table: Table) -> str:
    """Build a query that reads the table's current snapshot.

    The partition column is derived from the file paths, so that filtering on it prunes files.
    """
    if not table.folders():
        return build_empty_select_sql(table.schema)
    select_exprs = {name: name for name in table.schema.names}
    if table.partitioning:
        name = table.partitioning.column
        select_exprs[name] = (
            f"try_cast({_partition_value_sql(name)} AS {table.schema[name].dataType.simpleString()}) AS {name}"
        )
    query = f"SELECT {', '.join(select_exprs.values())} FROM {_parquet_scan_sql(f'{table.path}/data', table.folders())} stored"
    if superseded := table.superseded_folders():
        join_conditions = [
            f"{_partition_value_sql(WRITE_ID_COLUMN)} = gone.{WRITE_ID_COLUMN}",
            *(f"stored.{key} = gone.{key}" for key in table.merge_keys),
        ]
        query += f" ANTI JOIN {_parquet_scan_sql(f'{table.path}/superseded', superseded)} gone ON {' AND '.join(join_conditions)}"
    return query


def build_empty_select_sql(schema: StructType) -> str:
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return f"SELECT {', '.join(null_exprs)} WHERE false"


def _parquet_scan_sql(base_path: str, folders: list[str]) -> str:
    return f"parquet.`{base_path}/{{{','.join(folders)}}}`"


def _partition_value_sql(column: str) -> str:
    return f"substring_index(substring_index(stored._metadata.file_path, '/{column}=', -1), '/', 1)"
