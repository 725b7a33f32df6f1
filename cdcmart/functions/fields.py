"""Type-checked field extraction from VARIANT columns.

Spark's built-in casts are too permissive for CDC data: they coerce `true` to ID 1, `12.5` to ID 12 and
the number 5 to the string "5". On a type mismatch, these extractors return null instead of coercing
or raising. Each takes the name of a VARIANT column and a JSON path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    expr,
    lit,
    schema_of_variant,
    substring_index,
    try_element_at,
)

from cdcmart.schema import Field, FieldKind


def _variant_get_sql(column: str, path: str, data_type: str) -> str:
    return f"try_variant_get({column}, '{path}', '{data_type}')"


def _string_sql(column: str, path: str) -> str:
    # Casting through binary rejects every JSON type except string.
    return f"CAST({_variant_get_sql(column, path, 'binary')} AS STRING)"


def text_field(column: str, path: str) -> Column:
    """Extract a JSON string unchanged."""
    return expr(_string_sql(column, path))


def _id(column: str, path: str) -> str:
    text_sql = _variant_get_sql(column, path, "string")
    decimal_sql = f"try_cast({text_sql} AS DECIMAL(38, 18))"
    return rf"""CASE
        WHEN {_string_sql(column, path)} IS NULL THEN coalesce(
            try_cast({text_sql} AS BIGINT),
            CASE WHEN {decimal_sql} % 1 = 0 AND try_cast({text_sql} AS DOUBLE) % 1 = 0
                 THEN try_cast({decimal_sql} AS BIGINT) END)
        WHEN {text_sql} RLIKE r'^[0-9]+\z' THEN try_cast({text_sql} AS BIGINT)
    END"""


def id_field(column: str, path: str) -> Column:
    """Extract an integral number (12.0 becomes 12) or a digit string as a BIGINT, or null on overflow."""
    return expr(_id(column, path))


def _money_sql(column: str, path: str) -> str:
    return rf"""CASE WHEN coalesce({_string_sql(column, path)} RLIKE r'^-?[0-9]+(\.[0-9]+)?\z', true)
                     THEN try_cast({_variant_get_sql(column, path, "string")} AS DOUBLE) END"""


def money_field(column: str, path: str) -> Column:
    """Extract a number or a plain decimal string such as "-12.50" as a double."""
    return expr(_money_sql(column, path))


def variant_field(column: str, path: str) -> Column:
    """Extract a field as a VARIANT. JSON null is preserved; only a missing field returns SQL null."""
    return expr(_variant_get_sql(column, path, "variant"))


def has_value(column: str, path: str) -> Column:
    """Check whether the field is present and not JSON null."""
    return expr(f"{_variant_get_sql(column, path, 'string')} IS NOT NULL")


def is_object(column: str, path: str = "$") -> Column:
    return expr(f"{_variant_get_sql(column, path, 'struct<_: int>')} IS NOT NULL")


def object_entries(column: str, path: str = "$") -> Column:
    """Return an object's top-level fields as a map of VARIANTs, or null for non-objects."""
    return expr(_variant_get_sql(column, path, "map<string, variant>"))


def filled_fields(column: str) -> Column:
    """Count an object's top-level fields that are not JSON null."""
    return expr(
        f"size(array_compact(map_values({_variant_get_sql(column, '$', 'map<string, string>')})))"
    )


def json_type(value: Column) -> Column:
    """Return a VARIANT's JSON type name: null, boolean, number, string, array or object."""
    spark_type = substring_index(schema_of_variant(value), "<", 1)
    type_names = {
        "VOID": "null",
        "BOOLEAN": "boolean",
        "STRING": "string",
        "ARRAY": "array",
        "OBJECT": "object",
    }
    type_map = create_map(*(lit(name) for pair in type_names.items() for name in pair))
    return coalesce(try_element_at(type_map, spark_type), lit("number"))


_SQL_BUILDERS = {
    FieldKind.ID: _id,
    FieldKind.MONEY: _money_sql,
    FieldKind.TEXT: _string_sql,
    FieldKind.TIME: _string_sql,
}


def typed_field_sql(
    column: str, field: Field, strict: bool = False, exact_money: bool = False
) -> str:
    """Build SQL that extracts a row image field, cast to its landing file type and aliased to its name.

    With `strict`, a type mismatch raises an error instead of returning null. With `exact_money`,
    monetary fields are cast to the source's decimal type and raise an error on overflow.
    """
    path = f"$.{field.name}"
    value_sql = _SQL_BUILDERS[field.kind](column, path)
    text_sql = _variant_get_sql(column, path, "string")

    def add_error_check(result_sql: str, input_sql: str, error_prefix: str) -> str:
        return f"coalesce({result_sql}, IF({input_sql} IS NULL, NULL, raise_error('{error_prefix} {field.name}: ' || {text_sql})))"

    if exact_money and field.kind is FieldKind.MONEY:
        value_sql = add_error_check(
            f"try_cast({value_sql} AS {field.kind.extract_type})",
            value_sql,
            "too large",
        )
    return f"{add_error_check(value_sql, text_sql, 'unreadable') if strict else value_sql} AS {field.name}"


def decimal_overflow_sql(column: str, field_name: str) -> str:
    """Build a SQL predicate that checks whether a monetary field overflows the source's decimal type."""
    amount_sql = _money_sql(column, f"$.{field_name}")
    return f"({amount_sql} IS NOT NULL AND try_cast({amount_sql} AS {FieldKind.MONEY.extract_type}) IS NULL)"


def typed_field(column: str, field: Field, strict: bool = False) -> Column:
    return expr(typed_field_sql(column, field, strict))
