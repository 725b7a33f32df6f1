"""Parse and classify CDC messages, and extract change events and typed fields from them.

A message's value is JSON such as `{"payload": {"before": .., "after": .., "source": .., "op": ..}}`.
The object with these four keys is its envelope, and a non-empty `after` is a row image. Parsing
is row-wise, supports batch and streaming DataFrames, and never fails on a malformed message.
"""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    size,
    substring_index,
    when,
)

from cdcmart.functions import fields
from cdcmart.functions.rules import all_matches, first_match
from cdcmart.functions.times import from_epoch_millis, parse_time
from cdcmart.operators.latest import deduplicate_by_key
from cdcmart.schema import FEED_ORDER, LOG_ORDER, TABLES, Field, FieldKind, SourceTable

# Skip reasons that indicate a malformed message, as opposed to a valid one without an image.
UNREADABLE_REASONS = (
    "null_value",
    "bad_utf8",
    "bad_json",
    "not_object",
    "bad_payload",
    "bad_after",
)

# The sentinel is random so that a message cannot spoof it.
_END_SENTINEL = f"{secrets.token_hex(8)} end of message"
_ROOT_PATH = "$[0]"
_PAYLOAD_PATH = f"{_ROOT_PATH}.payload"


def _pushdown_barrier(value: Column) -> Column:
    """Wrap an expression in a single-element explode to block predicate pushdown.

    Spark inlines a projected expression into every filter that uses it, but not across an explode. An
    explode also starts a new codegen method, which helps stay under the JVM's 8,000-byte JIT limit.
    """
    return explode(array(value))


def _with_parsed_document(feed_df: DataFrame) -> DataFrame:
    """Parse each message into `document`, an array of its value and an end sentinel.

    Spark's parser ignores anything after the first JSON value. Finding the sentinel directly after
    the value proves that there was no trailing content.
    """
    # JSON allows duplicate keys; the last value is kept.
    feed_df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", True)
    parsed = expr(
        f"""try_parse_json(concat('[', CAST(msg_value AS STRING), ',"{_END_SENTINEL}"]'))"""
    )
    return feed_df.withColumn("document", _pushdown_barrier(when(_is_utf8(), parsed)))


def _wrap_bare_envelope() -> Column:
    """Parse a bare envelope into a `document`, adding the missing payload wrapper."""
    return expr(
        """try_parse_json(concat('[{"payload":', CAST(msg_value AS STRING), '}]'))"""
    )


def _is_utf8() -> Column:
    return expr("is_valid_utf8(CAST(msg_value AS STRING))")


def _is_json() -> Column:
    return fields.text_field("document", "$[1]").eqNullSafe(_END_SENTINEL)


def _has_payload() -> Column:
    return (
        fields.is_object("document", _PAYLOAD_PATH)
        | fields.variant_field("document", _PAYLOAD_PATH).isNotNull()
    )


def _is_image(column: str, path: str) -> Column:
    # Check the id first: nearly every image has one, and the lookup is cheaper than counting fields.
    has_fields = coalesce(size(fields.object_entries(column, path)) > 0, lit(False))
    return fields.has_value(column, f"{path}.id") | has_fields


def _source_table() -> Column:
    return substring_index("topic", ".", -1).alias("source_table")


def _missing_image_reason(envelope_path: str) -> Column:
    after_path = f"{envelope_path}.after"
    reason = first_match(
        {
            "bad_after": ~fields.is_object("document", after_path)
            & fields.has_value("document", after_path),
            "delete": fields.text_field("document", f"{envelope_path}.op") == "d",
            "no_image": lit(True),
        }
    )
    return when(~_is_image("document", after_path), reason)


def classify_messages(feed_df: DataFrame, bare_envelopes: bool = False) -> DataFrame:
    """Add `source_table`, and either the `image` to land or the `reason` the message is skipped.

    By default, only images inside a `payload` wrapper on a subscribed topic are landed. The CDC
    connector omits the wrapper when schemas are disabled; set `bare_envelopes` to accept those too.
    """
    precheck_reason = first_match(
        {
            "other_topic": ~col("topic").isin([table.topic for table in TABLES]),
            "null_value": col("msg_value").isNull(),
            "bad_utf8": col("document").isNull() & ~_is_utf8(),
            "bad_json": ~_is_json(),
        }
    )
    envelope_reason = (
        when(
            fields.is_object("document", _PAYLOAD_PATH),
            _missing_image_reason(_PAYLOAD_PATH),
        )
        .when(~fields.is_object("document", _ROOT_PATH), "not_object")
        .when(_has_payload(), "bad_payload")
        .otherwise(
            _missing_image_reason(_ROOT_PATH) if bare_envelopes else "no_payload"
        )
    )
    reason = coalesce(precheck_reason, envelope_reason)
    after = coalesce(
        *(
            fields.variant_field("document", f"{path}.after")
            for path in (_PAYLOAD_PATH, _ROOT_PATH)
        )
    )
    image = when(col("reason").isNull(), after)
    return (
        _with_parsed_document(feed_df)
        .withColumn("reason", _pushdown_barrier(reason))
        .select(*feed_df.columns, _source_table(), "reason", image.alias("image"))
    )


def extract_bare_images(feed_df: DataFrame) -> DataFrame:
    """Return the `classify_messages` rows for images that are accepted only with `bare_envelopes`."""
    skipped_df = (
        classify_messages(feed_df)
        .where("reason = 'no_payload'")
        .select(*feed_df.columns)
    )
    return classify_messages(skipped_df, bare_envelopes=True).where("reason IS NULL")


def parse_envelopes(
    feed_df: DataFrame, tables: Sequence[SourceTable] = TABLES
) -> DataFrame:
    """Parse the envelopes on the topics of `tables`, whether or not they are `wrapped` in a payload.

    The result includes `source_table`, the feed position, `op`, `lsn`, `commit_time`, the `image` if
    present, and `row_id`: the id of the image or of the deleted row.
    """
    op = fields.text_field("document", f"{_PAYLOAD_PATH}.op")
    has_image = col("has_image")
    after_id, before_id, lsn, commit_millis = (
        fields.id_field("document", f"{_PAYLOAD_PATH}.{path}")
        for path in ("after.id", "before.id", "source.lsn", "source.ts_ms")
    )
    return (
        _with_parsed_document(
            feed_df.where(col("topic").isin([table.topic for table in tables]))
        )
        .where(_is_json())
        .withColumn("wrapped", _pushdown_barrier(_has_payload()))
        .withColumn(
            "document",
            _pushdown_barrier(
                when(col("wrapped"), col("document")).otherwise(_wrap_bare_envelope())
            ),
        )
        .withColumn(
            "has_image",
            _pushdown_barrier(_is_image("document", f"{_PAYLOAD_PATH}.after")),
        )
        .withColumn(
            "row_id",
            _pushdown_barrier(when(has_image, after_id).when(op == "d", before_id)),
        )
        .select(
            _source_table(),
            *FEED_ORDER,
            "wrapped",
            "has_image",
            "row_id",
            op.alias("op"),
            lsn.alias("lsn"),
            commit_millis.alias("commit_time"),
            when(
                has_image, fields.variant_field("document", f"{_PAYLOAD_PATH}.after")
            ).alias("image"),
        )
        .withColumn("commit_time", from_epoch_millis("commit_time"))
    )


def images(feed_df: DataFrame, tables: Sequence[SourceTable] = TABLES) -> DataFrame:
    """Return the envelopes that contain a row image, with or without an id."""
    return parse_envelopes(feed_df, tables).where("has_image").drop("has_image")


def changes(feed_df: DataFrame, tables: Sequence[SourceTable] = TABLES) -> DataFrame:
    """Return the images and deletes (`is_delete`) that have a row id, without deduplicating them."""
    keyed_df = parse_envelopes(feed_df, tables).where(col("row_id").isNotNull())
    return keyed_df.withColumn("is_delete", ~col("has_image")).drop("has_image")


def deduplicate_messages(df: DataFrame) -> DataFrame:
    """Deduplicate a batch of envelopes, images or changes by source table, partition and offset."""
    return deduplicate_by_key(df, ["msg_offset", "msg_partition", "source_table"])


def _typed(field: Field) -> Column:
    value = fields.typed_field("image", field)
    return (
        parse_time(value).alias(field.name) if field.kind is FieldKind.TIME else value
    )


def _with_image_barrier(df: DataFrame) -> DataFrame:
    return df.withColumn("image", _pushdown_barrier(col("image")))


def parse_typed_changes(
    feed_df: DataFrame, table: SourceTable, extra_fields: Sequence[Field] = ()
) -> DataFrame:
    """Return a table's changes with a typed column per declared or extra field (null for deletes).

    The id column is named after the table's key, and `created_at` is parsed as a timestamp. The result
    also includes `is_deleted`, `op`, `commit_time` and the log position.
    """
    typed_columns = [
        _typed(field) for field in (*table.fields, *extra_fields) if field.name != "id"
    ]
    return _with_image_barrier(changes(feed_df, [table])).select(
        col("row_id").alias(table.key),
        *typed_columns,
        col("is_delete").alias("is_deleted"),
        "op",
        "commit_time",
        *LOG_ORDER,
    )


def cast_images(df: DataFrame, table: SourceTable) -> DataFrame:
    """Add a typed column per declared field of `image`, and list failed casts in `bad_fields`.

    A cast fails if a non-null value becomes null. Missing and extra fields are not errors.
    """
    cast_failures = {
        name: col(name).isNull() & fields.has_value("image", f"$.{name}")
        for name in table.columns
    }
    typed_df = _with_image_barrier(df).select("*", *map(_typed, table.fields))
    return typed_df.withColumn("bad_fields", all_matches(cast_failures))
