"""Column expressions that evaluate named conditions and return the names of those that match."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, when


def first_match(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none match."""
    return coalesce(*(when(condition, name) for name, condition in conditions.items()))


def all_matches(conditions: Mapping[str, Column]) -> Column:
    """Return the sorted, comma-separated names of all true conditions, or an empty string if none match."""
    return concat_ws(
        ",", *(when(conditions[name], name) for name in sorted(conditions))
    )
