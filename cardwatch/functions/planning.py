"""Helpers that prevent the Catalyst optimizer from duplicating expensive expressions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, from_json, lit, transform


def pushdown_barrier(value: Column) -> Column:
    """Return the same value while blocking predicate pushdown. Use in `select` or `withColumn`.

    Spark pushes a filter below a projection by inlining the projected expression, regardless of
    its cost. A filter on a generator's output cannot be pushed down, and this generator emits
    exactly one row per input row.
    """
    return explode(array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if lambdas in `body` reuse it."""
    return transform(array(value), lambda x: body(x))[0]


def nested_literal(value: object, data_type: str) -> Column:
    """Encode nested lists and dicts as a single literal instead of one expression per element."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)
