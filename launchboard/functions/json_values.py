"""Parse untrusted JSON using Spark's VARIANT type.

Unlike ``from_json``, a VARIANT cast nulls only the invalid element, never coerces an object to a
single-element array, and can distinguish a missing key from an explicit null.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

from launchboard.functions import ColumnOrName, bind_once

_END_SENTINEL = secrets.token_hex(8)


def parse_json_as(text: ColumnOrName, data_type: str) -> Column:
    """Parse JSON as ``data_type``; null if it is malformed or its top-level type does not match."""

    def extract_value(wrapper: Column) -> Column:
        is_single_value = F.try_variant_get(wrapper, "$[1]", "string") == _END_SENTINEL
        return F.when(is_single_value, F.try_variant_get(wrapper, "$[0]", data_type))

    # The parser ignores trailing content, so wrap the input in an array followed by a random
    # sentinel. The sentinel is the second element only if the input is exactly one JSON value.
    return bind_once(
        F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))),
        extract_value,
    )


def canonical_json(value: Column, default: str | None = None) -> Column:
    """Serialize a VARIANT to JSON with recursively sorted keys; ``default`` if missing or null."""
    is_missing = value.isNull() | F.is_variant_null(value)
    return F.when(is_missing, F.lit(default)).otherwise(F.to_json(value))


def json_type(value: Column) -> Column:
    """Return the JSON type of a VARIANT: null, boolean, number, string, array or object."""
    # Detect arrays and objects with a shallow cast to avoid inferring their nested schema.
    scalar_type = F.schema_of_variant(value)
    return (
        F.when(F.is_variant_null(value), "null")
        .when(value.try_cast("array<boolean>").isNotNull(), "array")
        .when(value.try_cast("map<string, boolean>").isNotNull(), "object")
        .when(scalar_type == "STRING", "string")
        .when(scalar_type == "BOOLEAN", "boolean")
        .otherwise("number")
    )
