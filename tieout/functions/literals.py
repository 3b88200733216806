"""Helpers for building literal columns of complex types."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Build a single literal from a list or dict of any size, keeping its type even when empty."""
    return from_json(lit(json.dumps(value)), data_type)


def string_array_literal(values: Iterable[str]) -> Column:
    """Build an `array<string>` literal."""
    return typed_literal(list(values), "array<string>")
