"""Array literals for column expressions."""

import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import from_json, get, lit


def array_literal(values: Sequence[Any], element_type: str) -> Column:
    """Return ``values`` as a single array literal instead of one expression per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def lookup_by_index(
    values: Sequence[Any], index: Column | str, element_type: str
) -> Column:
    """Return the element of ``values`` at each row's zero-based ``index``, or null if out of bounds."""
    return get(array_literal(values, element_type), index)
