"""Data quality checks that fail a job before it publishes invalid output."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, raise_error, size, when

MAX_ERROR_EXAMPLES = 5


class DataError(ValueError):
    """Raised when input data violates a constraint that the job depends on."""


def require_empty(invalid_df: DataFrame, message: str) -> None:
    """Raise :class:`DataError` with a few example rows if ``invalid_df`` is not empty."""
    examples = invalid_df.take(MAX_ERROR_EXAMPLES)
    if examples:
        raise DataError(f"{message}, for example {[row.asDict() for row in examples]}")


def require_values(
    df: DataFrame,
    columns: Sequence[str],
    is_valid: Callable[[str], Column],
    message: str,
) -> DataFrame:
    """Return ``df`` with a lazy check that fails the job when it reads a value that does not satisfy ``is_valid``.

    The check is part of the column expression, so it needs no extra scan and only validates rows that reach it.
    """
    return df.withColumns(
        {
            name: when(is_valid(name), col(name)).otherwise(
                raise_error(f"{name} {message}")
            )
            for name in columns
        }
    )


def require_length(
    df: DataFrame, array_columns: Sequence[str], length: int
) -> DataFrame:
    """Check that the arrays in ``array_columns`` have ``length`` elements, using :func:`require_values`."""
    return require_values(
        df,
        array_columns,
        lambda name: size(name) == length,
        f"does not have length {length}",
    )


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect ``df`` as an Arrow table, raising :class:`DataError` if it has more than ``max_rows`` rows."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise DataError(f"{description} has more than {max_rows} rows")
    return table
