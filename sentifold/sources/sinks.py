"""File writers for downstream consumers: submissions, class and probability files, and JSON-lines logs.

Ordered outputs are range-partitioned, sorted and written in parallel, so reading the part files in name order
preserves the sort order. Spark coalesces a small output into a single part file.
"""

import json
import time
from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, to_json

from sentifold.guards import require_empty
from sentifold.runtime import run_in_parallel, materialize, create_local_dataframe
from sentifold.settings import PREDICTION_FILE_KEY
from sentifold.sources.outputs import ALL_SCOPES, Output, Scope


def write_class_files(
    classes_df: DataFrame,
    output: Output,
    partition_by: Sequence[str] = (),
    **metadata: Any
) -> str:
    """Write (id, category) as CSV with the header ``Id,Category``, sorted by id, one directory per partition."""
    export_df = classes_df.select(
        *partition_by, col("id").alias("Id"), col("category").alias("Category")
    )
    writer = export_df.orderBy(*partition_by, "Id").write.option("header", True)
    return output.publish(
        (writer.partitionBy(*partition_by) if partition_by else writer).csv, **metadata
    )


def write_submission(
    predictions_df: DataFrame, output: Output, strict: bool = False
) -> DataFrame:
    """Write ``submission``, list reviews without a category in ``incomplete``, and return all input rows.

    With ``strict``, a review without a category fails the job before anything is written.
    """
    predictions_df = materialize(predictions_df)
    incomplete_df = predictions_df.filter(col("category").isNull()).select(
        "id", "review_id"
    )
    if strict:
        require_empty(incomplete_df, "some reviews lack a model")
    run_in_parallel(
        output.spark,
        [
            lambda: write_class_files(
                predictions_df.filter(col("category").isNotNull()),
                output / "submission",
            ),
            lambda: (output / "incomplete").write(incomplete_df),
        ],
    )
    return predictions_df


def write_prediction_files(
    scores_df: DataFrame,
    output: Output,
    partition_by: Sequence[str],
    replaces: Sequence[Scope] = ALL_SCOPES,
) -> None:
    """Write ``classes`` (CSV) and ``probabilities`` (Parquet: Id, Probability), one directory per partition."""
    probabilities_df = scores_df.select(
        *partition_by, col("id").alias("Id"), col("probability").alias("Probability")
    )
    run_in_parallel(
        output.spark,
        [
            lambda: write_class_files(
                scores_df, output / "classes", partition_by, replaces=replaces
            ),
            lambda: (output / "probabilities").write(
                probabilities_df, partition_by, replaces=replaces
            ),
        ],
    )


def write_delivery(scores_df: DataFrame, output: Output) -> None:
    """Publish (model, split, fold, review_id, probability) and the current time as the ``predictions`` input table."""
    columns = [
        "review_id",
        *PREDICTION_FILE_KEY,
        "float(probability) as probability",
        "current_timestamp() as written_at",
    ]
    (output / "predictions").write(scores_df.selectExpr(*columns))


def write_reports(reports: Mapping[str, DataFrame], output: Output) -> None:
    """Write small report tables concurrently, each to ``reports/<name>``."""
    writes = [
        partial((output / "reports" / name).write, report_df.hint("rebalance"))
        for name, report_df in reports.items()
    ]
    run_in_parallel(output.spark, writes)


def write_log(
    records_df: DataFrame,
    order_by: Sequence[str],
    arguments: Mapping[str, Any],
    output: Output,
) -> str:
    """Write a JSON-lines log: the ``arguments`` first, then one timestamped record for each row."""
    now = time.time()
    header_df = create_local_dataframe(
        output.spark,
        [(0, json.dumps({**arguments, "time": now}))],
        "part int, value string",
    )
    record_json = to_json(
        struct(*records_df.columns, lit(now).alias("time")),
        {"ignoreNullFields": "false"},
    )
    lines_df = records_df.select(
        lit(1).alias("part"), *order_by, record_json.alias("value")
    )
    sorted_df = lines_df.unionByName(header_df, allowMissingColumns=True).orderBy(
        "part", *order_by
    )
    return output.publish(sorted_df.select("value").write.text)
