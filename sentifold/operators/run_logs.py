"""Parse JSON Lines training logs into typed records, find the best checkpoints and compare hyperparameters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    explode,
    from_json,
    get,
    lit,
    regexp_replace,
    struct,
    when,
    xxhash64,
)

from sentifold.functions.scores import finite_or_null
from sentifold.operators.ordering import (
    Earlier,
    bucket_by_value,
    with_preceding_aggregates,
)
from sentifold.runtime import materialize

LINE_KEY = ["run_id", "line_no"]
HEADER_FIELDS = {
    "fold_id": "int",
    "n_batch": "int",
    "lr": "double",
    "lm_coef": "double",
}
EVALUATION_FIELDS = {
    "n_epochs": "int",
    "n_updates": "bigint",
    "tr_cost": "double",
    "va_cost": "double",
    "tr_acc": "double",
    "va_acc": "double",
}
_FIELDS = {**HEADER_FIELDS, **EVALUATION_FIELDS, "time": "double"}
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
# Alternative infinity literals that Spark's parser accepts in addition to NaN and Infinity.
_OTHER_INFINITIES = r"INF|\+Infinity"


def _is_single_json_object(line: Column) -> Column:
    """Check whether a line is exactly one JSON object.

    Spark ignores anything after the first object and partially parses malformed ones. To detect this, the
    line is wrapped in an array, followed by a sentinel that it cannot contain. The sentinel is parsed as the
    second element only if the object is complete and has no trailing content.
    """
    sentinel = xxhash64(line)
    wrapped = concat(
        lit("["), line, lit(',{"line end":'), sentinel.cast("string"), lit("}]")
    )
    parsed = from_json(wrapped, "array<struct<`line end`: bigint>>", _STRICT_JSON)
    has_invalid_infinity = line.rlike(_OTHER_INFINITIES) & regexp_replace(
        line, _JSON_STRING, ""
    ).rlike(_OTHER_INFINITIES)
    return (
        line.rlike(r"^\s*\{")
        & get(parsed, 1)["line end"].eqNullSafe(sentinel)
        & ~has_invalid_infinity
    )


def _has_integer_n_updates(line: Column) -> Column:
    """Check whether ``n_updates`` is an integer, even if it overflows its column type."""
    raw_value, number = (
        from_json(line, f"n_updates {dtype}", _STRICT_JSON)["n_updates"]
        for dtype in ("string", "double")
    )
    return raw_value.rlike(r"^-?[0-9]+\z") & number.isNotNull()


def _parse_record(line: Column) -> Column:
    """Parse the declared fields of a well-formed line. Values that do not match their type become null."""
    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in _FIELDS.items())
    return when(_is_single_json_object(line), from_json(line, schema, _STRICT_JSON))


def _field(name: str) -> Column:
    value = col("record")[name]
    return finite_or_null(value) if _FIELDS[name] == "double" else value


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Classify each line by ``kind`` ('header', 'evaluation' or 'corrupt') and extract the fields for that kind.

    Corrupt lines keep their text as ``raw_line``. Lines are not deduplicated.
    """
    # Wrap the record in a generator so that it is parsed once, not again in every filter on its fields.
    parsed_df = lines_df.withColumn(
        "record", explode(array(_parse_record(col("line"))))
    )
    kind = (
        when(col("record").isNull(), "corrupt")
        .when(col("line_no") == 0, "header")
        .when(
            _field("n_updates").isNotNull() | _has_integer_n_updates(col("line")),
            "evaluation",
        )
        .otherwise("corrupt")
    )
    return parsed_df.withColumn("kind", kind).select(
        *LINE_KEY,
        "kind",
        *[
            when(col("kind") == "header", _field(name)).alias(name)
            for name in HEADER_FIELDS
        ],
        *[
            when(col("kind") == "evaluation", _field(name)).alias(name)
            for name in EVALUATION_FIELDS
        ],
        when(col("kind") != "corrupt", _field("time")).alias("unix_time"),
        when(col("kind") == "corrupt", col("line")).alias("raw_line"),
    )


def corrupt_lines(records_df: DataFrame) -> DataFrame:
    """Return the deduplicated corrupt lines as (run_id, line_no, raw_line)."""
    return (
        records_df.filter(col("kind") == "corrupt")
        .select(*LINE_KEY, "raw_line")
        .dropDuplicates(LINE_KEY)
    )


def evaluations(records_df: DataFrame) -> DataFrame:
    """Return the deduplicated validation results. An accuracy of 0 or less counts as missing and becomes null."""
    accuracy = when(col("va_acc") > 0, col("va_acc")).alias("va_acc")
    evaluations_df = records_df.filter(col("kind") == "evaluation").select(
        *LINE_KEY, "n_updates", accuracy, "va_cost"
    )
    return evaluations_df.dropDuplicates(LINE_KEY)


def get_best_per_run(evaluations_df: DataFrame) -> DataFrame:
    """Return each run's highest accuracy and lowest cost from :func:`evaluations`; ties go to the earlier line."""
    accuracy = col("va_acc")
    cost = col("va_cost")
    line_no = col("line_no")
    best_by_accuracy = F.max(
        when(accuracy.isNotNull(), struct(accuracy, -line_no, "n_updates"))
    )
    best_by_cost = F.min(when(cost.isNotNull(), struct(cost, line_no, "n_updates")))
    return evaluations_df.groupBy("run_id").agg(
        count("*").alias("n_evaluations"),
        best_by_accuracy["va_acc"].alias("best_acc"),
        best_by_accuracy["n_updates"].alias("best_acc_updates"),
        best_by_cost["va_cost"].alias("best_cost"),
        best_by_cost["n_updates"].alias("best_cost_updates"),
    )


def get_best_per_fold(records_df: DataFrame) -> DataFrame:
    """Return the most accurate checkpoint across runs for each header ``fold_id``; ties go to the lowest ``run_id``."""
    run_folds_df = (
        records_df.filter("line_no = 0").select("run_id", "fold_id").dropna().distinct()
    )
    runs_df = (
        get_best_per_run(evaluations(records_df))
        .filter("best_acc is not null")
        .join(run_folds_df, "run_id")
    )
    best_run = F.min(struct(-col("best_acc"), "run_id", "best_acc_updates", "best_acc"))
    per_fold_df = runs_df.groupBy("fold_id").agg(
        count("*").alias("n_runs"), best_run.alias("winner")
    )
    return per_fold_df.select(
        "fold_id",
        "n_runs",
        "winner.run_id",
        "winner.best_acc_updates",
        "winner.best_acc",
    )


def find_checkpoint_saves(evaluations_df: DataFrame) -> DataFrame:
    """Return one row for each of the :func:`evaluations` and each metric on which it set a new best for its run."""
    with_previous_best_df = with_preceding_aggregates(
        bucket_by_value(materialize(evaluations_df), "line_no"),
        ["run_id"],
        ["line_no"],
        top_acc=Earlier.max(col("va_acc")),
        low_cost=Earlier.min(col("va_cost")),
    )
    metrics_df = with_previous_best_df.selectExpr(
        *LINE_KEY,
        "n_updates",
        "stack(2, 'accuracy', va_acc, top_acc, va_acc > top_acc, 'loss', va_cost, low_cost, va_cost < low_cost)"
        " as (measure, new_best, previous_best, improves)",
    )
    saves_df = metrics_df.filter(coalesce("improves", col("new_best").isNotNull()))
    return saves_df.select(
        *LINE_KEY, "measure", "n_updates", "new_best", "previous_best"
    )


def compare_hyperparameters(records_df: DataFrame) -> DataFrame:
    """Compute cross-validated and top best-checkpoint accuracy per learning rate, batch size and LM weight."""
    hyperparam_cols = ["lr", "n_batch", "lm_coef"]
    headers_df = (
        records_df.filter("line_no = 0")
        .select("run_id", "fold_id", *hyperparam_cols)
        .dropna()
        .distinct()
    )
    accuracies_df = (
        records_df.filter("va_acc > 0")
        .groupBy("run_id")
        .agg(F.max("va_acc").alias("best_acc"))
    )
    per_fold_df = (
        headers_df.join(accuracies_df, "run_id")
        .groupBy(*hyperparam_cols, "fold_id")
        .agg(
            count("*").alias("n_runs"),
            avg("best_acc").alias("mean_acc"),
            F.min(struct(-col("best_acc"), "run_id", "best_acc")).alias("top"),
        )
    )
    return per_fold_df.groupBy(*hyperparam_cols).agg(
        F.sum("n_runs").alias("n_runs"),
        count("*").cast("int").alias("n_folds"),
        avg("mean_acc").alias("cv_acc"),
        F.min("top")["best_acc"].alias("top_acc"),
        F.min("top")["run_id"].alias("top_run_id"),
    )
