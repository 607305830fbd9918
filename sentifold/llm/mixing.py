"""Mix sources to target weights, using weighted sampling without replacement (Efraimidis and Spirakis).

Each source gets a target word count, which is filled with as many complete epochs as fit. For the remainder,
each document gets a random exponential key divided by its quality weight, and documents are selected in key
order until the target is met. Running totals are computed over range buckets of that order, so a source that
dominates the corpus is still distributed across all tasks.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    greatest,
    length,
    lit,
    log1p,
    nanvl,
    regexp_count,
    sequence,
    struct,
    try_divide,
    zeroifnull,
)

from sentifold.functions.draws import random_uniform
from sentifold.guards import collect_bounded
from sentifold.llm.frames import (
    broadcast_if_small,
    deduplicate_by_key,
    rebalance_texts,
    materialize_table,
)
from sentifold.llm.texts import WORD_PATTERN
from sentifold.operators.ordering import (
    Earlier,
    bucket_by_sort_order,
    with_preceding_aggregates,
)
from sentifold.runtime import create_local_dataframe
from sentifold.settings import TRAINING_SEED

MAX_SOURCES = 1_000_000
MIN_QUALITY = 1e-9

Weights = Mapping[str | None, float] | Sequence[float]


def prose_ratio(text: Column) -> Column:
    """Return the fraction of characters that are whitespace or lowercase letters, as a heuristic quality weight."""
    return 1 - try_divide(
        regexp_count(text, lit(r"[^a-z \p{Ll}\p{Lo}\p{M}\s]")), length(text)
    )


def allocate_source_budgets(
    sizes: Sequence[int], weights: Sequence[float], budget: float, max_epochs: float
) -> list[Fraction]:
    """Allocate a budget by weight, capping each source at ``max_epochs`` epochs and redistributing the excess."""
    if min([*weights, budget, max_epochs]) < 0:
        raise ValueError("weights, budget and epochs must not be negative")
    active_weights = {
        index: Fraction(weight) for index, weight in enumerate(weights) if weight
    }
    targets = [Fraction(0)] * len(sizes)
    remaining_budget = Fraction(budget)
    remaining_weight = sum(active_weights.values())
    for index in sorted(
        active_weights, key=lambda index: sizes[index] / active_weights[index]
    ):
        targets[index] = min(
            Fraction(max_epochs) * sizes[index],
            remaining_budget * active_weights[index] / remaining_weight,
        )
        remaining_budget = remaining_budget - targets[index]
        remaining_weight = remaining_weight - active_weights[index]
    return targets


def _build_source_plan(
    doc_stats: DataFrame, weights: Weights, total_share: float, max_epochs: float
) -> DataFrame:
    """Return each source's size, target word count, number of complete epochs, and remaining words to sample."""
    totals = doc_stats.groupBy("source").agg(F.sum("size").alias("size"))
    source_sizes = collect_bounded(totals, MAX_SOURCES, "the list of sources").sort_by(
        "source"
    )
    sources = source_sizes["source"].to_pylist()
    sizes = source_sizes["size"].to_pylist()
    source_weights = (
        weights if isinstance(weights, Mapping) else dict(zip(sources, cycle(weights)))
    )
    budget = Fraction(total_share) * sum(sizes)
    targets = allocate_source_budgets(
        sizes, [source_weights.get(source, 0) for source in sources], budget, max_epochs
    )
    rows = [
        (
            source,
            index,
            size,
            float(target),
            target // max(size, 1),
            float(target % max(size, 1)),
        )
        for index, (source, size, target) in enumerate(zip(sources, sizes, targets))
    ]
    schema = "planned_source string, source_no int, source_size long, target double, epochs long, remainder double"
    return create_local_dataframe(doc_stats.sparkSession, rows, schema)


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_epochs: float = 1.0,
    quality: Column | None = None,
    seed: int = TRAINING_SEED,
) -> DataFrame:
    """Compute copies per (doc_id, text, source) row for a mix of ``total_share`` times the corpus word count.

    ``weights`` is either a mapping by source, which excludes unlisted sources, or a list that is cycled over the
    sources in code point order. Null is a separate source and sorts last. Documents are never split, so a source
    misses its target by at most half a document. ``quality`` defaults to :func:`prose_ratio`; documents with a
    null, NaN or non-positive weight are sampled last. Sampling keys depend only on the seed and the document, and
    ties are broken by id, so the result is deterministic. Texts that are null or have no words have size 0 and are
    never sampled. Rows with a null id are dropped, and the rest are deduplicated by id. Raises an error if there
    are more than :data:`MAX_SOURCES` sources.

    Returns (doc_id, size, source_size, target, taken, n_copies, source).
    """
    weight = (prose_ratio(col("text")) if quality is None else quality).cast("double")
    positive_weight = greatest(nanvl(weight, lit(0.0)), lit(MIN_QUALITY))
    raw_stats = rebalance_texts(docs).select(
        "doc_id",
        col("source").cast("string"),
        zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("long").alias("size"),
        (-log1p(-random_uniform(seed, "doc_id")) / positive_weight).alias("key"),
    )
    doc_stats = deduplicate_by_key(materialize_table(raw_stats), "doc_id")

    source_plan = broadcast(
        _build_source_plan(doc_stats, weights, total_share, max_epochs)
    )
    joined = doc_stats.join(
        source_plan, col("source").eqNullSafe(col("planned_source"))
    )
    bucketed = bucket_by_sort_order(joined, "source_no", "key", "doc_id")
    running_totals = with_preceding_aggregates(
        bucketed, ["source_no"], ["key", "doc_id"], before=Earlier.sum(col("size"))
    )
    n_copies = "if(size > 0, epochs + int(before + size / 2 <= remainder), 0)"
    return running_totals.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        f"size * {n_copies} as taken",
        f"{n_copies} as n_copies",
        "source",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each document ``n_copies`` times according to a :func:`plan_mix` result, preserving all columns."""
    copy_counts = broadcast_if_small(
        materialize_table(plan.filter("n_copies > 0").select("doc_id", "n_copies"))
    )
    rows = (
        deduplicate_by_key(docs, "doc_id")
        .select("doc_id", struct("*").alias("row"))
        .join(copy_counts, "doc_id")
    )
    return rows.select("row", explode(sequence(lit(1), "n_copies"))).select("row.*")
