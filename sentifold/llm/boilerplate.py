"""Remove boilerplate lines shared across many sites, such as cookie notices, menus and footers.

Raw line frequency is a poor signal, since one site can repeat a line any number of times, so lines are measured by
their distinct site count instead. Each line hash gets a HyperLogLog sketch of its sites. Sketches support partial
aggregation, so even a line that appears in every document costs only one small row per task. Exact counts are
computed only for lines whose estimate is within the error margin of the threshold.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    btrim,
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    nvl2,
    posexplode_outer,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from sentifold.llm.frames import (
    broadcast_if_small,
    skew_aware_join,
    rebalance_texts,
    materialize_table,
)
from sentifold.llm.texts import WORD_PATTERN

MIN_SITES = 10
SKETCH_PRECISION = 10
SKETCH_MARGIN_STANDARD_ERRORS = 6

_WHITE_SPACE = " \t\v\f\r"


def _row_key() -> Column:
    """Build a join key that distinguishes texts even when their ids are null or duplicated."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("row_key")


def extract_line_occurrences(docs: DataFrame, site: Column | str) -> DataFrame:
    """Return (row_key, line_no, line_hash, site_hash) for each non-blank line. Lines are trimmed before hashing."""
    lines = docs.select(
        _row_key(),
        xxhash64(site).alias("site_hash"),
        split("text", "\n").alias("lines"),
    )
    hashes = transform("lines", lambda line: xxhash64(btrim(line, lit(_WHITE_SPACE))))
    exploded = lines.select(
        "row_key", "site_hash", posexplode_outer(hashes).alias("line_no", "line_hash")
    )
    return exploded.filter(col("line_hash") != xxhash64(lit("")))


def find_boilerplate_lines(
    occurrences: DataFrame,
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_PRECISION,
) -> DataFrame:
    """Return (line_hash, n_occurrences, n_sites, is_exact) for lines found on at least ``min_sites`` sites.

    Each sketch has 2 ** ``sketch_bits`` registers. Fewer registers make the approximate pass cheaper and the exact
    pass more expensive.
    """
    error_margin = 1 + min_sites * SKETCH_MARGIN_STANDARD_ERRORS * 1.04 / math.sqrt(
        2**sketch_bits
    )
    estimates = occurrences.groupBy("line_hash").agg(
        count("*").alias("n_occurrences"),
        hll_sketch_estimate(hll_sketch_agg("site_hash", sketch_bits)).alias("n_sites"),
    )
    candidates = materialize_table(
        estimates.filter(
            (col("n_sites") >= min_sites - error_margin)
            & (col("n_occurrences") >= min_sites)
        )
    )
    is_above_margin = col("n_sites") > min_sites + error_margin

    borderline = skew_aware_join(
        occurrences,
        candidates.filter(~is_above_margin).drop("n_sites"),
        "line_hash",
        "n_occurrences",
    )
    exact_counts = borderline.groupBy("line_hash", "n_occurrences").agg(
        count_distinct("site_hash").alias("n_sites")
    )
    confirmed = exact_counts.filter(col("n_sites") >= min_sites).withColumn(
        "is_exact", lit(True)
    )
    return (
        candidates.filter(is_above_margin)
        .withColumn("is_exact", lit(False))
        .unionByName(confirmed)
    )


def strip_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_PRECISION,
) -> DataFrame:
    """Remove the lines identified by :func:`find_boilerplate_lines` from every text.

    All other lines, including blank ones, are preserved in order. A null text stays null, and a text containing
    only boilerplate becomes empty. Rows with a null ``site`` are treated as a single site. Every row is returned,
    including duplicates and rows with a null id; duplicates do not increase a line's distinct site count.

    Returns (original, text, n_lines, n_removed), where ``original`` is the input row as a struct.
    """
    docs = rebalance_texts(docs)
    occurrences = materialize_table(extract_line_occurrences(docs, site))
    boilerplate = materialize_table(
        find_boilerplate_lines(occurrences, min_sites, sketch_bits).select(
            "line_hash", "n_occurrences"
        )
    )
    n_matches = boilerplate.agg(zeroifnull(F.sum("n_occurrences"))).first()[0]
    matches_by_row = skew_aware_join(
        occurrences, boilerplate, "line_hash", "n_occurrences"
    ).groupBy("row_key")
    lines_to_remove = broadcast_if_small(
        matches_by_row.agg(collect_set("line_no").alias("cut")), n_matches
    )

    joined = docs.select(_row_key(), struct("*").alias("original")).join(
        lines_to_remove, "row_key", "left"
    )
    remaining_lines_sql = "transform(array_except(sequence(0, size(lines) - 1), cut), line_no -> lines[line_no])"
    return joined.withColumn("lines", split("original.text", "\n")).select(
        "original",
        nvl2("cut", array_join(expr(remaining_lines_sql), "\n"), "original.text").alias(
            "text"
        ),
        zeroifnull(array_size("lines")).cast("long").alias("n_lines"),
        zeroifnull(array_size("cut")).cast("long").alias("n_removed"),
    )


def apply_boilerplate_removal(
    docs: DataFrame, site: Column | str = "source", min_sites: int = MIN_SITES
) -> DataFrame:
    """Return ``docs`` with ``text`` cleaned by :func:`strip_boilerplate` and all other columns unchanged.

    A text that would lose every word is left intact: it is a syndicated article rather than a page with
    boilerplate, and document-level deduplication will keep one copy of it.
    """
    text = when(col("text").rlike(WORD_PATTERN), col("text")).otherwise(
        col("original.text")
    )
    cleaned = col("original").withField("text", text).alias("cleaned")
    return strip_boilerplate(docs, site, min_sites).select(cleaned).select("cleaned.*")
