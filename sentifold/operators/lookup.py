"""Skew-aware joins between word occurrences and a lookup table of any size.

A few words account for most of any text, so a plain shuffle join would be heavily skewed. The vocabulary
also grows with the data, so it cannot always be broadcast.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    octet_length,
    struct,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from sentifold.runtime import materialize

BROADCAST_BYTES_SETTING = "spark.sentifold.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_FIELD = 8
_BYTES_PER_ROW = 32


@dataclass(frozen=True)
class WordLookup:
    """A left join on words with a limit on the broadcast size in bytes.

    A table within the limit is broadcast in full. Otherwise only the frequent words are broadcast: those
    whose fraction of all occurrences is at least their entry's fraction of the limit. These entries cannot
    exceed the limit in total, and the remaining words are too rare to skew the shuffle join.
    """

    occurrences: DataFrame
    on: str
    frequent_words: DataFrame | None

    @classmethod
    def plan(
        cls, occurrences: DataFrame, lookup_df: DataFrame, on: str = "word"
    ) -> "WordLookup":
        """Plan the join from the estimated size of ``lookup_df``, which has a unique key ``on`` and numeric values."""
        max_bytes = int(
            lookup_df.sparkSession.conf.get(
                BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
            )
        )
        key_bytes = octet_length(col(on).cast("string"))
        entry_bytes = (
            key_bytes + _BYTES_PER_FIELD * len(lookup_df.columns) + _BYTES_PER_ROW
        )
        if (lookup_df.agg(F.sum(entry_bytes)).first()[0] or 0) <= max_bytes:
            return cls(occurrences, on, None)
        counts_df = materialize(occurrences.groupBy(on).count())
        total_count = counts_df.agg(F.sum("count")).first()[0] or 1
        frequent_df = counts_df.filter(
            col("count") / total_count * max_bytes >= entry_bytes
        )
        return cls(occurrences, on, materialize(frequent_df.select(on)))

    def head(self, lookup_df: DataFrame) -> DataFrame:
        """Return the entries to broadcast. ``lookup_df`` must match the planned table in size."""
        if self.frequent_words is None:
            return lookup_df
        return lookup_df.join(broadcast(self.frequent_words), self.on, "left_semi")

    def join(self, lookup_df: DataFrame) -> DataFrame:
        """Left-join the occurrences to ``lookup_df``, which must match the planned table in size."""
        if self.frequent_words is None:
            return self.occurrences.join(broadcast(lookup_df), self.on, "left")
        frequent_df, rare_df = self._by_frequency()
        broadcast_joined_df = frequent_df.join(
            broadcast(self.head(lookup_df)), self.on, "left"
        )
        return broadcast_joined_df.unionByName(
            rare_df.join(lookup_df.hint("merge"), self.on, "left")
        )

    def carry_tail(
        self, df: DataFrame, key_cols: Sequence[str], lookup_df: DataFrame
    ) -> DataFrame:
        """Add ``tail`` to the occurrences' source rows: the entries for their words that are not in :meth:`head`."""
        if self.frequent_words is None:
            return df.withColumn("tail", lit(None).cast(ArrayType(lookup_df.schema)))
        _, rare_df = self._by_frequency()
        matches = rare_df.join(lookup_df.hint("merge"), self.on).groupBy(*key_cols)
        return df.join(
            matches.agg(collect_list(struct(*lookup_df.columns)).alias("tail")),
            list(key_cols),
            "left",
        )

    def _by_frequency(self) -> tuple[DataFrame, DataFrame]:
        flags_df = broadcast(self.frequent_words.withColumn("is_frequent", lit(True)))
        flagged_df = self.occurrences.join(flags_df, self.on, "left")
        use_broadcast = isnotnull("is_frequent") | isnull(self.on)
        return flagged_df.filter(use_broadcast).drop("is_frequent"), flagged_df.filter(
            ~use_broadcast
        ).drop("is_frequent")


def occurrences(
    reviews_df: DataFrame, *keep_cols: str, words: Column | str = "tokens"
) -> DataFrame:
    """Explode reviews into one row per ``word``. An empty review yields one row with a null word."""
    return reviews_df.select(*keep_cols, explode_outer(words).alias("word"))


def look_up_words(words: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left-join :func:`occurrences` to a materialized ``lookup_df`` on ``word``; see :class:`WordLookup`."""
    return WordLookup.plan(words, lookup_df).join(lookup_df)


def encode_tokens(
    reviews_df: DataFrame,
    key_cols: Sequence[str],
    lookup_df: DataFrame,
    unknown_id: int,
) -> DataFrame:
    """Replace ``tokens`` with a struct holding one array per integer column of a materialized ``lookup_df``.

    Exploding and regrouping the tokens would sort and shuffle all of them. Instead, each Arrow batch is
    encoded map-side, using the broadcast part of the lookup table plus the few rare-word entries attached
    to its reviews.
    """
    lookup = WordLookup.plan(
        occurrences(reviews_df, *key_cols, words=array_distinct("tokens")), lookup_df
    )
    head_broadcast = reviews_df.sparkSession.sparkContext.broadcast(
        lookup.head(lookup_df).toArrow()
    )
    value_cols = [name for name in lookup_df.columns if name != "word"]

    def encode_batch(tokens: pa.Array, tail: pa.Array) -> pa.Array:
        tail_entries = pa.Table.from_struct_array(tail.flatten())
        entries = pa.concat_tables(
            [head_broadcast.value, tail_entries], promote_options="permissive"
        )
        indices = pc.index_in(tokens.flatten(), entries["word"])
        offsets = pc.subtract(tokens.offsets, tokens.offsets[0])
        values = [
            entries[name].combine_chunks().take(indices).fill_null(unknown_id)
            for name in value_cols
        ]
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(offsets, ids) for ids in values], value_cols
        )

    return_type = StructType(
        [
            StructField(name, ArrayType(lookup_df.schema[name].dataType))
            for name in value_cols
        ]
    )
    with_tail_df = lookup.carry_tail(reviews_df, key_cols, lookup_df)
    return with_tail_df.withColumn(
        "tokens", arrow_udf(encode_batch, return_type)("tokens", "tail")
    ).drop("tail")
