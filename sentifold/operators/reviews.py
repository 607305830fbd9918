"""The combined train and test review table, and the text preprocessing shared by all models."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    size,
    when,
)

from sentifold.functions import text
from sentifold.operators.folds import Folds
from sentifold.operators.ordering import with_global_row_number
from sentifold.runtime import materialize, repartition_if_small, stage
from sentifold.settings import FOLDS, NO_LABEL


def union_splits(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union both inputs with ``split`` set to 'train' or 'test', filling missing columns with null."""
    return train_df.withColumn("split", lit("train")).unionByName(
        test_df.withColumn("split", lit("test")), allowMissingColumns=True
    )


def build_scoring_order(folds: Folds, test_df: DataFrame) -> DataFrame:
    """Return (split, review_id, own_fold, id), where ``id`` is the review's position in scoring order.

    Labelled reviews have split 'val' and are numbered within their fold by ``row_no``. Test reviews have split
    'test' and no fold, and are numbered by ``review_id``. Only these columns are shuffled, never the text.
    """
    val_order_df = folds.numbered.selectExpr(
        "'val' split", "review_id", "fold own_fold", "fold_pos id"
    )
    test_order_df = with_global_row_number(test_df, "review_id", "id").selectExpr(
        "'test' split", "review_id", "int(null) own_fold", "id"
    )
    return val_order_df.union(test_order_df)


def cleaned(
    reviews_df: DataFrame,
    columns: Sequence[str] = ("text",),
    bytes_per_core: int | None = None,
) -> DataFrame:
    """Clean up markup, entities, escapes and repeated spaces in the text ``columns`` of a review table scan."""
    repartitioned_df = repartition_if_small(
        reviews_df, "review_id", bytes_per_core=bytes_per_core
    )
    stripped_df = repartitioned_df.withColumns(
        {name: text.replace_markup(col(name)) for name in columns}
    )
    return stripped_df.withColumns(
        {
            name: text.collapse_spaces(text.decode_entities(col(name)))
            for name in columns
        }
    )


def tokenize(reviews_df: DataFrame) -> DataFrame:
    """Clean and tokenize a review table scan, replacing the raw ``text`` with word ``tokens``."""
    return (
        cleaned(reviews_df)
        .withColumn("tokens", text.word_tokens(col("text")))
        .drop("text")
    )


def tokenize_and_pack(reviews_df: DataFrame) -> DataFrame:
    """Run :func:`tokenize`, add ``n_tokens`` and pack ``tokens`` into a space-delimited string for storage.

    Tokens never contain spaces, and a single string is much cheaper to write and read than an array.
    """
    return tokenize(reviews_df).withColumns(
        {"n_tokens": size("tokens"), "tokens": array_join("tokens", " ")}
    )


def unpack_tokens(packed_df: DataFrame) -> DataFrame:
    """Split the ``tokens`` string from :func:`tokenize_and_pack` back into an array."""
    return packed_df.withColumn(
        "tokens", expr("if(tokens = '', array(), split(tokens, ' '))")
    )


def materialize_tokens(reviews_df: DataFrame) -> DataFrame:
    """Materialize the output of :func:`tokenize`, with ``n_tokens``, for jobs that read the tokens repeatedly."""
    return unpack_tokens(stage(tokenize_and_pack(reviews_df)))


@dataclass(frozen=True)
class ExampleSource:
    """Exposes a labelled dataset as cleaned examples (guid, split, text_a, label), plus ``text_b`` for pairs.

    ``reviews`` has the columns produced by :func:`union_splits`, so it can also be passed to any operator
    that accepts reviews.
    """

    reviews: DataFrame

    @classmethod
    def of_reviews(cls, train_df: DataFrame, test_df: DataFrame) -> "ExampleSource":
        """Create a source from the stored train and test reviews."""
        return cls(union_splits(Folds.of(train_df).labelled, test_df))

    @classmethod
    def of_documents(
        cls, documents_df: DataFrame, labels_df: DataFrame, label_col: str
    ) -> "ExampleSource":
        """Create a source from documents in ``doc_id`` order. Only ``label_col`` values 0 and 1 count as labels."""
        labelled_df = labels_df.filter(col(label_col).isin(0, 1)).join(
            documents_df, "doc_id", "left_semi"
        )
        classes_df = labelled_df.select(
            col("doc_id").alias("review_id"), col(label_col).alias("sentiment")
        )
        classes_df = Folds.of(
            materialize(classes_df).withColumn("row_no", col("review_id"))
        ).labelled
        texts_df = repartition_if_small(
            documents_df.select(col("doc_id").alias("review_id"), "text"), "review_id"
        )
        split = when(isnull("sentiment"), "test").otherwise("train")
        return cls(
            texts_df.join(classes_df, "review_id", "left").withColumn("split", split)
        )

    @classmethod
    def of_pairs(cls, pairs_df: DataFrame) -> "ExampleSource":
        """Create a source from (pair_id, split, text_a, text_b, label). Splits do not depend on the held-out fold."""
        sentiment_expr = (
            f"if(split != 'test', nullif(label, {NO_LABEL}), null) as sentiment"
        )
        columns = [
            "pair_id as review_id",
            "split",
            "int(null) as fold",
            sentiment_expr,
            "text_a as text",
            "text_b",
        ]
        return cls(pairs_df.selectExpr(*columns))

    def labels(self) -> DataFrame:
        """Return the distinct non-null labels."""
        return self.reviews.select(col("sentiment").alias("label")).dropna().distinct()

    def examples(self, val_fold: int = 0) -> DataFrame:
        """Return all examples, with split 'val' for ``val_fold``, 'train' for other folds and 'test' if unlabelled."""
        if val_fold not in FOLDS:
            raise ValueError(f"the held-out fold must be one of {FOLDS}")
        optional_cols = {"text_b"} & set(self.reviews.columns)
        return cleaned(self.reviews, ["text", *optional_cols]).select(
            col("review_id").alias("guid"),
            when(col("fold") == val_fold, "val").otherwise(col("split")).alias("split"),
            col("text").alias("text_a"),
            *optional_cols,
            coalesce("sentiment", lit(NO_LABEL)).alias("label"),
        )

    def train(self, val_fold: int) -> DataFrame:
        """Return the training examples when ``val_fold`` is held out."""
        return self.examples(val_fold).filter(col("split") == "train")

    def val(self, val_fold: int) -> DataFrame:
        """Return the validation examples when ``val_fold`` is held out."""
        return self.examples(val_fold).filter(col("split") == "val")

    def test(self) -> DataFrame:
        """Return the unlabelled test examples."""
        return self.examples().filter(col("split") == "test")
