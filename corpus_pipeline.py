"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last return
the columns of ``documents``. Each stage's output is written to Parquet and read back for the next stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from sentifold.llm import boilerplate, jobs, language_id, mixing, near_duplicates
from sentifold.llm.frames import low_disk_usage
from sentifold.runtime import releasing
from sentifold.sources.outputs import Output


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language is not among the corpus's language labels."""
    return language_id.filter_known_languages(docs, language_id.LanguageModel.fit(docs))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources and recompute ``n_chars``."""
    return boilerplate.apply_boilerplate_removal(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the first of each group."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated documents keep their id."""
    return mixing.apply_mix(docs, mixing.plan_mix(docs, **jobs.TRAINING_MIX))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row of the mix and assign each of its pieces a position in a training sequence."""
    return jobs.build_packed_pieces(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run :data:`STAGES` on the ``documents`` table in ``sf_dir``.

    Each stage writes to ``out/<stage name>``. ``out`` defaults to a new directory under the session's shared one.

    Returns (doc_id, piece, start, length, ids_crc32, sequence_id, offset).
    """
    output = Output.of_job(spark, out)
    docs = jobs.read_corpus_table(spark, sf_dir)
    for name, apply_stage in STAGES:
        with low_disk_usage(spark), releasing(spark):
            docs = (output / name).write(apply_stage(spark, docs, sf_dir))
    return docs
