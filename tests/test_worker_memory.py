"""Test that the text UDFs use little Python worker memory beyond their input batch."""

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from sentifold.functions import subwords, text
from sentifold.functions.portions import MAX_CHUNK_BYTES, iter_chunk_slices
from sentifold.operators.features import encode_pairs
from sentifold.plans import inputs

MB = 2**20


@pytest.fixture
def in_process(monkeypatch):
    """Run Arrow UDFs in-process and trace Python memory allocations."""
    monkeypatch.setattr(F, "arrow_udf", lambda func, _: func)
    tracemalloc.start()
    yield
    tracemalloc.stop()


def test_chunking_preserves_row_boundaries_and_order():
    texts = [
        "skipped",
        None,
        "a" * (MAX_CHUNK_BYTES + 1),
        "",
        *["é" * (MAX_CHUNK_BYTES // 4)] * 3,
        None,
    ]
    column = pa.array(texts)[1:]
    assert [column[chunk].to_pylist() for chunk in iter_chunk_slices(column)] == [
        texts[1:2],
        texts[2:3],
        texts[3:6],
        texts[6:],
    ]
    assert [chunk.stop for chunk in iter_chunk_slices(column, column)] == [
        1,
        2,
        4,
        5,
        7,
    ]


def test_tokenizer_memory_is_bounded_for_large_batch(in_process):
    batch = pa.array(["a bb ccc " * 200] * 10_000)
    baseline_bytes = pa.total_allocated_bytes()
    n_tokens = 0
    for tokens in subwords.tokenize_words(
        iter([batch]), lambda: lambda word: [len(word)], IntegerType()
    ):
        assert pa.total_allocated_bytes() - baseline_bytes < 8 * MB
        assert tokens[-1].as_py() == [1, 2, 3] * 200
        n_tokens += len(tokens.flatten())
    assert n_tokens == 600 * len(batch)


def test_tokenizer_memory_is_bounded_for_many_distinct_words(in_process):
    batches = (
        pa.array([f"w{batch}x{row}" for row in range(10_000)]) for batch in range(30)
    )
    assert (
        sum(
            map(
                len,
                subwords.tokenize_words(
                    batches, lambda: lambda word: [len(word)], IntegerType()
                ),
            )
        )
        == 300_000
    )
    assert tracemalloc.get_traced_memory()[1] < 32 * MB


def test_encode_pairs_uses_single_python_eval_node(spark, odd, capsys):
    pairs_df = spark.createDataFrame([("good", "plot")], "text_a string, text_b string")
    encode_pairs(pairs_df, inputs.load_wordpiece_tokenizer(spark, odd)).explain()
    assert capsys.readouterr().out.count("EvalPython") == 1


def test_unicode_repair_memory_is_bounded_for_large_batch(in_process):
    # Synthetic mojibake.
    batch = pa.array([None, "", "cafÃ© 😀" + " plot" * 400] * 3000)
    tracemalloc.reset_peak()
    repaired = text._apply_text_udf(text._repair_text, batch)
    assert (
        tracemalloc.get_traced_memory()[1] - tracemalloc.get_traced_memory()[0] < 8 * MB
    )
    assert repaired.equals(pa.array([None, "", "café 😀" + " plot" * 400] * 3000))
