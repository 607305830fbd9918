"""Test cached token IDs against the tokenizer, and bin packing against an item-by-item reference."""

import functools
import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sentifold.llm import jobs, token_ids
from sentifold.llm.bin_plan import plan_bins
from sentifold.llm.texts import Texts
from sentifold.runtime import configured
from sentifold.sources.outputs import Output
from tests.helpers import CLUSTER_LIKE_CONFIG, assert_rows, collect_rows
from tests.llm.corpora import generate_text, read_table_rows

FRAGMENTS = [
    *"ab1.' \n\t\x1c\x85\u00a0\u2003\u3000é漢😀",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


@functools.cache
def tokenizer_and_encoder(name=jobs.TOKENIZER_FILE):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    return Tokenizer.from_str(tokenizer_json), token_ids.CachedEncoder(tokenizer_json)


def assert_same_ids(texts, name=jobs.TOKENIZER_FILE):
    tokenizer, encoder = tokenizer_and_encoder(name)
    ids, offsets = encoder.encode(Texts.of(pa.array(texts, pa.string())))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def reference_pieces(docs):
    for doc_id, text in docs:
        ids = [
            *tokenizer_and_encoder()[0]
            .encode(text or "", add_special_tokens=False)
            .ids,
            2,
        ]
        for piece_index, (start, end) in enumerate(
            pairwise([0, *range(len(ids), 0, -1024)[::-1]])
        ):
            yield doc_id, piece_index, start, end - start, zlib.crc32(
                np.array(ids[start:end], "<u4").tobytes()
            )


def reference_bin_loads(lengths, capacity):
    large_items = sorted(length for length in lengths if 3 * length > capacity)
    loads = []
    while large_items:
        loads.append(large_items.pop())
        if candidate_items := [
            length for length in large_items if loads[-1] + length <= capacity
        ]:
            large_items.remove(candidate_items[-1])
            loads[-1] += candidate_items[-1]
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidate_loads := [load for load in loads if load + length <= capacity]:
            loads.remove(max(candidate_loads))
        loads.append(max(candidate_loads, default=0) + length)
    return sorted(loads)


def contiguous_bin_loads(placements):
    """Return sorted bin loads from (bin, offset, length) placements, asserting that each bin is contiguous."""
    bins = defaultdict(list)
    for bin_id, offset, length in sorted(placements):
        bins[bin_id].append((offset, length))
    for items in bins.values():
        assert [offset for offset, _ in items] == [
            0,
            *accumulate(length for _, length in items),
        ][:-1]
    return sorted(sum(length for _, length in items) for items in bins.values())


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "word_bpe_49k.json"])
@settings(deadline=None, database=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join), max_size=5
    )
)
def test_cached_encoder_matches_full_text_tokenization(name, texts):
    assert_same_ids(texts, name)


def test_token_ids_stay_correct_when_full_cache_resets(monkeypatch):
    monkeypatch.setattr(token_ids, "MAX_REMEMBERED_IDS", 3000)
    for seed in range(6):
        assert_same_ids([generate_text(seed, 700)])


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(1, 12) | st.integers(1, 30), max_size=80))
def test_bin_plan_matches_reference_packing(lengths):
    runs = plan_bins(Counter(lengths), 30)
    items = [(run, i) for run in runs for i in range(run.n_items)]
    ranks = sorted((run.length, run.first_rank + i) for run, i in items)
    assert ranks == sorted(
        (length, rank)
        for length, count in Counter(lengths).items()
        for rank in range(count)
    )
    placements = [
        (
            r.first_bin + i // r.per_bin,
            r.first_offset + i % r.per_bin * r.length,
            r.length,
        )
        for r, i in items
    ]
    assert contiguous_bin_loads(placements) == reference_bin_loads(lengths, 30)


def test_bin_plan_size_is_bounded_for_large_inputs():
    assert (
        len(
            plan_bins(
                {length: 10**12 // length + length for length in range(1, 1025)}, 1024
            )
        )
        < 10_000
    )


def test_packing_job_produces_expected_pieces_and_sequences(spark, corpus, tmp_path):
    rows = collect_rows(jobs.pack_documents(spark, corpus, out=str(tmp_path)))
    assert_rows(
        [row[:5] for row in rows],
        reference_pieces(read_table_rows(corpus, "documents", "doc_id", "text")),
    )
    assert contiguous_bin_loads(
        (row[5], row[6], row[3]) for row in rows
    ) == reference_bin_loads([row[3] for row in rows], 1024)

    sequences = {
        row[0]: row
        for row in collect_rows(Output(spark, f"{tmp_path}/sequences").read())
    }
    for doc_id, _, _, length, checksum, sequence_id, offset in rows:
        _, _, ids, doc_ids, offsets = sequences[sequence_id]
        assert zlib.crc32(ids[4 * offset : 4 * (offset + length)]) == checksum
        assert doc_ids[offsets.index(offset)] == doc_id
    with configured(spark, CLUSTER_LIKE_CONFIG):
        assert_rows(jobs.pack_documents(spark, corpus), rows)


def test_handles_dirty_rows(unruly):
    rows = collect_rows(jobs.build_packed_pieces(unruly))
    assert_rows(
        [row[:5] for row in rows],
        reference_pieces(collect_rows(unruly.select("doc_id", "text"))),
    )
    assert max(contiguous_bin_loads((row[5], row[6], row[3]) for row in rows)) <= 1024
