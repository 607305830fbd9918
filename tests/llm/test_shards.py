"""Tests for shard transfer planning and the file rewrites that apply it."""

import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from sentifold.llm import jobs
from sentifold.llm.shards import ShardSet
from sentifold.llm.transfers import plan_transfers
from sentifold.sources.outputs import Output
from tests.helpers import assert_rows, collect_rows
from tests.llm.corpora import documents, generate_text, read_table_rows


def build_shards(docs, output_dir, n_shards, **options):
    shards = ShardSet(Output(docs.sparkSession, f"{output_dir}/shards"), **options)
    shards.create(docs, n_shards)
    return shards


def shard_sizes(shards):
    return Counter(dict(collect_rows(shards.read().groupBy("shard").sum("size"))))


@pytest.mark.parametrize("seed", range(20))
def test_transfers_minimize_total_and_cross_zone_bytes(seed):
    rng = random.Random(seed)
    sizes = {shard: rng.randrange(100) for shard in range(rng.randrange(1, 12))}
    capacities = [rng.randrange(80) for _ in range(rng.randrange(1, 12))]
    capacities[0] += max(0, sum(sizes.values()) - sum(capacities))
    zones = {shard: rng.choice("abc") for shard in range(12)}
    excess = Counter(sizes)
    excess.subtract(dict(enumerate(capacities)))
    zone_excess = [
        sum(n for shard, n in excess.items() if zones[shard] == zone) for zone in "abc"
    ]

    transfers = plan_transfers(sizes, capacities, zones)
    assert sum(transfers.values()) == (+excess).total()
    assert sum(
        n for (source, target), n in transfers.items() if zones[source] != zones[target]
    ) == sum(max(n, 0) for n in zone_excess)
    for (source, target), n_bytes in transfers.items():
        excess.update({source: -n_bytes, target: n_bytes})
    assert not +excess


def test_rejects_insufficient_capacity():
    with pytest.raises(ValueError, match="cannot hold"):
        plan_transfers({0: 10}, [4, 5])


def test_balanced_shards_contain_each_document_once(spark, corpus, sample, tmp_path):
    jobs.shard_documents(spark, corpus, str(tmp_path))
    rows = collect_rows(jobs.balance_shards(spark, str(tmp_path)))
    texts = [
        (i, (text or "").encode())
        for i, text in read_table_rows(corpus, "documents", "doc_id", "text")
    ]
    assert_rows(
        [row[:4] for row in rows],
        [(i, len(text) + 8, zlib.crc32(text), "bytes") for i, text in texts],
    )
    slots = defaultdict(list)
    sizes = [0] * 24
    shards_by_checksum = defaultdict(set)
    for _, size, checksum, _, shard, slot, _ in rows:
        slots[shard].append(slot)
        sizes[shard] += size
        shards_by_checksum[checksum].add(shard)
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    assert max(sizes) <= sum(sizes) / 24 + max((row[1] for row in rows), default=0)
    if corpus == sample:
        assert max(sizes) < 1.03 * min(sizes)
        assert sum(len(shards) > 1 for shards in shards_by_checksum.values()) <= 1


def test_reshard_rewrites_only_files_with_moved_blocks(spark, tmp_path):
    docs = documents(spark, [(seed, generate_text(seed, 20)) for seed in range(2000)])
    shards = build_shards(docs, tmp_path, 4, file_bytes=10_000)
    sizes_before = shard_sizes(shards)
    shard_before = dict(collect_rows(shards.read().select("doc_id", "shard")))
    assert shards.reshard([10**6] * 4) == 0 and len(shards.output.versions()) == 1

    moved_bytes = shards.reshard(
        [
            sizes_before[0] - 15_000,
            sizes_before[1],
            sizes_before[2],
            sizes_before[3],
            15_000,
        ]
    )
    rows_after = collect_rows(shards.read().select("doc_id", "shard", "size"))
    assert (
        moved_bytes
        == sum(size for i, shard, size in rows_after if shard != shard_before[i])
        == pytest.approx(15_000, abs=200)
    )
    assert {
        (shard_before[i], shard)
        for i, shard, _ in rows_after
        if shard != shard_before[i]
    } == {(0, 4)}
    assert len(list(Path(shards.output.latest()).rglob("part-*"))) <= 4

    shards.reshard(shards.equal_capacities(2))
    assert shard_sizes(shards).keys() == {0, 1}
    assert_rows(shards.read().select(docs.columns), collect_rows(docs))


def test_large_duplicate_group_is_split_across_shards(spark, tmp_path):
    shards = build_shards(
        documents(
            spark, [(n, generate_text(n if n % 3 else 0, 20)) for n in range(3000)]
        ),
        tmp_path,
        5,
    )
    shards.reshard(shards.equal_capacities(12))
    sizes = shard_sizes(shards)
    assert len(sizes) == 12 and max(sizes.values()) < 1.03 * min(sizes.values())


def test_handles_dirty_rows(spark, unruly, tmp_path):
    shards = build_shards(unruly, tmp_path, 3)
    assert sorted(
        row[5] for row in collect_rows(jobs.balance_shards(spark, str(tmp_path), 1))
    ) == list(range(7))
    assert_rows(
        shards.read().select("doc_id", "text", "key"),
        collect_rows(unruly.select("doc_id", "text", "key")),
    )
