import zlib
from collections import Counter, defaultdict

from odd_documents import odd_texts, table

from martlens.llm import sharding


def test_shards_are_even_and_slots_gapless(spark, scratch):
    texts = odd_texts()
    rows = sharding.shard_table(table(spark, scratch, texts), 5).collect()
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == len(texts) and set(sizes) == set(range(5))
    assert max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    expected = Counter((i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in texts)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == expected


def test_copies_share_a_shard_where_they_fit(spark, scratch):
    texts = [(i, f"text {i % 40 if i < 160 else i}") for i in range(400)]
    rows = sharding.shard_table(table(spark, scratch, texts), 4).collect()
    shards = defaultdict(set)
    for r in rows:
        shards[r.text_crc32].add(r.shard)
    together = sum(len(shards[zlib.crc32(f"text {i}".encode())]) == 1 for i in range(40))
    assert together >= 30


def test_copies_come_together_without_unlinked_texts(spark, scratch):
    texts = [(i, f"text {i % 300}") for i in range(600)]
    rows = sharding.shard_table(table(spark, scratch, texts), 6).collect()
    assert sorted(Counter(r.shard for r in rows).values()) == [100] * 6
    shards = defaultdict(set)
    for r in rows:
        shards[r.text_crc32].add(r.shard)
    assert sum(len(s) > 1 for s in shards.values()) <= 5


def test_moves_form_rings():
    assert sharding.plan_moves({(0, 1): 5, (1, 2): 3, (2, 0): 4}, {}) == ({(0, 1): 3, (1, 2): 3, (2, 0): 3}, {})
    assert sharding.plan_moves({(0, 1): 5}, {1: 2}) == ({(0, 1): 2}, {1: 0, 0: 2})
    assert sharding.plan_moves({(0, 1): 5}, {0: 2}) == ({}, {0: 2})


def test_a_group_larger_than_a_shard_and_an_empty_table(spark, scratch):
    rows = sharding.shard_table(table(spark, scratch, [(i, "same") for i in range(50)] + [(60 + i, str(i)) for i in range(50)]), 4).collect()
    assert sorted(Counter(r.shard for r in rows).values()) == [25] * 4
    assert sharding.shard_table(table(spark, f"{scratch}/none", []), 4).count() == 0
