"""Shards against a recursive split of the same hashes on the driver."""

from pyspark.sql import functions as F

from staylens.llm.sharding import assign_shards

BITS = 24


def split(rows, limit, bits=0, shard=0):
    """doc_id -> (bits, shard, bytes) by splitting a bucket on one more bit while it is too large."""
    total = sum(size for _, _, size in rows)
    if total <= limit or bits == BITS:
        return {key: (bits, shard, total) for key, _, _ in rows}
    halves = ([], [])
    for row in rows:
        halves[row[1] >> (BITS - 1 - bits) & 1].append(row)
    return split(halves[0], limit, bits + 1, 2 * shard) | split(halves[1], limit, bits + 1, 2 * shard + 1)


def shards_of(docs, limit):
    return {r.doc_id: (r.shard_bits, r.shard, r.shard_bytes) for r in assign_shards(docs, limit).collect()}


def test_only_oversized_buckets_split(spark):
    texts = [(i, "é" * (i * 37 % 90)) for i in range(300)] + [(300, None), (301, ""), (302, "long " * 300)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("bytes", F.lit("other column"))
    hashes = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("h"), F.octet_length("text").alias("size")).collect()
    rows = [(r.doc_id, (r.h & (1 << 64) - 1) >> (64 - BITS), r["size"] or 0) for r in hashes]
    for limit in (1000, 5000, 1_000_000):
        assert shards_of(docs, limit) == split(rows, limit)


def test_only_single_texts_exceed_the_limit(spark):
    rows = [(1, "same text")] * 50 + [(None, None)] * 3 + [(i, "x" * (i % 30)) for i in range(200)] + [(7, "long " * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for step in (2, 5, 24):
        found = assign_shards(docs, 40, step).collect()
        assert sorted((r.doc_id or 0, r.bytes) for r in found) == sorted((i or 0, len(t or "")) for i, t in rows)
        shards = {}
        for r in found:
            shards.setdefault((r.shard_bits, r.shard), []).append(r)
        assert all(sum(r.bytes for r in held) == held[0].shard_bytes for held in shards.values())
        assert all(held[0].shard_bytes <= 40 or sum(r.bytes > 0 for r in held) == 1 for held in shards.values())
        names = {f"{shard:0{bits}b}" for bits, shard in shards}
        assert len(names) == len(shards) and not any(name[:n] in names for name in names for n in range(1, len(name)))


def test_empty_tables_have_no_shards(spark):
    assert assign_shards(spark.createDataFrame([], "doc_id long, text string"), 20).collect() == []
