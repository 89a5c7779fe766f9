"""Benchmark passages in documents, by greedy string tiling.

Hashes of runs of five words, the seeds, are joined between benchmark and documents. Where seeds
meet, the longest match that isn't covered yet is marked again and again, in both texts, until none
of five words is left. The share of a benchmark item under such tiles tells whether a document
holds it, also when its parts stand in another order or apart.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.corpus import map_text_blocks, prepare_workers, read_corpus, text_column, texts_of
from staylens.llm.word_hashes import NOT_ALPHANUMERIC, shingle_hashes, word_hashes

SHORTEST = 5
TILE = "struct<doc_word:int,item_word:int,words:int>"
FOUND = pa.list_(pa.struct([
    ("item_id", pa.int64()), ("coverage", pa.float64()),
    ("tiles", pa.list_(pa.struct([("doc_word", pa.int32()), ("item_word", pa.int32()), ("words", pa.int32())])))]))


@dataclass(frozen=True)
class Seeds:
    """A block of benchmark items: their word hashes, and all runs of words sorted by hash.

    ``short`` lists the items with fewer words than a run, each as (words, hash, item).
    """

    item_ids: list[int]
    words: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray
    places: np.ndarray
    short: list[tuple[int, np.uint64, int]]

    @classmethod
    def of(cls, items: list[tuple[int, str]], shortest: int) -> Seeds:
        words, offsets = word_hashes(pa.array([text or "" for _, text in items], pa.string()), NOT_ALPHANUMERIC)
        ends = list(zip(offsets[:-1].tolist(), offsets[1:].tolist()))
        starts = np.concatenate([np.arange(a, b - shortest + 1) for a, b in ends]).astype(np.int64)
        runs = shingle_hashes(words, shortest)[starts] if len(starts) else np.zeros(0, np.uint64)
        order = np.argsort(runs, kind="stable")
        short = [(b - a, shingle_hashes(words[a:b], b - a)[0], i) for i, (a, b) in enumerate(ends) if 0 < b - a < shortest]
        return cls([i for i, _ in items], words, offsets, runs[order], starts[order], short)


def tile(pairs: list[tuple[int, int]], shortest: int) -> list[tuple[int, int, int]]:
    """Greedy tiles (place in a, place in b, words) from all pairs of places where runs of
    ``shortest`` words agree. Of equally long matches the first in a, then in b, is marked first."""
    longest: list[tuple[int, int, int]] = []
    open_runs: dict[int, list[int]] = {}
    for a, b in sorted(pairs):
        run = open_runs.get(a - b)
        if run and run[0] + run[2] == a:
            run[2] += 1
        else:
            if run:
                longest.append((-run[2] - shortest + 1, run[0], run[1]))
            open_runs[a - b] = [a, b, 1]
    longest += [(-n - shortest + 1, a, b) for a, b, n in open_runs.values()]
    heapq.heapify(longest)
    used_a: set[int] = set()
    used_b: set[int] = set()
    tiles = []
    while longest:
        size, a, b = heapq.heappop(longest)
        free = [a + i not in used_a and b + i not in used_b for i in range(-size)]
        if all(free):
            tiles.append((a, b, -size))
            used_a.update(range(a, a - size))
            used_b.update(range(b, b - size))
            continue
        start = None
        for i, is_free in enumerate([*free, False]):  # what is left of it may still be long enough
            if is_free and start is None:
                start = i
            elif not is_free and start is not None:
                if i - start >= shortest:
                    heapq.heappush(longest, (start - i, a + start, b + start))
                start = None
    return sorted(tiles)


def benchmark_blocks(benchmark: DataFrame, limit: int) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of at most ``limit`` characters (or one item), fetched one by one."""
    block: list[tuple[int, str]] = []
    size = 0
    for row in benchmark.select(F.col("item_id").cast("long"), "text").where("text IS NOT NULL").toLocalIterator():
        if block and size + len(row[1]) > limit:
            yield block
            block, size = [], 0
        block.append((row[0], row[1]))
        size += len(row[1])
    if block:
        yield block


def passages_in(texts: pa.Array, seeds: Seeds, coverage: float, shortest: int) -> list[list[dict]]:
    """For each text the benchmark items that it holds, with their coverage and tiles."""
    words, offsets = word_hashes(texts, NOT_ALPHANUMERIC)
    runs = shingle_hashes(words, shortest)
    known = np.zeros(1 << 20, bool)
    known[seeds.hashes & np.uint64(len(known) - 1)] = True
    maybe = np.flatnonzero(known[runs & np.uint64(len(known) - 1)])
    low, high = np.searchsorted(seeds.hashes, runs[maybe]), np.searchsorted(seeds.hashes, runs[maybe], side="right")
    maybe, low, high = maybe[high > low], low[high > low], high[high > low]
    owner = np.searchsorted(offsets, maybe, side="right") - 1
    inside = maybe + shortest <= offsets[owner + 1]
    pairs: dict[tuple[int, int], list[tuple[int, int]]] = {}
    for at, doc, a, b in zip(maybe[inside].tolist(), owner[inside].tolist(), low[inside].tolist(), high[inside].tolist()):
        places = seeds.places[a:b]
        for place, item in zip(places.tolist(), (np.searchsorted(seeds.offsets, places, side="right") - 1).tolist()):
            pairs.setdefault((doc, item), []).append((at - int(offsets[doc]), place - int(seeds.offsets[item])))
    found: list[list[dict]] = [[] for _ in range(len(texts))]

    def add(doc: int, item: int, share: float, tiles: list[tuple[int, int, int]]) -> None:
        found[doc].append({"item_id": seeds.item_ids[item], "coverage": share, "tiles": [{"doc_word": a, "item_word": b, "words": n} for a, b, n in tiles]})

    for (doc, item), seeds_met in pairs.items():
        tiles = tile(seeds_met, shortest)
        share = sum(n for *_, n in tiles) / int(seeds.offsets[item + 1] - seeds.offsets[item])
        if share >= coverage:
            add(doc, item, share, tiles)
    for size in {size for size, *_ in seeds.short}:  # a short item is its own seed
        whole = shingle_hashes(words, size)
        items = {value: [i for n, v, i in seeds.short if n == size and v == value] for n, value, _ in seeds.short if n == size}
        places = np.flatnonzero(np.isin(whole, list(items)))
        docs = np.searchsorted(offsets, places, side="right") - 1
        within = places + size <= offsets[docs + 1]
        first: dict[tuple[int, int], int] = {}
        for at, doc in zip(places[within].tolist(), docs[within].tolist()):
            for item in items[whole[at]]:
                first.setdefault((doc, item), at - int(offsets[doc]))
        for (doc, item), at in first.items():
            add(doc, item, 1.0, [(at, 0, size)])
    return found


def find_passages(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.5, shortest: int = SHORTEST, block_chars: int = 8_000_000) -> DataFrame:
    """Each document and benchmark item of which the document holds at least ``coverage``.

    Columns: doc_id, item_id, coverage (share of the item's words under tiles) and tiles (places and
    lengths in words). Words are runs of letters and digits, without regard to A-Z or a-z. The
    documents are read once for each block of the benchmark, so what tasks are sent stays bounded.
    Missing texts are empty. An item with fewer than ``shortest`` words is found where all its words
    stand together; its tile is the first such place. Items without words are never found.
    """
    spark = docs.sparkSession
    results = None
    for items in benchmark_blocks(benchmark, block_chars):
        held = spark.sparkContext.broadcast(Seeds.of(items, shortest))
        search = lambda texts, held=held: {"found": pa.array(passages_in(texts, held.value, coverage, shortest), FOUND)}
        rows = map_text_blocks(texts_of(docs), search, {"found": f"array<struct<item_id:bigint,coverage:double,tiles:array<{TILE}>>>"})
        rows = rows.where(F.size("found") > 0).select("doc_id", F.inline("found"))
        results = rows if results is None else results.union(rows)
    if results is None:
        return spark.createDataFrame([], f"doc_id bigint, item_id bigint, coverage double, tiles array<{TILE}>")
    return results


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All benchmark passages in the corpus documents."""
    return find_passages(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str, coverage: float = 0.5, block_chars: int = 8_000_000) -> DataFrame:
    """``docs`` without those that hold a passage of the benchmark in ``data_dir``.

    Every row is judged by its own text, whatever its id. Items of fewer than five words are common
    phrases and condemn no document.
    """
    prepare_workers(spark)
    for items in benchmark_blocks(read_corpus(spark, data_dir, "benchmark"), block_chars):
        seeds = replace(Seeds.of(items, SHORTEST), short=[])
        held = spark.sparkContext.broadcast(seeds)
        clean = text_column(lambda texts, held=held: pa.array([not found for found in passages_in(texts, held.value, coverage, SHORTEST)], pa.bool_()), "boolean")
        docs = docs.where(clean(F.coalesce("text", F.lit(""))))
    return docs
