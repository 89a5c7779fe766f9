"""Periodic runs against a brute-force search over all places and periods."""

import random

import numpy as np

from staylens.llm.periodic_runs import find_runs, periodic_runs, run_digests, runs_and_rest


def brute_force(words: list) -> list[tuple[int, int, int]]:
    """Every stretch that agrees with itself one period on, unless a shorter period fits it too."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = max(end, start) + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def test_runs_equal_a_brute_force_search():
    rng = random.Random(3)
    for _ in range(400):
        words: list[int] = []
        while len(words) < rng.randrange(1, 120):
            block = [rng.randrange(rng.choice((1, 2, 3, 9))) for _ in range(rng.randrange(1, 14))]
            words += (block * rng.randrange(1, 8))[: rng.randrange(1, 80)]
        assert find_runs(np.array(words)) == brute_force(words), words


def test_long_periods_and_nested_runs():
    block = [*range(50), *[7] * 9, *range(60, 90)]
    assert find_runs(np.array(block * 5)) == brute_force(block * 5)
    assert find_runs(np.zeros(100_000, int)) == [(0, 100_000, 1)]
    assert find_runs(np.arange(100_000)) == []


def test_repetitions_leave_the_text(spark):
    texts = [(1, "so  ha ha ha ha ha ha\nend"), (2, None), (3, ""), (4, "a b " * 3), (5, "x\x85 x\x85 x\x85 x\x85 x\x85 X\x85"), (None, "z " * 6), (None, "z " * 6)]
    docs = spark.createDataFrame([(*t, 1, "r") for t in texts], "doc_id long, text string, runs int, collapsed string")
    rows = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect()]
    assert sorted(rows, key=str) == sorted([
        (1, [(1, 6, 1)], "so ha end"), (2, [], ""), (3, [], ""), (4, [], "a b a b a b"), (5, [], "x\x85 x\x85 x\x85 x\x85 x\x85 X\x85"),
        (None, [(0, 6, 1)], "z"), (None, [(0, 6, 1)], "z")], key=str)
    assert periodic_runs(docs.limit(0)).count() == 0


def test_digests_name_the_strongest_run(spark):
    import hashlib
    text = "a " * 6 + "c d " * 6 + "e " * 6
    row = run_digests(spark.createDataFrame([(1, text), (2, "plain")], "doc_id long, text string")).orderBy("doc_id").collect()
    runs, rest = runs_and_rest(text)
    assert runs == [(0, 6, 1), (6, 12, 2), (18, 6, 1)] and rest == "a c d e"
    assert tuple(row[0])[1:6] == (3, 0, 6, 1, 6000)
    assert row[0].runs_sha256 == hashlib.sha256(b"0,6,1\n6,12,2\n18,6,1\n").hexdigest()
    assert row[0].collapsed_sha256 == hashlib.sha256(b"a c d e").hexdigest()
    assert tuple(row[1])[1:6] == (0, None, None, None, None) and row[1].runs_sha256 == hashlib.sha256(b"").hexdigest()
