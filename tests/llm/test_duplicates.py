"""Exact and near duplicates against brute force over small made-up texts."""

import random

import numpy as np
import pyarrow as pa

from staylens.llm import near_duplicates, word_hashes
from staylens.llm.exact_dedup import DigestIndex, deduplicate, drop_exact_copies
from staylens.llm.near_duplicates import drop_near_copies, near_duplicate_components
from staylens.session import work_path

DOCS = "doc_id long, text string, digest string, keep_id long"


def test_copies_keep_the_largest_id_and_null_equals_empty(spark):
    docs = spark.createDataFrame([(1, "a"), (5, "a"), (3, "A"), (4, None), (9, ""), (5, "a")], "doc_id long, text string")
    found = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in deduplicate(docs, DigestIndex(spark, work_path(spark, "t"))).collect()}
    assert found == {(1, 5, 3, False), (5, 5, 3, True), (3, 3, 1, True), (4, 9, 2, False), (9, 9, 2, True)}


def test_later_batches_are_matched_against_the_index(spark):
    index = DigestIndex(spark, work_path(spark, "t"), buckets=4)
    first = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    deduplicate(first, index).collect()
    deduplicate(first, index).collect()
    later = spark.createDataFrame([(7, "a"), (8, "c")], "doc_id long, text string")
    assert {(r.doc_id, r.keep_id, r.kept) for r in deduplicate(later, index).collect()} == {(7, 1, False), (8, 8, True)}
    assert index.rows().count() == 3


def test_dropping_copies_keeps_other_columns_and_one_of_repeated_rows(spark):
    rows = [(1, "a", "x", 0), (2, "a", "y", 0), (2, "a", "z", 0), (2, "b", "w", 0), (None, "c", None, None), (3, None, "v", 1)]
    left = drop_exact_copies(spark, spark.createDataFrame(rows, DOCS), "")
    assert left.columns == ["doc_id", "text", "digest", "keep_id"]
    assert sorted((r.doc_id or 0, r.text or "") for r in left.collect()) == [(0, "c"), (2, "a"), (2, "b"), (3, "")]
    assert drop_exact_copies(spark, spark.createDataFrame([], DOCS), "").count() == 0


def _components(texts: dict[int, str]) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in texts.items():
        words = text.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return {i: (len(sets[i]), root[i]) for i in texts}


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)]
    common = rng.choices(vocabulary, k=25)  # a passage that many texts share
    texts, number = {}, 0
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.choice([6, 30, 120])) + (common if rng.random() < 0.6 else [])
        for _ in range(rng.choice([1, 3, 9])):
            copy = [w if rng.random() > 0.03 else rng.choice(vocabulary) for w in base]
            texts[number] = " ".join(copy)
            number += 2
    texts |= {901: "", 902: "one two", 903: "ONE two\n", 904: "two one", 905: " \t"}
    docs = spark.createDataFrame([*texts.items(), (906, None)], "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_components(docs).collect()}
    assert found == _components(texts) | {906: (0, 906)}


def test_large_groups_of_copies_equal_brute_force(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    base, texts = rng.choices(vocabulary, k=150), {}
    for number in range(40):  # made-up copies of one text, about half of them too different to be linked
        texts[number] = " ".join(w if rng.random() > 0.025 else rng.choice(vocabulary) for w in base)
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_components(docs).collect()}
    assert found == _components(texts) and len({c for _, c in found.values()}) > 1


def test_parity_bits_tell_apart_texts_that_are_alike_but_not_enough():
    rng = np.random.default_rng(2)
    whole = rng.integers(-2**63, 2**63 - 1, 484)
    a, b = whole[:395], whole[89:]  # 306 of 484 shingles in common: 63 %
    differ = sum(int(x).bit_count() for x in (near_duplicates._parity_bits(a) ^ near_duplicates._parity_bits(b)).view(np.uint64))
    assert differ <= 2 * 89 and 175 * differ > 25 * (len(a) + len(b))


def test_near_copies_go_whatever_their_ids(spark):
    text, other = (" ".join(f"{c}{i}" for i in range(40)) for c in "wv")
    rows = [(4, text, "a", 0), (2, text + " end", "b", 0), (2, "unrelated", "c", 0), (None, "other", "d", 0), (None, other, "e", 0), (None, other + " x", "f", 0), (2, None, "g", 0)]
    left = drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string, digest string, row_number long").coalesce(1), "")
    assert left.columns == ["doc_id", "text", "digest", "row_number"]
    assert sorted(r.digest for r in left.collect()) == ["a", "c", "d", "e", "g"]
    assert drop_near_copies(spark, spark.createDataFrame([], DOCS), "").count() == 0


def test_words_have_the_same_hashes_however_bytes_are_cut(monkeypatch):
    rng = random.Random(8)
    texts = pa.array(["", "x" * 9000, *["".join(rng.choices("ab \n", k=rng.randrange(60))) for _ in range(300)], "", "é ß", ""])
    whole = word_hashes.word_hashes(texts)
    for size in (1, 7, 100, 5000):
        monkeypatch.setattr(word_hashes, "PIECE", size)
        cut = word_hashes.word_hashes(texts)
        assert (whole[0] == cut[0]).all() and (whole[1] == cut[1]).all()
    words = [w for t in texts.to_pylist() for w in t.split()]
    assert len(whole[0]) == len(words) and len(set(whole[0].tolist())) == len(set(words))
