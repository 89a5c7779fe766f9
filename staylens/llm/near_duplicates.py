"""Near-duplicate documents by an exact Jaccard join on word shingles.

Every distinct shingle set becomes one class of documents. The join finds all pairs of classes
whose sets have a Jaccard similarity of at least the threshold, by prefixes of adaptive length:

* Shingles have one global order, frequent ones last, rare ones by hash. Two sets that are similar
  enough share at least ``k`` shingles among the first ``n - ceil(threshold * n) + k`` of each.
* Every class chooses its own ``k``: where its prefix holds frequent shingles, and so costs many
  candidates, a longer prefix with more required matches is cheaper.
* A pair is compared in full only if it shares enough prefix shingles for both.

Only components are asked for, so pairs inside one component need no comparison. Where many classes
share a shingle, each round compares them with one class per shingle and joins what is similar; a
group of thousands of near copies collapses after a linear number of comparisons. The last step takes
all remaining pairs across components, so no link between components is lost. Parity bits tell apart
most texts of large groups that are alike but not similar enough, before their shingles are counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.llm.components import connected_components
from staylens.llm.corpus import map_text_blocks, read_corpus, texts_of
from staylens.llm.word_hashes import mix, shingle_sets
from staylens.session import materialize

THRESHOLD_PERCENT = 75
#: At most so many shingles get a rank by frequency; it bounds what every task is sent to 1 MB.
RANKED_SHINGLES = 1 << 17
MOST_MATCHES = 8
COMPARISON_COST = 4
#: From so many classes on, a shingle's classes are first compared with one of them.
CROWD = 16
#: Texts of a few hundred words need so many to differ visibly when they are not similar enough.
PARITY_BITS = 1024
BITMAP_BITS = 1 << 24
SET_KEY = {"n": "bigint", "print_a": "bigint", "print_b": "bigint"}


def frequent_shingles(docs: DataFrame, most: int = RANKED_SHINGLES) -> np.ndarray:
    """The shingles found most often, most frequent last.

    Every block of texts reports the shingles that several of its documents share, and the sums
    over all blocks give the order. The order only affects the cost of the join, not its result.
    """
    def repeated(texts: pa.Array) -> dict[str, object]:
        shingles, counts = np.unique(shingle_sets(texts)[0], return_counts=True)
        often = counts > 1
        return {"found": _lists([shingles[often]] + [shingles[:0]] * (len(texts) - 1)),
                "times": _lists([counts[often].astype(np.int64)] + [counts[:0].astype(np.int64)] * (len(texts) - 1))}

    found = map_text_blocks(docs, repeated, {"found": "array<bigint>", "times": "array<bigint>"}, carry=(), block_bytes=2_000_000)
    sums = (found.where(F.size("found") > 0).select(F.explode(F.arrays_zip("found", "times")).alias("x"))
            .groupBy("x.found").agg(F.sum("x.times").alias("times")).orderBy(F.desc("times"), "found").limit(most))
    return sums.select("found").toPandas()["found"].to_numpy(np.int64)[::-1]


def _lists(parts: list[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, parts)], dtype=np.int32), np.concatenate(parts))


def _prefix(rare: np.ndarray, frequent: np.ndarray, cost: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The rare and the frequent shingles in the prefix of one set, and its number of required matches.

    ``frequent`` comes in the global order, and ``cost`` estimates how many documents hold each of
    them: so many rows are read for it. Of the documents met this way at most one in k holds k of
    the prefix shingles; only those go on, at COMPARISON_COST times the cost of a row.
    """
    size = len(rare) + len(frequent)
    base = size - ceil(percent * size / 100)
    if base < len(rare) or not size:
        return rare[: base + 1], frequent[:0], 1
    sums = np.concatenate([[0], np.cumsum(cost)]) + len(rare)
    best = min(range(1, min(MOST_MATCHES, size - base) + 1), key=lambda k: sums[base + k - len(rare)] * (1 + COMPARISON_COST / k))
    return rare, frequent[: base + best - len(rare)], best


def _prints(shingles: np.ndarray, offsets: np.ndarray) -> dict[str, object]:
    """The size of each set and two 64-bit sums over it that tell sets apart."""
    out: dict[str, object] = {"n": np.diff(offsets)}
    for name, salt in (("print_a", 1), ("print_b", 2)):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles.view(np.uint64) + np.uint64(salt)))])
        out[name] = (sums[offsets[1:]] - sums[offsets[:-1]]).view(np.int64)
    return out


def _parity_bits(own: np.ndarray) -> np.ndarray:
    """Bits that are each set if an odd number of shingles falls on it. Shingles of both sets cancel
    out, so two sets differ in at least as many shingles as their bits."""
    return np.packbits(np.bincount(own & (PARITY_BITS - 1), minlength=PARITY_BITS) & 1).view(np.int64)


def signatures(docs: DataFrame, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """One row per document: doc_id, n (size of its set), two fingerprints of the set, its prefix,
    the number of matches that the prefix asks for and, if frequent shingles are in it, parity bits."""
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs))

    by_value = np.argsort(frequent.value)

    def sign(texts: pa.Array) -> dict[str, object]:
        shingles, offsets = shingle_sets(texts)
        rank = np.full(len(shingles), -1)
        if len(by_value):
            ordered = frequent.value[by_value]
            at = np.minimum(np.searchsorted(ordered, shingles), len(ordered) - 1)
            rank = np.where(ordered[at] == shingles, by_value[at], -1)
        chosen = []
        cuts = list(zip(offsets[:-1].tolist(), offsets[1:].tolist()))
        for a, b in cuts:
            own, places = shingles[a:b], rank[a:b]
            order = np.sort(places[places >= 0])
            chosen.append(_prefix(own[places < 0], frequent.value[order], 2.0 + order, percent))
        return {**_prints(shingles, offsets),
                "matches": np.array([k for *_, k in chosen], np.int32), "rare": _lists([p for p, *_ in chosen]),
                "frequent": _lists([p for _, p, _ in chosen]), "bits": _lists([_parity_bits(shingles[a:b]) if len(p) else shingles[:0] for (a, b), (_, p, _) in zip(cuts, chosen)])}

    new = {**SET_KEY, "matches": "int", "rare": "array<bigint>", "frequent": "array<bigint>", "bits": "array<bigint>"}
    return map_text_blocks(texts_of(docs), sign, new)


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose whole sets are similar enough."""
    both = pairs.join(sets.select(F.col("class").alias("a"), F.col("shingles").alias("set_a")), "a").join(
        sets.select(F.col("class").alias("b"), F.col("shingles").alias("set_b")), "b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["set_a"], batch["set_b"]):
                x, y = np.frombuffer(x.as_buffer(), np.int64), np.frombuffer(y.as_buffer(), np.int64)
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.select("a", "b", "set_a", "set_b").mapInArrow(compare, "a bigint, b bigint")


def _sets(docs: DataFrame, classes: DataFrame, wanted: DataFrame) -> DataFrame:
    """The whole shingle sets of the ``wanted`` classes, read again from the texts.

    A bitmap of fixed size tells the tasks which documents may be wanted; the join on the sets'
    fingerprints removes the few others.
    """
    spark = docs.sparkSession
    chosen = materialize(classes.join(wanted, "class", "left_semi").select("class", "doc_id", *SET_KEY), "compared-classes")
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(BITMAP_BITS))
    rows = chosen.select((bit + 1).alias("bit")).groupBy(F.expr("bitmap_bucket_number(bit)").alias("bucket")).agg(
        F.expr("bitmap_construct_agg(bitmap_bit_position(bit))").alias("bits")).collect()
    bitmap = spark.sparkContext.broadcast({r.bucket: np.frombuffer(r.bits, np.uint8) for r in rows})

    def whole(texts: pa.Array) -> dict[str, object]:
        shingles, offsets = shingle_sets(texts)
        ends = zip(offsets[:-1].tolist(), offsets[1:].tolist())
        return {**_prints(shingles, offsets), "shingles": [shingles[a:b].tobytes() for a, b in ends]}

    def may_be_wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch["bit"].to_numpy()
            keep = np.zeros(len(bits), bool)
            for bucket, held in bitmap.value.items():
                here = np.flatnonzero(bits // 32768 + 1 == bucket)
                place = bits[here] % 32768
                keep[here] = held[place // 8] >> (place % 8) & 1
            yield batch.select(["doc_id", "text"]).filter(pa.array(keep))

    texts = texts_of(docs).withColumn("bit", bit).mapInArrow(may_be_wanted, "doc_id bigint, text string")
    sets = map_text_blocks(texts, whole, {**SET_KEY, "shingles": "binary"})
    found = sets.join(chosen.drop("doc_id"), [*SET_KEY])
    return materialize(found.groupBy("class").agg(F.first("shingles").alias("shingles")), "compared-sets")


def _needed(percent: int) -> Column:
    """How many prefix shingles a pair of classes x and y must share to be similar enough.

    Shared shingles outside both prefixes are at most what lies beyond the prefix that ends first.
    """
    whole = F.ceil(percent * (F.col("x.n") + F.col("y.n")) / (100 + percent))
    return F.greatest(F.least("x.matches", "y.matches"), whole - F.greatest("x.rest", "y.rest"))


def _may_be_similar(percent: int) -> Column:
    """Whether classes x and y are in different components and their figures allow a link.

    Sets of too different sizes are never similar, and many texts hold a small part of another.
    """
    return (F.col("x.component") != F.col("y.component")) & (
        100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n")) & (F.least("x.open", "y.open") >= _needed(percent))


def _differ_too_much(percent: int) -> Column:
    """Whether the parity bits of x and y rule out a link; false where one has none."""
    differ = sum(F.bit_count(F.get("x.bits", F.lit(i)).bitwiseXOR(F.get("y.bits", F.lit(i)))) for i in range(PARITY_BITS // 64))
    return F.coalesce((100 + percent) * differ > (100 - percent) * (F.col("x.n") + F.col("y.n")), F.lit(False))


def _with_components(rows: DataFrame, components: DataFrame | None) -> DataFrame:
    if components is None:
        return rows.withColumn("component", F.col("class"))
    named = components.select(F.col("node").alias("class"), "component")
    return rows.join(named, "class", "left").withColumn("component", F.coalesce("component", "class"))


def link_classes(docs: DataFrame, classes: DataFrame, percent: int, rounds: int) -> DataFrame:
    """The component (its smallest class) of each class that is similar to another one."""
    rare = classes.select("class", F.explode("rare").alias("shingle"))
    # Only rare shingles are counted in windows; a frequent one may stand in a third of all documents.
    holders = rare.withColumn("holders", F.count(F.lit(1)).over(Window.partitionBy("shingle"))).where("holders > 1").select(
        "class", "shingle", (F.col("holders") >= CROWD).alias("crowded"))
    frequent = classes.select("class", F.explode("frequent").alias("shingle"), F.lit(True).alias("crowded"))
    held = materialize(holders.unionByName(frequent), "shared-shingles")
    rest = F.col("n") - F.size("rare") - F.size("frequent")
    figures = classes.select("class", "n", "matches", rest.alias("rest")).join(held.groupBy("class").agg(F.count(F.lit(1)).alias("open")), "class")
    shared = materialize(held.join(figures, "class"), "weighted-shingles")

    links = components = None
    carried = ["class", "component", "n", "matches", "rest", "open"]
    for step in range(rounds + 1):
        rows = _with_components(shared, components)
        crowds = rows.where("crowded")
        across = [F.min("component").alias("low"), F.max("component").alias("high")]
        if step < rounds:
            # The text that others were copied from has few shingles of its own: the best one to compare with.
            central = F.col("open") / (F.col("n") - F.col("rest")) if step % 2 == 0 else F.lit(0.0)
            one = F.max_by(F.struct(*carried), F.struct(central, F.xxhash64("class", F.lit(step)))).alias("y")
            chosen = crowds.groupBy("shingle").agg(*across, one).where("low < high")
            pairs = crowds.select("shingle", F.struct(*carried).alias("x")).join(chosen, "shingle").where(_may_be_similar(percent))
        else:  # what is left: every pair of classes in different components
            apart = crowds.groupBy("shingle").agg(*across).where("low < high")
            bits = classes.where(F.size("bits") > 0).select("class", "bits")
            crowds = crowds.join(apart.select("shingle"), "shingle", "left_semi").join(bits, "class", "left")
            left = materialize(rows.where("NOT crowded").unionByName(crowds, allowMissingColumns=True), "open-shingles")
            side = F.struct(*carried, "bits")  # equal on both sides, so rows are shuffled once
            pairs = left.select("shingle", side.alias("x")).join(left.select("shingle", side.alias("y")), "shingle").where(
                (F.col("x.class") < F.col("y.class")) & _may_be_similar(percent) & ~_differ_too_much(percent))
        counted = pairs.groupBy(F.col("x.class").alias("a"), F.col("y.class").alias("b"), _needed(percent).alias("needed")).count()
        likely = materialize(counted.where("count >= needed").select("a", "b"), "likely-pairs")
        if not likely.isEmpty():
            wanted = likely.select(F.col("a").alias("class")).union(likely.select("b")).distinct()
            found = materialize(_similar(likely, _sets(docs, classes, wanted), percent), "similar-pairs")
            links = found if links is None else links.union(found)
            components = connected_components(links)
    return components if components is not None else docs.sparkSession.createDataFrame([], "node bigint, component bigint")


def near_duplicate_components(docs: DataFrame, percent: int = THRESHOLD_PERCENT, rounds: int = 2) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id.

    Documents are linked when the sets of their five-word shingles have a Jaccard similarity of at
    least ``percent`` in a hundred; component_id is the smallest doc_id that links lead to.
    Documents without words have no shingles and are linked with nothing. Missing texts count as
    empty. Rows without a doc_id are compared like others, but never name a component.
    """
    signed = materialize(signatures(docs, percent), "signatures")
    first = [F.first(c).alias(c) for c in ("matches", "rare", "frequent", "bits")]
    # The ids are stored with the classes, so a task that runs again can't change them.
    classes = materialize(
        signed.where("n > 0").groupBy(*SET_KEY).agg(F.min("doc_id").alias("doc_id"), *first).withColumn("class", F.monotonically_increasing_id()),
        "shingle-classes")
    linked = link_classes(docs, classes, percent, rounds)
    named = classes.select("class", "doc_id", *SET_KEY).join(linked, F.col("class") == F.col("node"), "left").withColumn(
        "component", F.coalesce("component", "class"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    members = materialize(named.join(smallest, "component").select(*SET_KEY, "component_id"), "class-components")
    return signed.select("doc_id", *SET_KEY).join(members, [*SET_KEY], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every corpus document."""
    return near_duplicate_components(read_corpus(spark, data_dir, "documents"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` with one row of each near-duplicate component, the first one. ``data_dir`` is not read.

    Rows are told apart by a number that is stored with them, so missing or repeated ids lose nothing.
    """
    row = "row_number"
    while row in docs.columns:
        row += "_"
    numbered = materialize(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    found = near_duplicate_components(numbered.select(F.col(row).alias("doc_id"), "text"))
    copies = materialize(found.where("doc_id <> component_id").select(F.col("doc_id").alias(row)), "near-copies")
    return numbered.join(copies, row, "left_anti").select(*docs.columns)
