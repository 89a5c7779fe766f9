"""License notices in texts, by an exact set-similarity join between templates and text blocks.

Words of the templates are ordered by how rare they are in the whole corpus. A block that holds
enough of a template's words must hold one of the template's rarest few, its prefix; only blocks
with such a word are looked at. The number of template words in the block (length filter) and what
can still follow the first shared word (positional filter) remove more before words are counted.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.corpus import read_corpus
from staylens.session import materialize

#: Letters and digits of ASCII and every other character beyond it.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """Words that mark a license. ``share`` of them must stand in a block, all in a row for phrases."""

    label: str
    text: str
    share: float = 0.85
    phrase: bool = False

    @property
    def words(self) -> list[str]:
        return self.text.split()

    @property
    def required(self) -> int:
        return ceil(self.share * len(set(self.words)) - 1e-9)


PHRASES = (
    Template("cc-by", "cc by", 1.0, True),
    Template("gpl", "general public license", 1.0, True),
    Template("reserved", "all rights reserved", 1.0, True),
)
#: Opening words of common license notices.
NOTICES = (
    Template("apache", "licensed under the apache license version"),
    Template("mit", "released under the mit license"),
    Template("mit-grant", "permission is hereby granted free of charge to any person obtaining a copy"),
    Template("gnu", "this work is licensed under the gnu general public license version"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("mozilla", "subject to the terms of the mozilla public license"),
    Template("creative-commons", "licensed under cc by nc"),
)


def scan_licenses(docs: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES) -> DataFrame:
    """One row per row of ``docs`` with the license marks of its text.

    Columns: doc_id, n_words, n_base (places where a phrase's words stand in a row), first_word and
    last_word (the smallest and largest start among them, from 0), base_labels (of phrases), labels
    (of all templates) and score, the largest share of a template's words found in one block.
    Texts without marks, empty and missing ones get 0, missing places and empty labels.
    """
    vocabulary = sorted({w for t in templates for w in t.words})
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(WORD), F.lit(0))
    # The Kelvin sign is the one letter beyond ASCII whose lower case is a plain ASCII letter.
    lower = lambda w: F.lower(F.replace(w, F.lit("\u212a"), F.lit("\u00e9")))
    placed = F.transform("words", lambda w, i: F.struct(i.alias("at"), lower(w).alias("word")))
    rows = materialize(
        docs.select("doc_id", words.alias("words")).select(
            F.monotonically_increasing_id().alias("row"), "doc_id", F.size("words").cast("long").alias("n_words"),
            F.filter(placed, lambda h: h["word"].isin(vocabulary)).alias("hits")),
        "license-words")

    counted = rows.select(F.explode("hits.word").alias("word")).groupBy("word").count().collect()  # at most the vocabulary
    seen = {r["word"]: r["count"] for r in counted}
    rank = {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w: (seen.get(w, 0), w)))}
    ordered = {t: sorted(set(t.words), key=rank.get) for t in templates}
    prefixes = {t: own[: len(own) - t.required + 1] for t, own in ordered.items()}
    openers = sorted({w for own in prefixes.values() for w in own})

    step = max(len(t.words) for t in templates) + 8
    hits = rows.where(F.exists("hits.word", lambda w: w.isin(openers))).select("row", F.explode("hits").alias("hit"))
    # Blocks of two steps overlap by one, so every run of up to a step's words lies in one block.
    blocks = hits.select("row", "hit", F.explode(F.array(F.floor(F.col("hit.at") / step), F.floor(F.col("hit.at") / step) - 1)).alias("block"))
    blocks = blocks.groupBy("row", "block").agg(F.collect_list("hit").alias("hits"))
    ranks = F.create_map(*[F.lit(x) for w, i in rank.items() for x in (w, i)])
    own_ranks = F.sort_array(F.array_distinct(F.transform("hits", lambda h: ranks[h["word"]])))
    index = docs.sparkSession.createDataFrame(
        [(t.label, t.phrase, t.words, t.required, [rank[w] for w in ordered[t]], i, rank[w])
         for t in templates for i, w in enumerate(prefixes[t])],
        "label string, phrase boolean, phrase_words array<string>, required int, template array<int>, place int, rank int")
    pairs = blocks.select("row", "block", "hits", own_ranks.alias("held")).select("*", F.posexplode("held").alias("held_place", "rank"))
    pairs = pairs.join(F.broadcast(index), "rank").where(
        (F.size("held") >= F.col("required"))
        & (F.least(F.size("held") - F.col("held_place"), F.size("template") - F.col("place")) + F.col("place") >= F.col("required")))
    share = F.size(F.array_intersect("held", "template"))
    found = pairs.withColumn("shared", share).where("shared >= required")

    follows = lambda start: F.forall(
        F.sequence(F.lit(0), F.size("phrase_words") - 1),
        lambda i: F.array_contains("hits", F.struct((start + i).alias("at"), F.get("phrase_words", i).alias("word"))))
    starts = F.when(F.col("phrase"), F.filter(F.array_distinct("hits.at"), follows)).otherwise(F.array(F.lit(-1)))
    marks = found.select("row", "label", "phrase", (F.col("shared") / F.size("template")).alias("share"), F.explode(starts).alias("start"))
    marks = marks.groupBy("row", "label", "phrase", "start").agg(F.max("share").alias("share"))
    base = lambda c: F.when(F.col("phrase"), F.col(c))
    joined = lambda c: F.array_join(F.sort_array(F.collect_set(c)), ",")
    summed = marks.groupBy("row").agg(
        F.count(base("start")).alias("n_base"), F.min(base("start")).cast("long").alias("first_word"), F.max(base("start")).cast("long").alias("last_word"),
        joined(base("label")).alias("base_labels"), joined(F.col("label")).alias("labels"), F.max("share").alias("score"))
    return rows.select("row", "doc_id", "n_words").join(summed, "row", "left").drop("row").fillna(
        {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})


def license_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license marks of every corpus document."""
    return scan_licenses(read_corpus(spark, data_dir, "documents"))
