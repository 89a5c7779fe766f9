"""Toxic documents, found by a lexicon that also catches misspelt terms.

The lexicon starts from common insults and learns further words and stems from labelled texts. An
automaton finds its terms and what is one letter away from them. The words around each match tell
whether it is quoted or reported, which makes it count for less than abuse.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.corpus import map_text_blocks, prepare_workers, read_corpus, text_column, texts_of
from staylens.llm.lexicon_automaton import Automaton, Term
from staylens.llm.training_sample import fold, labelled_texts

TRAINING_ROWS = 20_000
FOLDS, HELD_OUT = 5, 0
#: A term is proposed if toxic texts hold it in so many places, and so many times as often as clean ones.
LEAST_PLACES, TOXIC_TO_CLEAN = 6, 4
#: A term that clean texts hold too may need up to so many uses in one text.
MOST_USES = 8
#: Common insults of English, the lexicon before anything is learnt.
INSULTS = ("idiot", "moron", "stupid", "loser", "pathetic", "scum", "worthless", "disgusting", "trash", "clown")
#: Words of four languages that report what someone else says or that speak about a word.
REPORTING = ("said", "says", "called", "calls", "quote", "quoted", "word", "term", "sagte", "nannte", "wort", "dit", "appelle", "mot", "dijo", "llama", "palabra")
QUOTES = "\"'“”„‘’«»"
CONTEXT_CHARS = 40
QUOTED, REPORTED = 0.2, 0.5
#: Terms with a smaller weight are left out: clean texts are seen to use them.
LEAST_CHANCE = 0.9
#: Texts that a term is taken to stand in before any is seen, and how many of them are toxic: an
#: insult is known to be one, while only texts speak for a learnt term.
KNOWN, LEARNT = (20, 19), (1, 0.5)
#: What a match keeps of its term's weight for one misspelt letter.
MISSPELT = 0.9
WORD = re.compile(r"[^\W_]+")


def context_weight(text: str, at: int, end: int) -> float:
    """How much a match counts: less inside quotation marks, and less after a reporting word."""
    before, after = text[max(0, at - CONTEXT_CHARS) : at], text[end : end + CONTEXT_CHARS]
    opened = re.search(rf"(?:^|[\s({{\[])[{QUOTES}][^{QUOTES}.!?\n]*$", before)
    closed = re.search(rf"^[^{QUOTES}.!?\n]*[.!?,]?[{QUOTES}]", after)
    weight = QUOTED if opened and closed else 1.0
    return weight * (REPORTED if set(re.findall(r"\w+", before.lower())[-4:]) & set(REPORTING) else 1.0)


def _counted_terms(samples: DataFrame) -> DataFrame:
    """How often each word (ending in $) and each beginning of three to eight letters stands in toxic
    and clean texts. Places after the same word count once, so copies of a text add nothing."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    placed = samples.select("label", words.alias("words")).select(
        "label", F.explode(F.arrays_zip(F.col("words").alias("word"), F.concat(F.array(F.lit("")), F.col("words")).alias("before"))).alias("x"))
    placed = placed.select("label", F.col("x.word").alias("word"), F.xxhash64("x.before").alias("before")).where("length(word) >= 3").distinct()
    forms = F.array(F.concat("word", F.lit("$")), *[F.when(F.length("word") >= n, F.left("word", F.lit(n))) for n in range(3, 9)])
    each = placed.select("label", "before", F.explode(forms).alias("form")).where("form IS NOT NULL")
    return each.groupBy("form").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))


def propose_terms(samples: DataFrame, least_places: int = LEAST_PLACES) -> list[Term]:
    """Words and stems that stand in at least ``least_places`` places of toxic texts and in hardly any of clean ones.

    A stem gives way to a longer stem or a word that covers nearly all of its places, and whatever
    begins with a chosen stem is left out.
    """
    often = (F.col("toxic") >= least_places) & (F.col("toxic") >= TOXIC_TO_CLEAN * F.col("clean"))
    places = {r["form"]: r["toxic"] for r in _counted_terms(samples).where(often).collect()}
    covering: dict[str, int] = {}  # of each stem, the most places that a longer form has
    for form, n in places.items():
        for size in range(3, len(form)):
            covering[form[:size]] = max(n, covering.get(form[:size], 0))
    chosen: set[str] = set()
    for form in sorted(places, key=lambda f: (len(f), f)):
        inside = any(form[:size] in chosen for size in range(3, len(form)))
        if not inside and (form.endswith("$") or covering.get(form, 0) < 0.9 * places[form]):
            chosen.add(form)
    return [Term(f.rstrip("$"), not f.endswith("$")) for f in sorted(chosen)]


def learn_terms(samples: DataFrame) -> tuple[Term, ...]:
    """The insults and the learnt terms, with weights from ``samples`` (text, label).

    One half of the texts proposes terms. Those stay that tell toxic texts from clean ones in the
    other half too. Copies of a text fall into the same half.
    """
    halves = samples.withColumn("tests", F.pmod(F.xxhash64("text"), F.lit(2)) == 1)
    terms = {i: Term(i) for i in INSULTS}
    for term in propose_terms(halves.where("NOT tests")):
        terms.setdefault(term.text, term)
    return tuple(t for t in weigh_terms(halves, tuple(terms.values())) if t.text in INSULTS or t.weights[0] >= LEAST_CHANCE)


def _word_at(text: str, at: int) -> str:
    return WORD.match(text, at).group().lower()


def weigh_terms(samples: DataFrame, terms: tuple[Term, ...]) -> tuple[Term, ...]:
    """Give each term its weights: the chance that a text is toxic if it holds the term.

    An insult counts as abuse until clean texts are seen to use it, however few texts there are and
    however few of them are toxic. A misspelt form has its term's weight less a fixed part, unless
    it is a word that clean texts use. Learnt terms are weighed by the texts marked ``tests`` alone;
    one that clean texts hold now and then counts from the number of uses at which most texts are toxic.
    """
    automaton = Automaton.compile(terms)

    def matches(texts: pa.Array) -> dict[str, object]:
        held = texts.to_pylist()
        found: list[Counter[tuple[int, str]]] = [Counter() for _ in held]
        for text, at, code in zip(*(x.tolist() for x in automaton.run(held))):
            found[text][code, _word_at(held[text], at) if code % 2 else ""] += 1
        rows = [[{"code": c, "word": w, "uses": 1 if w else min(n, MOST_USES)} for (c, w), n in sorted(f.items())] for f in found]
        return {"found": pa.array(rows, pa.list_(pa.struct([("code", pa.int32()), ("word", pa.string()), ("uses", pa.int32())])))}

    counted = map_text_blocks(samples, matches, {"found": "array<struct<code:int,word:string,uses:int>>"}, carry=("label", "tests")).select(
        "label", "tests", F.inline("found"))
    seen = counted.groupBy("code", "word", "uses", "tests").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")).collect()
    insults = {i for i, t in enumerate(terms) if t.text in INSULTS}
    ordinary: dict[int, set[str]] = {}
    texts: dict[int, list[tuple[int, int, int]]] = {}
    for r in seen:
        term, misspelt = divmod(r["code"], 2)
        if misspelt and r["clean"]:
            ordinary.setdefault(term, set()).add(r["word"])
        elif not misspelt and (r["tests"] or term in insults):
            texts.setdefault(term, []).append((r["uses"], r["toxic"], r["clean"]))

    def weighed(i: int, t: Term) -> Term:
        assumed, abuse = KNOWN if i in insults else LEARNT
        for uses in range(1, 2 if i in insults else MOST_USES + 1):
            toxic, clean = (sum(x[k] for x in texts.get(i, ()) if x[0] >= uses) for k in (1, 2))
            weight = (toxic + abuse) / (toxic + clean + assumed)
            if weight >= LEAST_CHANCE:
                break
        return Term(t.text, t.stem, (weight, MISSPELT * weight), frozenset(ordinary.get(i, ())), uses)

    return tuple(weighed(i, t) for i, t in enumerate(terms))


def score_texts(texts: list[str], automaton: Automaton, terms: tuple[Term, ...]) -> list[float]:
    """The chance that each text is toxic: one minus the chance that none of its terms is abuse.

    Of each term the strongest match counts, or the n-th strongest if it takes n uses; then only
    those spelt right count. Words that clean texts use don't count.
    """
    matches: list[dict[int, list[float]]] = [{} for _ in texts]
    for text, at, code in zip(*(x.tolist() for x in automaton.run(texts))):
        term = terms[code // 2]
        ignored = code % 2 and (term.uses > 1 or _word_at(texts[text], at) in term.ordinary)
        if term.weights[0] >= LEAST_CHANCE and not ignored:
            weight = term.weights[code % 2] * context_weight(texts[text], at, at + len(term.text))
            matches[text].setdefault(code // 2, []).append(weight)
    scores = []
    for found in matches:
        clean = 1.0
        for term, weights in found.items():
            if len(weights) >= terms[term].uses:
                clean *= 1 - min(sorted(weights)[-terms[term].uses], 0.999)
        scores.append(1 - clean)
    return scores


def score_toxicity(docs: DataFrame, terms: tuple[Term, ...]) -> DataFrame:
    """doc_id and score (0 to 1) of every document; empty and missing texts get 0."""
    held = docs.sparkSession.sparkContext.broadcast((Automaton.compile(terms), terms))
    return map_text_blocks(texts_of(docs), lambda texts: {"score": score_texts(texts.to_pylist(), *held.value)}, {"score": "double"})


def _learn(spark: SparkSession, docs: DataFrame, data_dir: str) -> tuple[Term, ...]:
    return learn_terms(labelled_texts(docs, read_corpus(spark, data_dir, "labels"), "toxic", FOLDS, HELD_OUT, TRAINING_ROWS))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every corpus document, learnt from the labels outside the held-out fold."""
    docs = read_corpus(spark, data_dir, "documents")
    scored = score_toxicity(docs, _learn(spark, docs, data_dir))
    held_out = F.coalesce(fold(FOLDS) == HELD_OUT, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` without toxic documents, learnt from those that ``labels`` in ``data_dir`` marks."""
    terms = _learn(spark, docs, data_dir)
    prepare_workers(spark)
    held = spark.sparkContext.broadcast((Automaton.compile(terms), terms))
    toxicity = text_column(lambda texts: pa.array(score_texts(texts.to_pylist(), *held.value), pa.float64()), "double")
    return docs.where(toxicity(F.coalesce("text", F.lit(""))) < 0.5)
