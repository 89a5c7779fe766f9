"""Toxicity and quality: the automaton against edit distance, and accuracy on held-out rows."""

import itertools

from staylens.llm.lexicon_automaton import Automaton, Term
from staylens.llm.quality import quality_scores, score_quality, fit_quality
from staylens.llm.toxicity import context_weight, drop_toxic, learn_terms, score_texts, toxicity_scores


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_automaton_accepts_what_is_one_edit_away():
    terms = (Term("abcab"), Term("bbca"), Term("cabbac"))
    words = ["".join(w) for n in (3, 4, 5, 6) for w in itertools.product("abcd", repeat=n)]
    owner, at, codes = Automaton.compile(terms).run([" ".join(words)])
    found = {words[i]: int(c) for i, c in zip([" ".join(words)[: k].count(" ") for k in at.tolist()], codes)}
    for word in words:
        near = [_distance(word, t.text) for t in terms]
        allowed = [d for d, t in zip(near, terms) if d == 0 or d == 1 and len(t.text) >= 5]
        assert (word in found) == bool(allowed), word
        assert not allowed or found[word] % 2 == min(allowed)


def test_stems_match_the_beginning_of_words():
    owner, at, codes = Automaton.compile((Term("lowei", True),)).run(["x LOWEIung", "", "ylowei lowxiß"])
    assert [tuple(map(int, x)) for x in zip(owner, at, codes)] == [(0, 2, 0), (2, 0, 1), (2, 7, 1)]


def test_quoted_insults_count_for_less():
    terms = (Term("idiot", weights=(0.99, 0.95)),)
    scores = score_texts(["you idiot", "you idlot!", 'the word "idiot" is rude', "", "fine"], Automaton.compile(terms), terms)
    assert scores[0] > 0.9 and scores[1] > 0.9 and scores[2] < 0.5 and scores[3:] == [0, 0]
    assert context_weight("plain idiot here", 6, 11) == 1.0


def test_misspelt_insults_count_in_small_and_mostly_clean_samples(spark):
    for clean, toxic in ((10, 2), (2000, 1)):
        # Made-up texts; "lower" is one letter away from "loser".
        rows = [("the price is lower now", 0)] * clean + [("you are a clown", 1)] * toxic
        terms = learn_terms(spark.createDataFrame(rows, "text string, label int"))
        scores = score_texts(["what a lozer", "what a loser", "prices are lower"], Automaton.compile(terms), terms)
        assert scores[0] >= 0.5 and scores[1] > scores[0] and scores[2] == 0


def test_held_out_accuracy(spark, small_dir):
    folder = small_dir.replace("sf0.001", "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    for scores, label, least in ((toxicity_scores, "toxic", 0.95), (quality_scores, "quality", 0.95)):
        found = scores(spark, folder)
        assert found.count() == 1000 and found.where("score < 0 OR score > 1 OR score IS NULL").isEmpty()
        held = found.where("held_out").join(labels, "doc_id")
        assert held.where(f"predicted = {label}").count() / held.count() >= least


def test_without_labels_scores_are_defined(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, toxic int, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.createDataFrame([(1, "you idiot", 0.1), (2, None, 0.2), (None, "", 0.3)], "doc_id long, text string, score double")
    assert sorted(r.score for r in drop_toxic(spark, docs, str(tmp_path)).collect()) == [0.2, 0.3]
    samples = spark.createDataFrame([], "doc_id long, text string, label int")
    assert {r.score for r in score_quality(docs, fit_quality(samples)).collect()} == {0.5}
