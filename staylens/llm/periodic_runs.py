"""Periodic runs in texts: stretches of words that repeat with a fixed period.

A run of period ``q`` and at least four periods holds, next to each other, two equal word sequences
``q`` words apart. They overlap by at least three periods, so an index of sequences of that length
finds them: for periods from 2**j up to 2**(j + 1) one length serves, and as it is longer than the
period, the next occurrence of a sequence inside a run is always one period away. Only neighbouring
occurrences are therefore looked at, never all pairs. Each such pair is a point on the diagonal of its
distance (its lag); it is extended in both directions word by word, and a table of how far each
diagonal has been covered keeps a run from being extended again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.corpus import map_text_blocks, texts_of

#: A run has at least this many periods and this many words.
LEAST_PERIODS, LEAST_WORDS = 4, 6
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of each pair of values."""
    x = (left * np.uint64(0x9E3779B97F4A7C15) ^ (left >> np.uint64(32))) + right
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def seeds(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and lags of neighbouring equal sequences, for one range of lags after the other.

    ``words`` holds a number for each word. Only sequences that recur are looked at again when
    their length doubles, so a text without repetitions takes one pass.
    """
    codes = words.astype(np.uint64)
    five = codes[: max(0, len(codes) - 4)]
    for i in range(1, 5):
        five = _mixed(five, codes[i : i + len(five)])
    six = _mixed(five[: max(0, len(five) - 1)], codes[5:])
    hashes, size, low = five, LEAST_WORDS - 1, 1
    places = np.arange(len(hashes))
    while len(places) > 1:
        order = places[np.argsort(hashes[places], kind="stable")]
        again = hashes[order[1:]] == hashes[order[:-1]]
        first, second = order[:-1][again], order[1:][again]
        lags = second - first
        wanted = (lags >= low) & (lags < 2 * low)
        if wanted.any():
            yield first[wanted], lags[wanted]
        if size == LEAST_WORDS - 1:
            hashes, size = six, LEAST_WORDS
        else:
            hashes, size = _mixed(hashes[: max(0, len(hashes) - size)], hashes[size:]), 2 * size
        places = np.union1d(first, second)
        places, low = places[places < len(hashes)], 2 * low


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many values agree from the start until the first difference or an end."""
    most, done, step = min(len(a), len(b)), 0, 32
    while done < most:
        differ = np.flatnonzero(a[done : min(done + step, most)] != b[done : min(done + step, most)])
        if len(differ):
            return done + int(differ[0])
        done, step = done + step, 2 * step
    return most


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs as (start, length, period), by start and then period."""
    runs = []
    for places, lags in seeds(words):
        order = np.lexsort((places, lags))
        places, lags = places[order], lags[order]
        edges = np.flatnonzero(np.concatenate([[True], lags[1:] != lags[:-1], [True]]))
        for low, high in zip(edges[:-1].tolist(), edges[1:].tolist()):
            lag = int(lags[low])
            while low < high:  # the seeds of one diagonal, from left to right
                at = int(places[low])
                before = _agreeing(words[:at][::-1], words[lag : at + lag][::-1])
                covered = at + _agreeing(words[at:], words[at + lag :])
                length = covered - (at - before) + lag
                if length >= max(LEAST_WORDS, LEAST_PERIODS * lag):
                    runs.append((at - before, length, lag))
                low = max(low + 1, low + int(np.searchsorted(places[low:high], covered)))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def runs_and_rest(text: str) -> tuple[list[tuple[int, int, int]], str]:
    """The runs of a text, and its words without what repeats the first period of a run."""
    words = text.encode().split()  # at ASCII white space only, as these are bytes
    numbers: dict[bytes, int] = {}
    runs = find_runs(np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words)))
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return runs, (b" ".join(words) if kept.all() else b" ".join(words[i] for i in np.flatnonzero(kept).tolist())).decode()


def periodic_runs(docs: DataFrame) -> DataFrame:
    """doc_id, runs and collapsed of every document.

    ``runs`` lists start, length and period in words, counted from 0, of every stretch that has at
    least four periods and six words, names its smallest period and can't be extended. Words are
    what stands between ASCII white space, compared as they are. ``collapsed`` is the text without
    the words that a run repeats, joined by one space. A missing text counts as empty and has no
    runs; repeated rows each get a row.
    """
    def search(texts: pa.Array) -> dict[str, object]:
        found = [runs_and_rest(text) for text in texts.to_pylist()]
        return {"runs": pa.array([[{"start": s, "length": n, "period": q} for s, n, q in runs] for runs, _ in found], pa.list_(RUN)),
                "collapsed": pa.array([rest for _, rest in found], pa.string())}

    return map_text_blocks(texts_of(docs), search, {"runs": "array<struct<start:bigint,length:bigint,period:bigint>>", "collapsed": "string"})


def run_digests(docs: DataFrame) -> DataFrame:
    """For every document the number of its runs, the run that repeats most, and digests of all runs
    and of the collapsed text.

    The strongest run has the largest length / period; of equal ones the first, then the one with the
    shorter period. Documents without runs have nulls there.
    """
    strongest = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")))
    found = periodic_runs(docs).select("doc_id", "runs", "collapsed", strongest.alias("top"))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("top.start")).alias("start"), F.col("top.length").alias("length"),
        (-F.col("top.period")).alias("period"), F.expr("1000 * top.length div -top.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
