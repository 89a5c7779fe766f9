"""Secrets in texts: candidate strings, and a random forest that removes false positives.

Any long word or value that mixes in digits is a candidate, and so is whatever a text assigns to a
name like password. The forest judges a candidate by its length, its changes between kinds of
characters, how much of it common words cover, the path of its document and the words around it.
It is trained from labelled findings: those that people have made, or candidates that their format
or the words around them give away.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.corpus import read_corpus
from staylens.session import materialize

#: Words that stand in identifiers, samples and addresses rather than in random keys.
DICTIONARY = ("example", "sample", "test", "dummy", "token", "secret", "password", "passwd", "key", "user", "admin", "http", "https", "www",
              "com", "org", "net", "file", "path", "index", "html", "version", "uuid", "hash", "mail", "date", "name", "data", "id")
NUMBERS = ("length", "changes", "digits", "capitals", "coverage", "slashes", "repeats", "near_secret", "near_digest")
WORDS = ("path", "assigned", "before", "before_that", "after")


#: Names whose values are secrets at any length, up to the equals sign or colon.
SECRET_NAME = r"(?i:password|passwd|passphrase|pwd|secret|token|api[_-]?key)[\w.-]{0,64}+\\*[\"']?\s*+(?::=|=>|=|:)\s*+"
QUOTED = r"\\*\"[^\"\\\n]*+(?:\\[^\"\n][^\"\\\n]*+)*+\\*\"|\\*'[^'\\\n]*+(?:\\[^'\n][^'\\\n]*+)*+\\*'"
BARE = r"[^\s\"',;&{}]++"
SECRET = rf"{SECRET_NAME}(?:{QUOTED}|{BARE})"
#: A secret's name and value, or what stands before the next of them or the next white space.
WORD = rf"{SECRET}|\S+?(?={SECRET}|\s|\z)"
#: The values in a word without white space, with the names they are assigned to.
VALUE = rf"(?:[A-Za-z_][\w.-]*+\\*[\"']?[=:]\\*[\"']?)?{BARE}"
#: What stands before a value: punctuation and the name it is assigned to.
NAMED = r"^[^\w]*+(?:([A-Za-z_][\w.-]*+)\\*[\"']?\s*+(?::=|=>|=|:)\s*+)?[^\w+/]*+"
#: Words before a value that tell what it is.
SECRET_WORDS = r"(?i)passw|passphrase|pwd|secret|token|api[_-]?key|private[_-]?key|credential"
DIGEST_WORDS = r"(?i)(?<![a-z])(?:commit|revision|rev|sha|sha-?[0-9]+|md5|hash|digest|checksum|etag|fingerprint|blob|integrity)(?![a-z])"
#: Keys that their issuers mark.
ISSUED = "|".join((
    r"^A[KS]IA[0-9A-Z]{16}$", r"^gh[oprsu]_\w{36,}$", r"^github_pat_\w{22,}$", r"^glpat-[\w-]{20,}$", r"^xox[abeoprs]-[\w-]{10,}$",
    r"^[rs]k_(live|test)_\w{16,}$", r"^AIza[\w-]{35}$", r"^npm_\w{36}$", r"^SG\.[\w-]{16,}\.[\w-]{16,}$", r"^eyJ[\w-]+\.[\w-]+\.[\w-]+$"))
#: Mail and network addresses, numbers and dates, UUIDs, and links without parameters or a login.
ORDINARY = "|".join((
    r"^[\w.+-]++@[\w-]++(\.[\w-]++)+$", r"^[0-9.,:/+()-]+$", r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$", r"^(https?:)?//[^?@=]+$"))
HEX_DIGEST = r"^[0-9A-Fa-f]{32,128}$"
#: At most about so many labelled findings train the forest.
TRAINING_ROWS = 20_000


def _without_end(value: Column, pattern: str) -> Column:
    """``value`` without what ``pattern`` matches at its end, read backwards: one pass at any length."""
    return F.reverse(F.regexp_replace(F.reverse(value), f"^(?:{pattern})", ""))


def find_candidates(docs: DataFrame, path_column: str = "source", shortest: int = 12) -> DataFrame:
    """Every value of at least ``shortest`` characters with a digit, and every value of any length
    that is assigned to a name like password, with what the forest looks at.

    Columns: doc_id, word_at (the word's place in the text, from 0), value, and the features.
    Words end at white space, but a secret's name and value are one word, also with spaces in
    quotes. A word may hold several values, as in JSON without spaces. A value loses quotes,
    brackets and punctuation around it and the name it is assigned to (``name=value``), which
    becomes a feature. Missing texts are empty; ``docs`` may lack the path.
    """
    path = F.col(path_column).cast("string") if path_column in docs.columns else F.lit("")
    words = docs.select("doc_id", F.coalesce(path, F.lit("")).alias("path"), F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(WORD), F.lit(0)).alias("words"))
    is_secret = lambda word: word.rlike(f"^{SECRET_NAME}")
    long_one = lambda word: (F.length(word) >= shortest) & word.rlike("[0-9]")
    near = lambda by: F.lower(F.coalesce(F.get("words", F.col("hit.at") + by), F.lit("")))
    hits = F.filter(
        F.transform("words", lambda w, i: F.struct(i.alias("at"), w.alias("word"))), lambda x: long_one(x["word"]) | is_secret(x["word"]))
    values = F.when(is_secret(F.col("word")), F.array("word")).otherwise(F.filter(F.regexp_extract_all("word", F.lit(VALUE), F.lit(0)), long_one))
    near_by = ("doc_id", "path", "word_at", "before", "before_that", "after")
    # Punctuation may belong to a password, except for what ends a sentence or a bracket.
    secret = _without_end(F.regexp_replace(F.regexp_replace("part", f"^{SECRET_NAME}", ""), r"^\\*+[\"']", ""), r"[\"']\\*+|[.)\]>]++")
    found = words.where(F.size(hits) > 0).select("doc_id", "path", "words", F.explode(hits).alias("hit")).select(
        "doc_id", "path", F.col("hit.at").alias("word_at"), F.col("hit.word").alias("word"), near(-1).alias("before"), near(-2).alias("before_that"), near(1).alias("after"))
    found = found.select(*near_by, is_secret(F.col("word")).alias("named"), values.alias("parts"))
    found = found.select(*near_by, "named", F.explode("parts").alias("part")).select(
        *near_by, "named", F.regexp_extract("part", NAMED, 1).alias("assigned"),
        F.when(F.col("named"), secret).otherwise(_without_end(F.regexp_replace("part", NAMED, ""), r"[^\w+/=]++")).alias("value"))
    found = found.where((F.length("value") > 0) & (F.col("named") | long_one(F.col("value")))).drop("named")
    size, context = F.length("value"), F.concat_ws(" ", "before_that", "before", "assigned")
    share = lambda pattern: F.regexp_count("value", F.lit(pattern)) / size
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace("value", "[0-9]+", "0"), "[a-z]+", "a"), "[A-Z]+", "A")
    uncovered = F.length(F.regexp_replace(F.lower("value"), "|".join(sorted(DICTIONARY, key=len, reverse=True)), ""))
    return found.select(
        "*", size.cast("double").alias("length"), ((F.length(kinds) - 1) / size).alias("changes"), share("[0-9]").alias("digits"),
        share("[A-Z]").alias("capitals"), (1 - uncovered / size).alias("coverage"), share("/").alias("slashes"), share(r"(.)\1").alias("repeats"),
        context.rlike(SECRET_WORDS).cast("double").alias("near_secret"), context.rlike(DIGEST_WORDS).cast("double").alias("near_digest"))


def known_label() -> Column:
    """1 for secrets, 0 for what is known to be none, and null for everything else.

    A format that only issuers use makes a secret, and so does a name like password. Digests look
    like keys, so a hexadecimal value counts by the words before it alone.
    """
    digest = F.col("value").rlike(HEX_DIGEST) & (F.col("near_digest") > 0)
    issued = F.col("value").rlike(ISSUED) | F.col("assigned").rlike(SECRET_WORDS)
    return F.when(issued, 1.0).when(digest | F.col("value").rlike(ORDINARY), 0.0)


def with_digests(findings: DataFrame) -> DataFrame:
    """``findings`` and, for each hexadecimal secret, the same value as a digest: labelled 0, after the word commit.

    A text collection may hold no labelled digests; the forest would then take every one for a key.
    """
    others = {"label": F.lit(0.0), "assigned": F.lit(""), "before": F.lit("commit"), "near_secret": F.lit(0.0), "near_digest": F.lit(1.0)}
    return findings.unionByName(findings.where((F.col("label") == 1) & F.col("value").rlike(HEX_DIGEST)).withColumns(others))


def sample_findings(findings: DataFrame, most: int, seed: int = 11) -> DataFrame:
    """About ``most`` labelled rows of ``findings`` at most, half of them for each label.

    Secrets are rare among candidates, so a sample of all rows alike could hold none.
    """
    counts = {r["label"]: r["count"] for r in findings.where("label IS NOT NULL").groupBy("label").count().collect()}
    share = F.lit(0.0)
    for label, count in counts.items():
        share = F.when(F.col("label") == label, min(1.0, most / 2 / count)).otherwise(share)
    return findings.where(F.rand(seed) < share)


def train_filter(findings: DataFrame, trees: int = 20, depth: int = 6, seed: int = 7) -> PipelineModel | None:
    """A forest fitted to ``findings``: candidates with a ``label``, 1 for secrets and 0 for others.

    Without findings of both kinds there is nothing to learn, and the result is None.
    """
    if findings.select("label").distinct().count() < 2:
        return None
    hasher = FeatureHasher(inputCols=[*NUMBERS, *WORDS], outputCol="features", numFeatures=1024)
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="0.3")
    return Pipeline(stages=[hasher, forest]).fit(findings)


def judge(candidates: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Every candidate with the probability that it is a secret.

    Without a model that is the candidate's ``label``, or 1 where it has none. The secret itself is not returned, only its first four
    characters and its SHA-256 digest.
    """
    known = F.coalesce("label", F.lit(1.0)) if "label" in candidates.columns else F.lit(1.0)
    judged = candidates.withColumn("probability", known) if model is None else model.transform(candidates).withColumn(
        "probability", vector_to_array("probability")[1])
    return judged.select(
        "doc_id", "word_at", F.left("value", F.lit(4)).alias("begins"), F.col("length").cast("int").alias("length"),
        F.sha2("value", 256).alias("value_sha256"), "probability", (F.col("probability") >= 0.5).alias("is_secret"))


def found_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate in the corpus documents with the probability that it is a secret."""
    candidates = find_candidates(read_corpus(spark, data_dir, "documents")).withColumn("label", known_label())
    candidates = materialize(candidates, "secret-candidates")
    return judge(candidates, train_filter(materialize(with_digests(sample_findings(candidates, TRAINING_ROWS)), "labelled-findings")))
