"""From raw documents to token ids: five stages, each written as Parquet before the next reads it.

1. toxicity: documents that the learnt lexicon rejects go.
2. exact_dedup: one row of each distinct text stays.
3. near_dedup: one document of each near-duplicate component stays.
4. decontamination: documents that hold a benchmark passage go.
5. encoding: the whole texts become token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.llm.bpe import encode_corpus
from staylens.llm.corpus import read_corpus
from staylens.llm.decontamination import drop_contaminated
from staylens.llm.exact_dedup import drop_exact_copies
from staylens.llm.near_duplicates import drop_near_copies
from staylens.llm.toxicity import drop_toxic
from staylens.session import materialize

STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("encoding", encode_corpus),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the token ids of those that stay."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
