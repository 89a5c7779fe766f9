"""The article of every web page, by wrapper induction.

Pages of one host are made from the same template. One typical page of each host is its model; the
trees of all its other pages are aligned with the model's by simple tree matching. Texts of the model
that most different pages repeat are template, what varies is content. Of the varying parts, those
that name themselves as menus, adverts, comments and the like are not the article.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.corpus import prepare_workers, read_corpus
from staylens.llm.page_tree import ARTICLE, Node, align, leaves, parse_page
from staylens.session import materialize

#: A text is template if at least this share of the different pages of a host repeat it.
TEMPLATE_SHARE = 0.6
#: A host needs so many different pages before any text of it counts as template.
LEAST_PAGES = 4


@lru_cache(maxsize=128)
def _model(html: str) -> tuple[Node, dict[int, int]]:
    """A model page's tree, and the number of each of its texts."""
    tree = parse_page(html)
    return tree, {id(leaf): i for i, leaf in enumerate(leaves(tree))}


def repeated_texts(page: Node, model: str) -> dict[int, int]:
    """The texts of ``page`` that stand in the same place of the model page: their ids, and their
    numbers in the model."""
    tree, numbers = _model(model)
    return {id(a): numbers[id(b)] for a, b in align(page, tree) if a.text == b.text}


def _parts(node: Node, wanted: str | None, inside: bool) -> list[Node]:
    """The texts below ``node`` outside other parts of the page, and inside ``wanted`` elements if given."""
    if node.other:
        return []
    if not node.tag:
        return [node] if inside else []
    inside = inside or node.tag == wanted
    return [leaf for child in node.children for leaf in _parts(child, wanted, inside)]


def main_text(html: str, model: str | None, template: frozenset[int] = frozenset()) -> str:
    """The article of a page: its blocks joined by a space. ``template`` numbers texts of ``model``."""
    page = parse_page(html)
    repeated = repeated_texts(page, model) if template else {}
    for wanted in (ARTICLE, "main", None):
        blocks = [leaf.text for leaf in _parts(page, wanted, wanted is None) if repeated.get(id(leaf)) not in template]
        if blocks:
            return " ".join(blocks)
    return ""


def _with_host(pages: DataFrame) -> DataFrame:
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), F.when(host != "", host).alias("host"))


def model_pages(pages: DataFrame) -> DataFrame:
    """For each host its shortest page among those with the most common set of elements."""
    shape = F.xxhash64(F.array_sort(F.array_distinct(F.regexp_extract_all("html", F.lit("<([A-Za-z][A-Za-z0-9]*)"), F.lit(1)))))
    short = F.min(F.struct(F.length("html").alias("size"), F.xxhash64("html").alias("key")))
    shapes = pages.where("host IS NOT NULL").groupBy("host", shape.alias("shape")).agg(F.count(F.lit(1)).alias("n"), short.alias("page"))
    chosen = materialize(shapes.groupBy("host").agg(F.max_by("page", F.struct("n", "shape")).alias("page")).select("host", "page.key"), "model-keys")
    keyed = pages.select("host", "html", F.xxhash64("html").alias("key"))
    return materialize(keyed.join(chosen, ["host", "key"]).groupBy("host").agg(F.min("html").alias("model")), "model-pages")


def learn_templates(pages: DataFrame, share: float = TEMPLATE_SHARE, least: int = LEAST_PAGES) -> DataFrame:
    """host, model (a page) and template (the numbers of the model's texts that are template).

    Pages that differ from the model in the same way, such as copies of one article, count once.
    """
    models = model_pages(pages)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, rests, same = [], [], []
            for host, html, model in zip(*(batch[c] for c in ("host", "html", "model"))):
                page = parse_page(html.as_py())
                repeated = repeated_texts(page, model.as_py())
                own = "\n".join(leaf.text for leaf in leaves(page) if id(leaf) not in repeated)
                hosts.append(host.as_py())
                rests.append(hashlib.blake2b(own.encode("utf-8", "replace"), digest_size=8).digest())
                same.append([-1, *sorted(repeated.values())])  # -1 counts the page itself
            yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(rests, pa.binary()), pa.array(same, pa.list_(pa.int32()))], names=["host", "rest", "same"])

    compared = pages.join(models, "host").select("host", "html", "model").mapInArrow(compare, "host string, rest binary, same array<int>")
    different = compared.groupBy("host", "rest").agg(F.min("same").alias("same"))
    counts = different.select("host", F.explode("same").alias("at")).groupBy("host", "at").count()
    counts = counts.groupBy("host").agg(F.max(F.when(F.col("at") == -1, F.col("count"))).alias("pages"), F.collect_list(F.struct("at", "count")).alias("counts"))
    often = F.filter("counts", lambda c: (c["at"] >= 0) & (c["count"] >= share * F.col("pages")) & (F.col("pages") >= least))
    return materialize(models.join(counts.select("host", F.transform(often, lambda c: c["at"]).alias("template")), "host"), "page-templates")


def extract_articles(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page.

    Character references are decoded, white space within a block becomes one space, and blocks are
    joined by one space in page order. A page without html or without an article has an empty text. Pages
    without a host in their url, and of hosts with few different pages, have no template; only what
    names itself as another part is left out. Repeated rows each get a row.
    """
    prepare_workers(pages.sparkSession)
    placed = _with_host(pages)
    templates = learn_templates(placed)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py(), model.as_py(), frozenset(template.as_py() or ()))
                     for html, model, template in zip(batch["html"], batch["model"], batch["template"])]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    # A host without template texts needs no comparison.
    known = templates.where(F.size("template") > 0)
    found = placed.join(known, "host", "left").select("page_id", "url", "html", "model", "template").mapInArrow(
        extract, f"page_id {dict(placed.dtypes)['page_id']}, url string, text string")
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page in the corpus."""
    return extract_articles(read_corpus(spark, data_dir, "pages"))
