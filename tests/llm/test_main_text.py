"""Articles of made-up pages, and tree matching against a search through all alignments."""

import random
from itertools import combinations

from staylens.llm.main_text import extract_articles, main_text
from staylens.llm.page_tree import Node, align, leaves, parse_page, similarity

SCHEMA = "page_id long, url string, html string, text string"


def random_tree(rng: random.Random, depth: int) -> Node:
    node = Node(rng.choice("ab") if depth else "")
    node.text = "" if depth else rng.choice("xyz")
    node.children = [random_tree(rng, rng.choice((0, depth - 1))) for _ in range(rng.randrange(4))] if depth else []
    return node


def best_score(a: Node, b: Node) -> int:
    if a.tag != b.tag:
        return 0
    if not a.tag:
        return 1 + (a.text == b.text)
    return 1 + max(
        sum(best_score(a.children[i], b.children[j]) for i, j in zip(left, right))
        for size in range(min(len(a.children), len(b.children)) + 1)
        for left in combinations(range(len(a.children)), size) for right in combinations(range(len(b.children)), size))


def test_tree_matching_equals_the_best_of_all_alignments():
    rng = random.Random(2)
    for _ in range(300):
        a, b = random_tree(rng, 3), random_tree(rng, 3)
        assert similarity(a, b) == best_score(a, b)
        pairs = align(a, b) if a.tag == b.tag else []
        assert all(x in leaves(a) and y in leaves(b) for x, y in pairs)


def test_template_texts_go_and_varying_ones_stay(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    pages, articles = [], {}
    for i in range(30):
        blocks = [" ".join(word() for _ in range(rng.randrange(1, 20))) for _ in range(rng.randrange(1, 9))]
        articles[i] = " ".join(blocks + [f"it's & <{i}>"])
        body = "".join(f"<p>{b.replace(' ', '  ', 1)}" for b in blocks) + "<p>it&#39;s &amp; &lt;<b>" + f"{i}</b>&gt;</p>"
        pages.append((i, f"https://News.example.org/{i}", f"<html><head><title>x</title></head><body><div>Daily Paper</div><div><p>Read this first</p>{body}<p>All rights reserved</div><div>Call us<br>now</div>"
                      f"<div class='reader-comments'><p>{word()}</p></div><script>var p = '<p>{i}</p>'</script></body></html>", "old"))
    pages += [(100 + i, "https://news.example.org/copy", pages[0][2], "old") for i in range(60)]  # copies of one article are no template
    found = {r.page_id: r for r in extract_articles(spark.createDataFrame(pages, SCHEMA)).collect()}
    assert {i: found[i].text for i in range(30)} == articles
    assert found[120].text == articles[0] and found[120].n_chars == len(articles[0])


def test_marked_parts_are_left_out():
    page = """<!DOCTYPE html><body class="has-sidebar"><header><h1>Site</h1></header><nav><ul><li>A<li>B</ul></nav><main><article><header><h1>Title</h1></header>
      <p>One <b>bold<br><p>Two&nbsp;words</b> here.<aside>More</aside><div class="ad-slot">Buy</div><form><p>Mail</p></form><table><tr><td>c1<td>c2</table><!-- no -->
      <section id="comments"><article>First!</article></section></article><div>Next story</div></main><footer>End</footer>"""
    assert main_text(page, None) == "Title One bold Two words here. c1 c2"
    assert main_text("<main>Only<div>main</div></main><div>rest</div>", None) == "Only main"


def test_odd_pages(spark):
    deep = "<div>" * 5000 + "deep" + "</div>" * 5000
    long = "<article>" + "<p>word</p>" * 20_000 + "</article>"
    odd = [(1, None, None), (2, "", ""), (3, "no url", "plain text"), (4, "http://a.example/1", deep), (None, "http://a.example/1", long), (6, "http://a.example/2", "<p>cut <a hre"),
           (6, "http://a.example/2", "<p>cut <a hre"), (7, "http://a.example/3", "a < b &amp &unknown; </p></div> c<"), (8, "http://a.example/4", "<script>never ended <p>x")]
    rows = extract_articles(spark.createDataFrame([(*r, None) for r in odd], SCHEMA)).collect()
    assert sorted((str(r.page_id), r.text if len(r.text) < 99 else len(r.text)) for r in rows) == sorted([
        ("1", ""), ("2", ""), ("3", "plain text"), ("4", "deep"), ("None", 99_999), ("6", "cut"), ("6", "cut"), ("7", "a < b & &unknown; c<"), ("8", "")])
    assert extract_articles(spark.createDataFrame([], SCHEMA)).count() == 0
    assert [leaf.text for leaf in leaves(parse_page("<ul><li>a<ul><li>b</ul><li>c</ul>"))] == ["a", "b", "c"]
