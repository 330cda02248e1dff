"""Main texts of small invented pages."""

import numpy as np
import pytest

from valora.llm import page_text

MENU = "<div class='x1'><a href='/'>Home</a> <a href='/b'>About us</a> <a href='/c'>Contact and imprint</a> Call now</div>"


def texts(spark, rows):
    df = spark.createDataFrame([(*row, "mine") for row in rows], "page_id BIGINT, url STRING, html STRING, text STRING").repartition(3)
    return {row.page_id: row.text for row in page_text.extract(df).collect()}


def test_recurring_blocks_go_and_unique_ones_stay(spark):
    # Nothing in this markup tells what the article is.
    rows = [(i, f"https://a.example/{i}", f"{MENU}<div>Report {i} of {i * 7} pages on unusual matters{i}</div><div>Short{i}</div>") for i in range(6)]
    rows += [(10, "https://b.example/", MENU + "<div>Alone on its host</div>")]
    found = texts(spark, rows)
    assert [found[i] for i in range(6)] == [f"Report {i} of {i * 7} pages on unusual matters{i}\n\nShort{i}" for i in range(6)]
    assert found[10] == "Home About us Contact and imprint Call now\n\nAlone on its host"


def test_copies_of_an_article_stay(spark):
    rows = [(i, "https://a.example/x", f"<nav>Menu {i}</nav><article><p>The very same words on each of these pages</p></article>") for i in range(5)]
    assert set(texts(spark, rows).values()) == {"The very same words on each of these pages"}


@pytest.mark.parametrize("html, text", [
    ("<article><h1>A &amp; B&nbsp;&lt;c&gt;</h1><p>one\n\t two<br>three <b>fo</b>ur<p>five</article><footer>six</footer>", "A & B <c>\n\none two three four\n\nfive"),
    ('<body class="has-sidebar"><main><script>var t="</p>";</script><p>kept</p><section class="user-comments"><p>said</p></section></main>', "kept"),
    ('<header><h1>Site</h1></header><article><header><h1>Title</h1></header>text<aside>more</aside><form>Name</form> end</article>', "Title\n\ntext\n\nend"),
    ("<p>a <span class=ad>buy</span> b<!-- <p>no</p> --><p title='x > y'>c", "a b\n\nc"),
    ("<ul><li class=ad>buy<li>kept</ul>1 < 2 & 3", "kept\n\n1 < 2 & 3"),
    ("<nav>never closed <b>bold", ""), ("<!-- open", ""), ("", ""), (None, ""), ("plain", "plain"),
])
def test_markup(spark, html, text):
    assert texts(spark, [(1, None, html)]) == {1: text}


def test_recurring_strings_equal_brute_force():
    rng = np.random.default_rng(3)
    streams = [[str(w) for w in rng.integers(0, 3, rng.integers(0, 40))] for _ in range(12)]
    pages = np.array([0, 0, *range(1, 11)])
    holds: dict[tuple, set] = {}
    for page, stream in zip(pages.tolist(), streams):
        for at in range(len(stream) - page_text.RUN + 1):
            holds.setdefault(tuple(stream[at : at + page_text.RUN]), set()).add(page)
    for stream, covered in zip(streams, page_text.recurring(streams, pages)):
        wanted = np.zeros(len(stream), bool)
        for at in range(len(stream) - page_text.RUN + 1):
            if len(holds[tuple(stream[at : at + page_text.RUN])]) > 1:
                wanted[at : at + page_text.RUN] = True
        assert covered.tolist() == wanted.tolist()


def test_the_size_of_a_group_changes_nothing(spark, monkeypatch):
    # Pages share a line in pairs, all have the menu, and some rows repeat a page.
    rows = [(i, f"https://a.example/{i}", f"{MENU}<div>line of words for pair{i // 2} only</div><div>unique{i} text</div>") for i in range(120)]
    rows += [(200 + i, f"https://a.example/again{i}", "<div>one page that was stored many times over</div>") for i in range(40)]
    df = spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING").repartition(3)
    together = sorted(map(tuple, page_text.extract(df).collect()))
    assert [row[2:] for row in together[:2]] == [("unique0 text", 14), ("unique1 text", 14)]
    assert together[-1][2:] == ("one page that was stored many times over", 0)
    monkeypatch.setattr(page_text, "GROUP_PAGES", 10)
    assert sorted(map(tuple, page_text.extract(df).collect())) == together


def test_large_hosts_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(page_text, "GROUP_PAGES", 20)
    found = texts(spark, [(i, "https://a.example/x", f"{MENU}<div>unique{i} text</div>") for i in range(200)])
    assert found == {i: f"unique{i} text" for i in range(200)}
    assert texts(spark, [(1, "u", "x")]) == {1: "x"}
    assert page_text.extract(spark.createDataFrame([], "page_id BIGINT, url STRING, html STRING")).count() == 0
