"""Main text of small pages made up for the tests."""

from tallyhall.llm.html_text import main_text, page_lines, without_shared_lines

PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p><article>";</script></head><body>
<nav><ul><li><a href="/">Menu</a></li></ul></nav><!-- <p>gone</p> --><div class="ad">Buy</div>
<article><h1>Fish &amp; chips&nbsp;now</h1><p><b>One
 two<br>three<p>Four <a title="a>b">five</a></p><div class="comments"><p>Nice!</p></div><aside>More</aside><form>Mail <input></form><p>Six</p>
</article><div id="cookie-notice">OK?</div><footer>&copy; us</footer>"""


def test_article_without_the_rest():
    assert page_lines(PAGE) == (["Fish & chips now", "One two three", "Four five", "Six"], True)
    assert page_lines("") == ([], False)
    assert page_lines("plain &lt;b&gt; text < 3") == (["plain <b> text < 3"], False)


def test_longest_common_subsequence_goes():
    assert without_shared_lines(list("xabcbay"), list("abcab")) == list("xay") or len(without_shared_lines(list("xabcbay"), list("abcab"))) == 3
    assert without_shared_lines(["a"], []) == ["a"]


def test_unmarked_pages_lose_what_their_neighbours_share(spark):
    body = "<div>Shop name</div><p>{}</p><div>All rights reserved</div>"
    rows = [(k, f"http://a.example/x/{k}?q=/", body.format(f"text {k}"), "x") for k in range(5)]
    rows += [(10, "http://b.example/", body.format("alone"), "x"), (11, None, PAGE, "x"), (12, "u", None, "x"), (None, "u", "", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string").coalesce(1)
    got = {x.id: x.text for x in main_text(pages).collect()}
    assert {k: got[k] for k in range(5)} == {k: f"text {k}" for k in range(5)}
    assert got[10] == "Shop name\nalone\nAll rights reserved"
    assert got[11].startswith("Fish") and got[12] == got[None] == ""
    assert main_text(pages.limit(0)).count() == 0


def test_copies_of_unmarked_pages_keep_their_text(spark):
    def page(*paragraphs):
        return "<div>Shop name</div>" + "".join(f"<p>{x}</p>" for x in paragraphs) + "<div>All rights reserved</div>"

    def story(name, changed=None):
        return [f"Paragraph {k} of {name}, long enough to count as running text and {'changed' if k == changed else 'told'} here." for k in range(5)]

    urls = ["http://a.example/b", "http://a.example/b", "https://a.example/b", "http://a.example/b?utm_source=x&utm_medium=y", "http://a.example/copy"]
    rows = [(k, url, page("short text")) for k, url in enumerate(urls)]
    near = {10 + k: story("one", k % 5) for k in range(30)}
    rows += [(k, f"http://a.example/c/{k}", page(*text)) for k, text in near.items()]
    rows += [(50, "http://a.example/d?id=1", page("first")), (51, "http://a.example/d?id=2", page("second"))]
    rows += [(60 + k, f"http://only.example/{k}", page(*story("two", k))) for k in range(2)]
    rows += [(70, "http://blog.example/", page(*story("three"), *story("four"), *story("five"))), (71, "http://blog.example/4", page(*story("four")))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    got = {x.id: x.text for x in main_text(pages).collect()}
    assert [got[k] for k in range(5)] == ["short text"] * 5
    assert {k: got[k].split("\n") for k in near} == near
    assert (got[50], got[51]) == ("first", "second")
    assert got[60].split("\n") == ["Shop name", *story("two", 0), "All rights reserved"]
    assert set(story("four")) < set(got[71].split("\n"))


def test_neighbours_are_found_across_partitions(spark):
    story = "".join(f"<p>Paragraph {k} of a story that is long enough to count as running text.</p>" for k in range(5))
    texts = ["first", *[f"{story}<p>copy {k}</p>" for k in range(12)], "last"]
    rows = [(k, f"http://a.example/{k:02}", f"<div>Shop name</div><p>{x}</p><div>All rights reserved</div>") for k, x in enumerate(texts)]
    rows += [(20 + k, f"http://b.example/{k}", f"<div>Menu</div><p>text {k}</p>") for k in range(2)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    changed = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    before = {k: spark.conf.get(k) for k in changed}
    try:
        for k, value in changed.items():
            spark.conf.set(k, value)
        got = {x.id: x.text for x in main_text(pages).collect()}
    finally:
        for k, value in before.items():
            spark.conf.set(k, value)
    assert len(got) == len(rows)
    assert (got[0], got[13], got[20], got[21]) == ("first", "last", "text 0", "text 1")
    for k in range(12):
        assert got[k + 1].startswith("Paragraph 0") and got[k + 1].endswith(f"copy {k}") and got[k + 1].count("\n") == 5


def test_pages_with_an_article_lose_the_menu_that_it_repeats(spark):
    licence = "All texts may be copied."
    body = "<nav>Home</nav><article><div>Home</div><p>{}</p><p>" + licence + "</p><p>Home</p></article><footer>{}</footer>"
    rows = [(k, f"http://a.example/{k}", body.format(f"text {k}", f"page {k}")) for k in range(3)] * 2
    rows += [(10, "http://b.example/", body.format("alone", "")), (11, "http://c.example/1", body.format("one", licence)), (None, "http://c.example/2", body.format("two", ""))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = sorted((x.id or 0, x.text) for x in main_text(pages).collect())
    assert got == sorted(
        [(k, f"text {k}\n{licence}") for k in range(3)] * 2
        + [(10, f"Home\nalone\n{licence}\nHome"), (11, f"one\n{licence}"), (0, f"two\n{licence}")]
    )
