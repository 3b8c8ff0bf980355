"""Main text of made-up pages."""

from __future__ import annotations

from paylane.llm.main_text import extract_main_text, main_text

FIRST = "The river rose in the night, and by the morning it was over the banks of the old town and in the streets."
SECOND = "No one was hurt, but it will be a long time before the people who live by the water can go back to their homes."
LINKS = '<ul><li><a href="/a">News and views</a></li><li><a href="/b">Sport</a></li></ul>'


def test_furniture_of_a_page_goes():
    page = f"""<!DOCTYPE html><html class="has-sidebar"><head><title>Flood</title><style>p {{}}</style></head><body>
        <header><h1>The Daily</h1>{LINKS}</header><nav>{LINKS}</nav><div class="cookie-notice"><p>{SECOND}</p></div>
        <div class="page sidebar-left"><article><header><h1>Flood</h1></header><p>{FIRST}<p>Rain &amp; wind.<script>if (a < b) document.write("<p>{FIRST}</p>")</script>
        <aside><p>{SECOND}</p></aside><p>{SECOND}</p><div class="adBox ad"><p>{FIRST}</p></div><form><label>Your mail</label><input name=a></form>
        <p>More soon.</p><section id="comments"><article><p>{FIRST} I saw it.</p></article></section></article></div>
        <div class="sidebar"><p>{FIRST}</p></div><footer>&copy; The Daily. {FIRST}</footer></body></html>"""
    assert main_text(page) == "\n\n".join(["Flood", FIRST, "Rain & wind.", SECOND, "More soon."])


def test_blocks_are_judged_without_any_names():
    code = "x17 = compute(alpha, beta, gamma) ; y = transform(x17) ; print(delta, epsilon, zeta) ; return theta"
    page = f"<div>{LINKS}</div><div>Flood</div><div>{FIRST}</div><div>Rain.</div><div>{SECOND}</div><div>{code}</div><div>Imprint</div><div>{LINKS}</div>"
    assert main_text(page) == "\n\n".join(["Flood", FIRST, "Rain.", SECOND])


def test_inline_markup_breaks_and_white_space():
    assert main_text("<p>wa<b>te</b>r\n\t is <i>wet</i><br>and&nbsp;cold &#x41;&lt;b&gt;</p>") == "water is wet and cold A<b>"


def test_broken_pages():
    assert main_text(f"<article><h1>Flood</h1><p><b>{FIRST}<br><p>{SECOND}") == "\n\n".join(["Flood", FIRST, SECOND])
    assert main_text("<p>Short.<script>never closed <p>") == "Short."
    assert main_text("a < b and <!-- open") == "a < b and"
    assert main_text("") == main_text(None) == main_text("<p></p>") == ""
    assert main_text("<p>" + "the water and " * 200_000).count("water") == 200_000


def test_table_keeps_its_columns(spark):
    rows = [(1, "a", f"<p>{FIRST}</p>", "old"), (1, "a", f"<p>{FIRST}</p>", "old"), (2, None, None, "old")]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"))
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted(map(tuple, found.collect()), key=str) == [(1, "a", FIRST, len(FIRST))] * 2 + [(2, None, "", 0)]
    assert extract_main_text(spark.createDataFrame([], "html string")).collect() == []
