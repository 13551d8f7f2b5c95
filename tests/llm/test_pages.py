import pytest

from salecast.llm.pages import extract_pages, main_text

LONG = "Words that tell a story go on for a while, as they do in every article worth its name. "


def page(body):
    return f"<!DOCTYPE html><html><head><title>Not text</title><style>p{{x:1}}</style></head><body>{body}</body></html>"


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("   ", ""), ("<p>", ""),
    (page("<nav><a href=x>Home</a> <a href=y>Shop</a></nav><article><h1>A &amp; B</h1><p>One<br>two\n  <b>th</b>ree."
          f"<p>{LONG}</article><footer>&copy; Somebody</footer>"), f"A & B One two three. {LONG.strip()}"),
    (page(f"<div id='cookie-notice'>{LONG}</div><div class=ad>{LONG}</div><main><p>{LONG}</p><p>Yes.</p>"
          f"<form><label>Mail</label><input></form><script>var t='</p><p>no';</script></main>"
          f"<div class='comments'><p>{LONG * 3}</p></div>"), f"{LONG.strip()} Yes."),
    (page(f"<ul><li><a href=a>One</a><li><a href=b>Two</a></ul><h2>Plain old page</h2><p>{LONG * 3}</p><p>{LONG * 2}</p>"
          "<p><a href=c>More</a> <a href=d>links</a></p>"), " ".join(["Plain old page"] + [(LONG * 5).strip()])),
    ("<article><p>cut off &am", "cut off &am"),
    (page(f"<select>{'<option>Land' * 249}</select><article><p>{LONG}</article>"), LONG.strip()),
    (page(f"<nav><ul>{'<li><a href=x>Home</a>' * 250}</ul></nav><p>{LONG * 3}</p><p>{LONG * 2}</p>"),
     (LONG * 5).strip()),
    (page(f"<div class=comments>{'<p>Nice.' * 250}</div><p>{LONG * 3}</p>"), (LONG * 3).strip()),
    (page(f"<nav>{'<i>' * 250}</nav><p>{LONG * 3}</p>"), (LONG * 3).strip()),
    (page(f"<article><ul><li class=ad>Buy<ul><li>now</ul>here<li>{LONG}</ul></article>"), LONG.strip()),
    ("<article>" + "<div>" * 3000 + f"deep {LONG}", f"deep {LONG.strip()}"),
])
def test_main_text(html, text):
    assert main_text(html) == text


def test_keeps_all_pages_and_other_columns(spark):
    rows = [(1, page(f"<article>{LONG * 20000}</article>"), "clash", 5), (2, None, "", None), (3, "", "", 1)]
    got = {r.page_id: r for r in extract_pages(spark.createDataFrame(
        rows, "page_id long, html string, text string, words int")).collect()}
    assert len(got[1].text) == len(LONG) * 20000 - 1 and got[1].words == 5
    assert got[2].text == got[3].text == ""
    assert extract_pages(spark.createDataFrame([], "page_id long, html string")).count() == 0
