"""Tests for main content extraction, using synthetic HTML pages with known article text."""

from groundstop.llm.html_extraction import extract_articles
from tests.llm import texts
from tests.support import assert_rows_equal, get_physical_plan

PAGES_SCHEMA = "page_id long, url string, html string"
A, B, C, OTHER = (texts.generate_prose(seed, 30) + "." for seed in range(4))
LINKS = "".join(f'<li><a href="/{word}">{word}</a>' for word in texts.words(9, 12))
HEAD = '<head><title>Site</title><style>p{}</style><script>var t = "</p><p>no";</script></head>'

CASES = [
    (
        f"""<!DOCTYPE html><html>{HEAD}<body class="has-sidebar"><header><h1>Site</h1></header>
        <nav><ul>{LINKS}</ul></nav><div id="cookieNotice"><p>{OTHER}</p></div>
        <main><article><header><h1>Title</h1></header><p>{A}<p>Yes.
        <div class="ad-slot">{OTHER}</div><h2 id="related-work">More</h2><ul><li>one<li>two</ul><blockquote><p>Hm</p>
        </blockquote><table><tr><td>1<td>2</table><p>{B}</p>
        <section class="comments"><h3>Replies</h3><article><p>{OTHER}
        {OTHER}</p></article></section><form><p>{OTHER}</p></form></article></main><aside><p>{OTHER}</p></aside>
        <footer>{OTHER}</footer></body></html>""",
        ["Title", A, "Yes.", "More", "one", "two", "Hm", "1", "2", B],
    ),
    (
        f"""<body><div class="x1"><ul>{LINKS}</ul></div><div class="y">Big sale, today!</div>
        <div class="z"><h1>Title</h1><div class="t"><p>{A}</p><p>Short</p><ul><li>item</li></ul><p>{B}</p>
        <div class="q">Buy now</div><p>{C}</p></div></div><div class="u"><p>(c) Somebody, somewhere.</p></div>""",
        ["Title", A, "Short", "item", B, C],
    ),
    (
        f"""<div class="menu-closed"><div class="k"><p>{OTHER}</p></div><div class="m"><div class="n"><h1>Title</h1>
        <p>{A}</p><p>{B}</p><p>{C}</p></div><div class="o">{f'<div class="e"><p>{OTHER}</p></div>' * 4}</div></div>""",
        ["Title", A, B, C],
    ),
    (
        f"<table><tr><td class=l><ul>{LINKS}</ul><td class=r>{A}<br><br>{B}<br>{C}</table><p>Imprint",
        [A, f"{B} {C}"],
    ),
    (
        f'<div class="ad">{OTHER}</div><article><h1>Hi</h1><p><b>Hi<br><p>x</article><footer>{OTHER}',
        ["Hi", "Hi", "x"],
    ),
    (
        f'<header><h1>Site</h1></header><div id="sidebar-wrap"><p>{A}</p><p>{B}</p><nav>{LINKS}</nav></div>',
        [A, B],
    ),
    (
        f"<form id=page><div><p>{A}</p><p>{B}</p></div><footer>{OTHER}</footer></form>",
        [A, B],
    ),
    (
        f'<div class="with-sidebar"><article><p>{A}</p></article><div class="sidebar">{OTHER}</div></div><p>Top',
        [A],
    ),
    (
        '<p> A&amp;B &lt;b&gt;\t caf&eacute;&#33;\n&#x1F600; un<i>split</i> <a href="/">link</a><!-- no --> 1 < 2'
        '<span hidden>no</span><span class="ad">no</span><script>no</script> &nope; </p>',
        ["A&B <b> café! 😀 unsplit link 1 < 2 &nope;"],
    ),
    (
        f"<![if odd]><![oops]></div></span><p>{A}</p><p>{B} AT&T<a href='cut",
        [A, f"{B} AT&T"],
    ),
    ("<div>" * 20_000 + A, [A]),
    (f"<article>{f'<p>{A}</p>' * 10_000}<p>End</p></article>", [A] * 10_000 + ["End"]),
    ("plain   text", ["plain text"]),
    (f"<html>{HEAD}<nav><ul>{LINKS}</ul></nav>", []),
    (
        f'<div class="ad">{OTHER}</div><article><h1></h1><p></p></article><footer>{OTHER}</footer>',
        [],
    ),
    ("", []),
    (None, []),
]


def test_extracts_only_article_text(spark):
    pages_df = texts.create_df(
        spark, [(n, None, html) for n, (html, _) in enumerate(CASES)], PAGES_SCHEMA
    )
    for row in extract_articles(pages_df).collect():
        expected = "\n".join(CASES[row.page_id][1])
        assert (row.page_id, row.text, row.n_chars) == (
            row.page_id,
            expected,
            len(expected),
        )


def test_returns_one_row_per_input_row_without_shuffle(spark):
    pages_df = texts.create_df(
        spark, [(None, "u", "<p>é"), (1, None, "<p>b"), (1, None, "<p>b")], PAGES_SCHEMA
    )
    articles_df = extract_articles(
        texts.with_conflicting_columns(pages_df).selectExpr(
            "*", "1 AS text", "2 AS n_chars"
        )
    )
    assert_rows_equal(
        articles_df, [(None, "u", "é", 1), (1, None, "b", 1), (1, None, "b", 1)]
    )
    assert "Exchange" not in get_physical_plan(articles_df)
