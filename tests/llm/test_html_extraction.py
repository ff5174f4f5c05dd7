import random
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fleetvitals.llm.html_extraction import extract_main_text, extract_article_text
from tests.llm.corpus import generate_text
from tests.support import values

# All pages, including their notices, ads and reader comments, are synthetic test data.
RNG = random.Random(1)
TITLE = "A title without a full stop"
PARAGRAPHS = [generate_text(RNG, num_words) for num_words in (60, 3, 45, 80, 25)]
ARTICLE = " ".join([TITLE, *PARAGRAPHS])
BODY = "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
PARTS = {
    "title": TITLE,
    "body": BODY,
    "opening": "".join(f"<p>{text}</p>" for text in PARAGRAPHS[:2]),
    "rest": "".join(f"<p>{text}</p>" for text in PARAGRAPHS[2:]),
    "wrapped": "".join(f"<div class=w><p>{text}</p></div>" for text in PARAGRAPHS),
    "bare": "".join(f"<div>{text}</div>" for text in PARAGRAPHS),
    "broken": "<br><br>".join(PARAGRAPHS),
    "unclosed": "".join(f"<P><b>{text}" for text in PARAGRAPHS),
    "menu": "<ul>"
    + "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(8))
    + "</ul>",
    "advert": "Buy two, pay for one!",
    "notice": "We use cookies, as everyone does. By staying here, you agree.",
    "teaser": f"<h3>About us</h3><p>{generate_text(RNG, 25)}</p>",
    "listed_replies": "".join(
        f"<li><b>Reader {n}</b><p>{generate_text(RNG, 40)}" for n in range(25)
    ),
    "flat_replies": "".join(f"<p>{generate_text(RNG, 60)}</p>" for _ in range(12)),
    "article_replies": "".join(
        f"<article><b>Reader {n}</b><p>{generate_text(RNG, 90)}</p></article>"
        for n in range(6)
    ),
    "replies": "".join(
        f"<div class=r><div>Reader {n}</div><p>{generate_text(RNG, 40)}</p></div>"
        for n in range(25)
    ),
}
LAYOUTS = {
    "semantic": """<header><h1><a href="/">Site</a></h1><nav>{menu}</nav></header><main><article><header>
        <h1>{title}</h1><p>By someone, today.</p></header>{body}<div class="ad-slot">{advert}</div>
        <footer>Filed under things.</footer></article><section id="comments">{replies}</section></main>
        <aside>{teaser}</aside><form><p>{notice}</p><button>Agree</button></form><footer>{notice}</footer>""",
    "named_boxes": """<div class="cookieBanner">{notice}</div><div id="menu">{menu}</div>
        <div class="page has-sidebar"><div class="post tag-cookies"><h1>{title}</h1>{body}</div>
        <div class="comment-list">{replies}</div><div class="sidebar">{teaser}</div></div>""",
    "meaningless_classes": """<div class=a>{menu}</div><div class=b>{notice}</div><div class=c><div class=x3ad9f>
        <h1>{title}</h1>{body}<div class=e>{advert}</div></div><div class=f>{replies}</div></div>
        <div class=g>{teaser}</div>""",
    "no_classes": """<div>{menu}</div><div><div><h1>{title}</h1>{body}</div><div>{teaser}</div></div>
        <div><p>{notice}</p></div>""",
    "title_in_its_own_box": """<div>{menu}</div><div class=p><div class=t><h1>{title}</h1></div>
        <div class=b>{wrapped}</div></div><div class=s>{teaser}</div>""",
    "split_in_boxes": "<div><h1>{title}</h1><div>{opening}</div><div>{rest}</div></div><div>{teaser}</div>",
    "replies_in_a_list": "<div role=main><h1>{title}</h1>{body}<ol>{listed_replies}</ol></div><p>{notice}",
    "replies_in_the_article": "<article><h1>{title}</h1>{body}<div><h3>Yours</h3>{replies}</div></article>",
    "text_in_divs": "<div class=m>{menu}</div><div class=c><h1>{title}</h1>{bare}</div><div class=n>{notice}</div>",
    "table": """<table><tr><td>{menu}<td><h1>{title}</h1>{broken}<td>{teaser}<tr><td colspan=3>{notice}</table>""",
    "inside_a_form": "<form><div class=nav>{menu}</div><div><h1>{title}</h1>{body}</div></form>",
    "replies_as_articles": "<div><div><h1>{title}</h1>{body}</div><section>{article_replies}</section></div>",
    "title_above_the_article": "<div><h1>{title}</h1></div><article>{body}</article><div>{teaser}</div>",
    "replies_under_a_heading": """<main><h1>{title}</h1><section>{body}</section>
        <section><div><h2>12 Comments</h2></div>{flat_replies}</section></main>""",
    "replies_before_the_text": """<h1>{title}</h1><div><div><h3>3 replies</h3>{flat_replies}</div>
        <div>{body}</div></div>""",
    "custom_elements": """<site-header>{notice}</site-header><app-story><h1>{title}</h1>{body}</app-story>
        <app-comments>{flat_replies}</app-comments>""",
    "microdata": "<div><h1>{title}</h1>{body}<div itemprop=comment>{flat_replies}</div></div>",
    "accessible_labels": "<h1>{title}</h1><div>{body}</div><div aria-label=Comments>{flat_replies}</div>",
    "inline_adverts": "<article><h1>{title}</h1>{opening}<ins class=adsbygoogle>{advert}</ins>{rest}</article>",
    "unclosed_tags": "<nav>{menu}</nav><ARTICLE><h1>{title}{unclosed}</article><div>{notice}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = "<!DOCTYPE html><html><head><title>Site</title><style>p{}</style><script>a='</p><p>x.'</script><body>"
    assert extract_article_text(head + LAYOUTS[layout].format(**PARTS)) == ARTICLE


def test_keeps_headings_lists_quotes_and_tables_within_article():
    inner_html = "<h2>Part</h2><ul><li>one<li>two</ul><blockquote><p>So</blockquote>"
    inner_html += "<table><tr><td>1<td>2</table><div class=code><pre>x  y</pre></div>"
    html = f"<div>{PARTS['menu']}</div><div>{BODY}{inner_html}<p><a href=/more>Read more</a></p></div>"
    assert extract_article_text(html) == " ".join(
        [*PARAGRAPHS, "Part one two So 1 2 x y"]
    )


def test_keeps_content_that_resembles_boilerplate():
    inner_html = (
        "<section><h2>Comments</h2><pre><span class=comment># x</span></pre></section>"
    )
    inner_html += (
        "<p><local-time>Noon</local-time>, <span class=address>here</span>.</p>"
    )
    assert extract_article_text(f"<article>{BODY}{inner_html}</article>") == " ".join(
        [*PARAGRAPHS, "Comments # x Noon, here."]
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> Fish\n&amp;\t<i>chi</i>ps,&nbsp;&#8364;3&#x21;<br>a &lt;b&gt; </p>",
            "Fish & chips, €3! a <b>",
        ),
        ("<p title='a > b'>1 < 2<!-- <p>no</p> --> holds", "1 < 2 holds"),
        (
            "<p>sho<span hidden><span>a</span>b</span>wn<svg><text>c</text></svg></p><p style='display: none'>d",
            "shown",
        ),
        (
            "<nav><a href=/>Home</a></nav><article></article><footer>All ours, always.</footer>",
            "",
        ),
        (
            f"<div>{PARTS['notice']}</div><article><h1>Hi</h1><p>Hi</p></article>",
            "Hi Hi",
        ),
        ("plain text", "plain text"),
        ("<p>a&#" + "9" * 5000 + ";", "a\N{REPLACEMENT CHARACTER}"),
    ],
    ids=[
        "references",
        "stray_brackets",
        "hidden",
        "no_article",
        "tiny_article",
        "no_markup",
        "overlong_reference",
    ],
)
def test_extracts_text_from_small_pages(html, text):
    assert extract_article_text(html) == text


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"'& .x",
                "<p>",
                "</div>",
                "<div>",
                "<h1>",
                "<article>",
                "<a href>",
                "<svg>",
            ]
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = extract_article_text("".join(fragments))
    assert text == " ".join(text.split())


@pytest.mark.parametrize(
    "unit", ["<div>x. ", "<a b='", "<!--", "</p>", "<article><p>x</p>", "<div class=a1"]
)
def test_parses_pathological_markup_in_linear_time(unit):
    start_time = time.process_time()
    extract_article_text(unit * 30_000)
    assert time.process_time() - start_time < 10


def test_handles_edge_case_rows(pages):
    long_text = generate_text(RNG, 200_000)
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "<p>Hi.</p>"),
        *[(3, "v", f"<p>{long_text}")] * 2,
    ]
    expected = [
        (None, "u", "Hi."),
        (1, None, ""),
        (2, "u", ""),
        (3, "v", long_text),
        (3, "v", long_text),
    ]
    assert values(extract_main_text(pages(rows))) == expected
    assert extract_main_text(pages([])).isEmpty()
