import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.support import to_tuples
from watchpost.llm.html_extraction import extract_main_text
from watchpost.llm.html_outline import Outline

# All pages here are synthetic, and some are deliberately malformed.
FRAGMENTS = [*"< > </ / div p li a nav ' \" = ! -- & ; x script".split(), " "]
BOILERPLATE_TEXT = "Words that do not belong to the article at all. " * 5
PAGE_WITH_BOILERPLATE = f"""<!DOCTYPE html><html><head><title>Site</title><style>p{{}}</style></head>
<body class="single sidebar-left"><header>{BOILERPLATE_TEXT}</header><div id="cookieBar">{BOILERPLATE_TEXT}</div>
<div class="wrap has-sidebar"><div class="x7"><h1>Title</h1>
<p>One &amp; <b>t</b>wo\n <a href="/x?a>b">linked</a><span hidden>no</span> end.<br>Next
<div class="ad-slot">{BOILERPLATE_TEXT}</div><script>var t = "</p><div>";</script><!-- <p>no</p> -->
<p class="notice">{BOILERPLATE_TEXT}<p>1 < 2 &#x1F600;&lt;b&gt;<ul><li>First<li>Second</ul>
<ul><li><a href=a>Up</a><li><a href=b>Back</a><li><a href=c>On</a></ul><form>{BOILERPLATE_TEXT}</form>
<section id="comments"><article>{BOILERPLATE_TEXT}</article></section></div>
<aside>{BOILERPLATE_TEXT}</aside></div><div role="contentinfo">{BOILERPLATE_TEXT}</div></body></html>"""


def extract_page_text(html):
    outline = Outline(html)
    return outline.text(outline.best())


@pytest.mark.parametrize(
    "html, blocks",
    [
        (
            PAGE_WITH_BOILERPLATE,
            ["Title", "One & two linked end. Next", "1 < 2 😀<b>", "First", "Second"],
        ),
        ("<article><p><b>Unclosed<br><p>tags</p></article>stray", ["Unclosed", "tags"]),
        (
            "<form><nav>Menu</nav><main><p>Inside a form</p></main></form>",
            ["Inside a form"],
        ),
        (
            "<article><h2>A</h2><section>Long part</section><div>B</div>",
            ["A", "Long part", "B"],
        ),
        ("<nav>Menu</nav><footer><div>Imprint</div></footer>", []),
        ("just\ttext &#" + "9" * 5000 + ";", ["just text �"]),
    ],
    ids=["furniture", "unclosed", "wrapped", "sections", "no article", "no markup"],
)
def test_extracts_main_text_from_single_page(html, blocks):
    assert extract_page_text(html) == "\n\n".join(blocks)


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_arbitrary_markup_yields_whitespace_normalized_text(fragments):
    assert all(
        block == " ".join(block.split())
        for block in extract_page_text("".join(fragments)).split("\n\n")
    )


@pytest.mark.parametrize(
    "unit", ["<div>x", "<a b='", "<!--", "</i>", "<script ", "<svg><p>x"]
)
def test_pathological_html_is_parsed_in_linear_time(unit):
    start_time = time.process_time()
    extract_page_text(unit * 50_000)
    assert time.process_time() - start_time < 10


def test_per_host_voting_corrects_page_with_long_comment_thread(no_broadcast):
    def build_page(item_id, article, comments):
        return f'<div class="item-{item_id}">{article}</div><div class="talk">{comments}</div>'

    outlier_page = build_page(9, "Short.", BOILERPLATE_TEXT)
    long_text = "word " * 300_000
    rows = [
        (
            i,
            f"https://news.example/{i}",
            build_page(i, BOILERPLATE_TEXT, "Hi"),
            BOILERPLATE_TEXT,
        )
        for i in range(4)
    ]
    rows += [
        (4, "http://me@NEWS.example:80/x", outlier_page, "Short."),
        (5, "https://news.example/other", f"<article>{long_text}</article>", long_text),
        (6, "https://lonely.example/", outlier_page, BOILERPLATE_TEXT),
        (7, None, outlier_page, BOILERPLATE_TEXT),
        (8, "https://news.example/8", None, ""),
        (None, "no address", "", ""),
        rows[0],
    ]
    pages_df = no_broadcast.createDataFrame(
        rows, "page_id long, url string, html string, host string"
    )
    actual = to_tuples(extract_main_text(pages_df), "page_id", "url", "text")
    expected = [(page_id, url, text.strip()) for page_id, url, _, text in rows]
    assert sorted(actual, key=str) == sorted(expected, key=str)
