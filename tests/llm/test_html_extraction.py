"""Test main text extraction on synthetic pages with layouts the decision tree was not trained on."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from retailflow.llm import html_extraction
from retailflow.llm.html_blocks import text_blocks
from tests.llm.corpora import random_words

ARTICLE_TEXT = " ".join(
    ["The river rose all night and the town woke to water in its streets."] * 3
)
BOILERPLATE_TEXT = " ".join(
    ["Nobody came to this page for these words, however many they are."] * 3
)
MENU_HTML = "<ul><li><a href=/>Home</a><li><a href=/news>All news</a></ul>"
PAGES = {
    "semantic": f"""<html><head><title>Site</title><style>p {{}}</style></head><body>
        <div class=cookie-notice><p>{BOILERPLATE_TEXT}</p></div><header><h1>Site</h1><nav>{MENU_HTML}</nav></header>
        <main><article><header><h1>Flood</h1><p>By staff</p></header>
        <p>{ARTICLE_TEXT}<script>var end = "</p>";</script></p><aside>{BOILERPLATE_TEXT}</aside><!-- {BOILERPLATE_TEXT} -->
        <div class="ad-slot">{BOILERPLATE_TEXT}</div><p hidden>{BOILERPLATE_TEXT}</p><p>It fell&nbsp;&amp;\n <i>dr</i>ied.
        <section id=comments><article><p>{BOILERPLATE_TEXT}</p></article></section>
        <form><p>{BOILERPLATE_TEXT}</p><button>Send</button></form></article></main>
        <footer>{BOILERPLATE_TEXT}</footer>""",
    "classes": f"""<div class="page has-sidebar"><div id=topMenu>{MENU_HTML}</div><div class=post-body>
        <h2>Flood</h2><div>{ARTICLE_TEXT}</div><div>It fell<br>&#38; dried.</div></div>
        <div class=sidebar><p>{BOILERPLATE_TEXT}</p></div><div>{BOILERPLATE_TEXT}</div></div>""",
    "bare": f"""<div>{MENU_HTML}</div><h1>Flood</h1><p><b>{ARTICLE_TEXT}<p>It fell &amp; dried.</p>
        <div><a href=/a>Imprint</a> | <a href=/b>Privacy</a></div><div>© 2025 The Site</div>""",
    "article only": f"<article><h1>Flood</h1><p>{ARTICLE_TEXT}</p><p>It fell & dried.</p></article>",
}
ARTICLE_HTML = f"<h1>Flood</h1><p>{ARTICLE_TEXT}</p><p>It fell & dried.</p>"
PAGE_TEMPLATE = f"<nav>{MENU_HTML}</nav>%s<aside><p>{BOILERPLATE_TEXT}</p></aside><footer>© 2025 The Site</footer>"
WRAPPER_CLASSES = ("content-sidebar-wrap", "site right-sidebar", "wrapper fixed-header")
for inner, body in {
    "article": f"<article>{ARTICLE_HTML}</article>",
    "text": ARTICLE_HTML,
}.items():
    PAGES |= {
        f"{inner} in {name}": f'<div class="{name}">{PAGE_TEMPLATE % body}</div>'
        for name in WRAPPER_CLASSES
    }
    PAGES[f"{inner} in a form"] = (
        f"<body><form action=/page>{PAGE_TEMPLATE % body}</form></body>"
    )
    PAGES[f"{inner} and unmarked comments"] = PAGE_TEMPLATE % (
        f"{body}<h3>3 comments</h3>"
        + f"<div><b>Ana</b><p>{BOILERPLATE_TEXT}</p></div>" * 3
    )
PAGES |= {
    "comments are open": PAGE_TEMPLATE
    % f'<article class="post comments-open">{ARTICLE_HTML}</article>',
    "teaser as article": PAGE_TEMPLATE
    % f"<div class=content>{ARTICLE_HTML}</div><article><h2>Next</h2><p>{BOILERPLATE_TEXT}</p></article>",
}


@pytest.fixture(scope="module")
def extract(spark):
    labelled_df = html_extraction.build_labelled_blocks(spark)
    default_tree = html_extraction.train_block_tree(labelled_df)

    def extract_texts(pages: list[str | None], **train_kwargs) -> list[str]:
        tree = (
            html_extraction.train_block_tree(labelled_df, **train_kwargs)
            if train_kwargs
            else default_tree
        )
        pages_df = spark.createDataFrame(
            [(html,) for html in pages], "html string"
        ).coalesce(1)
        conflicting_df = pages_df.selectExpr(
            "*", "1 AS text", "1 AS blocks", "NULL AS row"
        )
        return [
            row.text
            for row in html_extraction.with_main_text(conflicting_df, tree).collect()
        ]

    return extract_texts


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_only_article_text(extract, layout):
    assert extract([PAGES[layout]]) == [f"Flood\n{ARTICLE_TEXT}\nIt fell & dried."]


def test_preserves_article_text_with_misleading_attributes_and_unknown_elements(
    extract,
):
    page = (
        PAGE_TEMPLATE
        % f"""<article>{ARTICLE_HTML}
        <section id=side-effects><h2>Side effects</h2><p>{ARTICLE_TEXT}</p></section>
        <section id=discussion><h2>Discussion</h2><p>{ARTICLE_TEXT}</p></section>
        <pre><span class=comment># rise</span>\nlevel += 1</pre>
        <p>A <tool-tip>small</tool-tip> <ruby>川<rt>kawa</rt></ruby> ran by.</p></article>"""
    )
    lines = [
        "Flood",
        ARTICLE_TEXT,
        "It fell & dried.",
        "Side effects",
        ARTICLE_TEXT,
        "Discussion",
        ARTICLE_TEXT,
    ]
    assert extract([page])[0].split("\n") == [
        *lines,
        "# rise level += 1",
        "A small 川kawa ran by.",
    ]


def test_uses_word_count_and_neighbour_features_without_semantic_markup(extract):
    rng, pages, expected = random.Random(1), [], []

    def random_sentence(min_words: int, max_words: int) -> str:
        return " ".join(random_words(rng, rng.randint(min_words, max_words)))

    for _ in range(100):
        paragraphs = [
            random_sentence(30, 90),
            random_sentence(3, 9),
            random_sentence(30, 90),
            random_sentence(30, 90),
        ]
        links = [f"<a href=/>{random_sentence(1, 3)}</a>" for _ in range(6)]
        blocks = [
            random_sentence(1, 3),
            *links[:3],
            *paragraphs,
            *links[3:5],
            random_sentence(3, 9),
            links[5],
        ]
        pages.append(
            "".join(f"<div>{block}</div>" for block in [*blocks, random_sentence(4, 9)])
        )
        expected.append("\n".join(paragraphs))

    def count_exact_matches(**train_kwargs) -> int:
        return sum(map(str.__eq__, extract(pages, **train_kwargs), expected))

    non_neighbour_features = ("words", "link_density", *html_extraction.MARKUP_FEATURES)
    assert (
        count_exact_matches() >= 90
        and count_exact_matches(features=non_neighbour_features) <= 30
    )
    assert count_exact_matches(features=html_extraction.MARKUP_FEATURES) == 0


def test_handles_null_empty_malformed_and_very_long_pages(extract):
    long_page = "<article>" + "<div><p>word" * 20_000
    pages = [
        None,
        "",
        f"<nav>{BOILERPLATE_TEXT}</nav>",
        "<![odd[ <",
        long_page,
        long_page,
    ]
    assert extract(pages) == ["", "", "", "", *["\n".join(["word"] * 20_000)] * 2]
    assert extract([]) == []


HTML_FRAGMENTS = "<p> </p> <a <a|href=x> </a> <li> <![ <!-- --> <br/> <script> <svg/> </ > &# &#xD800; x |"


@given(st.lists(st.sampled_from(HTML_FRAGMENTS.split()), max_size=25))
@settings(max_examples=300, deadline=None, database=None)
def test_arbitrary_markup_yields_trimmed_blocks(fragments):
    for text, word_count, link_density, *_ in text_blocks(
        "".join(fragments).replace("|", " ")
    ):
        assert (
            text.encode().strip()
            and word_count == len(text.split(" "))
            and 0 <= link_density <= 1
        )
