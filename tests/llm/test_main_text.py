"""Tests for main text extraction across HTML page layouts. All pages are synthetic."""

import html
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from hitmill.llm import main_text as extraction
from hitmill.llm import queries
from hitmill.llm.main_text import main_text
from tests.llm.support import (
    apply_to_texts,
    make_documents,
    generate_sentences,
    with_conflicting_columns,
)
from tests.support import read_stored_rows

A, B, C = (generate_sentences(seed, 45) for seed in range(3))
ASIDE = generate_sentences(9, 18)
STORY = f"<p>{A}</p><p>Short.</p><h2>Next</h2><ul><li>one<li>two</ul><p>{B}<p>{C}"
STORY_LINES = [A, "Short.", "Next", "one", "two", B, C]
MENU = "<ul>" + '<li><a href="/">A page, to visit.</a></li>' * 30 + "</ul>"
COMMENTS = "".join(
    f'<div class="c"><div class="w">Someone</div><p>{generate_sentences(n, 27)}</p></div>'
    for n in range(10, 18)
)

LAYOUTS = {
    "semantic tags": f"<header><h1>Site</h1>{ASIDE}</header><nav>{MENU}</nav>"
    f"<main><article><header><h1>Title</h1></header>{STORY}<aside>{ASIDE}</aside></article>"
    f"<section id=comments><article>{A * 5}</article></section></main><footer>{ASIDE}",
    "nameless boxes": f'<div class="a">{MENU}</div><div class="b">{ASIDE}</div>'
    f'<div class="d"><h1>Title</h1>{STORY}</div>'
    f'<div class="e">{COMMENTS}</div><div class="f"><p>{ASIDE}</p></div>',
    "a table": f'<table><tr><td class="a">{MENU}<p>{ASIDE}<td class="b"><h1>Title</h1>{STORY}<tr><td>{ASIDE}</table>',
    "a headline apart": f'<div class="t"><h1>Title</h1></div><div class="b">{STORY}</div><div class="f">{ASIDE}</div>',
    "misleading wrappers": '<form><div class="page sidebar-left">'
    f'<div class="post tag-cookies"><h1>Title</h1>{STORY}</div>'
    f'<div class="cookieNotice">{A}</div></div></form>',
    "nameless comments within": f"<article><h1>Title</h1>{STORY}<div>{COMMENTS}</div></article>",
    "a header of the post": '<div class="m"><header class="entry-header"><h1 id="social-life">Title</h1></header>'
    f'<div class="b">{STORY}</div><div class="x">{ASIDE}</div></div>',
    "adverts within": f'<article><h1>Title</h1><div class="ad-slot"><p>{ASIDE}</div><div class="x">{STORY}</div>{MENU}'
    f'<form><label>Name</label><p>{ASIDE}</form><p hidden>{A}</p><div style="display: none">{B}</div></article>',
    **{
        f"a body named {name}": f'<article><h1>Title</h1><div class="{name}">{STORY}</div></article><div>{ASIDE}</div>'
        for name in (
            "article-body ad-free",
            "entry-content share-enabled",
            "text-widget",
            "js-share-target",
        )
    },
    "comments as articles": f"<article><h1>Title</h1>{STORY}{f'<article><p>{ASIDE}</p></article>' * 3}</article>",
    "comments beside the article": f"<article><h1>Title</h1>{STORY}</article>{f'<article><p>{A}</article>' * 5}",
    "signed comments within": f"<article><h1>Title</h1>{STORY}</p>{COMMENTS}</article>",
    "inline adverts": f'<article><h1>Title</h1><span class="share">Share</span>{STORY}<span class="advert">Buy!</span>',
    "a story outside the article": f'<article><h1>Title</h1></article><div class="b">{STORY}</div><div>{ASIDE}</div>',
}

FRAGMENTS = {
    "<p>a&amp;b &lt;i&gt; &#233;&#x1F98A; <b>c</b><i>d</i>\n\t e&nbsp;</p>": "a&b <i> é🦊 cd e",
    '<p>one<script>document.write("</p><p>no")</script><!-- no --> two<br>three': "one two\nthree",
    "<title>no</title><style>p{}</style><p>shown<button>no</button><svg><text>no</text></svg>.": "shown.",
    '<p>see <a href="/">this</a> page, and read it.</p>': "see this page, and read it.",
    f'<div class="ad">{ASIDE}</div><article><h1>Hi</h1><p>Hi</article>': "Hi\nHi",
    "</div></p>just text <": "just text <",
    "<div>" * 20_000 + "deep": "deep",
    "<p>" + "long. " * 200_000: " ".join(["long."] * 200_000),
    f"<nav>{ASIDE}</nav>{MENU}": "",
    "<![if x]><![weird[ ]]>": "",
    f"&#{'0' * 5000}65;&#{'9' * 5000};": "A\N{REPLACEMENT CHARACTER}",
    "<p>cut off" + "<a " * 20_000: "cut off",
    "": "",
    None: "",
}


@pytest.fixture(scope="module")
def extracted(spark):
    pages = [*LAYOUTS.values(), *FRAGMENTS]
    return dict(zip(pages, apply_to_texts(spark, main_text, pages), strict=True))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(extracted, layout):
    assert extracted[LAYOUTS[layout]].split("\n") == ["Title", *STORY_LINES]


@pytest.mark.parametrize("page", FRAGMENTS, ids=range(len(FRAGMENTS)))
def test_handles_markup_whitespace_and_malformed_pages(extracted, page):
    assert extracted[page] == FRAGMENTS[page]


def test_keeps_section_whose_heading_slug_resembles_boilerplate(spark):
    cases = {
        ('id="related-work"', "2. Related Work"): True,
        ('id="social-life"', "Social life"): True,
        ('id="reader-comments"', "Reader comments"): False,
        ('id="related-stories"', "Related stories"): False,
        ('id="comment-list"', "What readers think"): False,
        ('id="social-life" class="promo"', "Social life"): False,
    }
    template = (
        "<article><h1>Title</h1><p>{}<section {}><h2>{}</h2><p>{}</section></article>"
    )
    actual = apply_to_texts(
        spark,
        main_text,
        [template.format(A, attrs, title, B) for attrs, title in cases],
    )
    assert actual == [
        "\n".join(["Title", A, *[title, B] * is_content])
        for (_, title), is_content in cases.items()
    ]


def test_keeps_short_trailing_blocks_standalone_links_and_h2_titles(spark):
    steps = "".join(
        f'<div class="step"><h3>Step {n}</h3><p>Stir.</p></div>' for n in (1, 2)
    )
    pages = {
        f"<article><h1>Title</h1>{STORY}{steps}</article>": [
            "Step 1",
            "Stir.",
            "Step 2",
            "Stir.",
        ],
        f'<article><h1>Title</h1>{STORY}<p><a href="/">The full report</a></article>': [
            "The full report"
        ],
        f'<div><h1>Title</h1>{STORY}<div class="x"><div class="y"><pre>run()</pre></div></div></div>': [
            "run()"
        ],
        f'<article class="post comments-open"><h2>Title</h2>{STORY}</article><div>{ASIDE}</div>': [],
    }
    actual = apply_to_texts(spark, main_text, [*pages])
    assert [text.split("\n") for text in actual] == [
        ["Title", *STORY_LINES, *extra_lines] for extra_lines in pages.values()
    ]


def test_keeps_body_of_any_length_when_article_tag_contains_only_the_lead(spark):
    bodies = [
        [generate_sentences(n, 45) for n in range(count)] for count in (2, 5, 100)
    ]
    pages = [
        f'<article><h1>Title</h1><p>{ASIDE}</article><div><p>{"<p>".join(body)}</div>'
        for body in bodies
    ]
    assert apply_to_texts(spark, main_text, pages) == [
        "\n".join(["Title", ASIDE, *body]) for body in bodies
    ]


def test_keeps_path_with_most_text_unless_marked_as_boilerplate_outside_article(spark):
    lead = f"<h1>Title</h1><p>{ASIDE}</p>"
    body = f"<p>{A}<p>{B}"
    pages = {
        f'<article>{lead}<div class="text-widget">{body}</div></article>': [A, B],
        f"<article>{lead}</article><article>{body}</article>": [A, B],
        f'<article>{lead}</article><div class="comment">{body}</div>': [],
        f'<div class="cookie-text">{body}</div><article>{lead.replace("h1", "h2")}</article>': [],
    }
    actual = apply_to_texts(spark, main_text, [*pages])
    assert [text.split("\n") for text in actual] == [
        ["Title", ASIDE, *extra_lines] for extra_lines in pages.values()
    ]


def test_non_semantic_divs_match_reference_ratio_scoring(spark):
    rng = random.Random(0)

    def generate_div():
        texts = [
            generate_sentences(rng.random(), 9 * rng.randint(1, 6))
            for _ in range(rng.randint(2, 4))
        ]
        unpunctuated = [re.sub("[.,]", "", text) for text in texts]
        return rng.choice("abcd"), rng.choice([texts, unpunctuated])

    def reference_extract(divs):
        divs_by_class = defaultdict(list)
        for css_class, paragraphs in divs:
            divs_by_class[css_class].append(paragraphs)
        scores = {}
        for css_class, group in divs_by_class.items():
            text, normalizer = (
                "".join(map("".join, group)),
                (sum(map(len, group)) * len(group) ** 3) ** 0.25,
            )
            scores[css_class] = (len(text) / normalizer) ** 0.75 * (
                1 + len(re.findall("[.,]", text)) / normalizer
            ) ** 0.25
        return [
            text
            for css_class, texts in divs
            if scores[css_class] >= 0.4 * max(scores.values())
            for text in texts
        ]

    pages = [[generate_div() for _ in range(6)] for _ in range(300)]
    html_pages = [
        "".join(
            f'<div class="{css_class}"><p>{"<p>".join(texts)}</div>'
            for css_class, texts in page
        )
        for page in pages
    ]
    assert [
        text.split("\n") for text in apply_to_texts(spark, main_text, html_pages)
    ] == [*map(reference_extract, pages)]
    assert (
        sum(
            len(reference_extract(page)) < sum(len(texts) for _, texts in page)
            for page in pages
        )
        > 30
    )


def test_extraction_depends_on_path_scores_not_markup_alone(monkeypatch, sample_dir):
    pages = [row["html"] for row in read_stored_rows(sample_dir(0.01), "pages")]
    baseline_texts = [
        extraction._extract_text(page, extraction.THRESHOLD) for page in pages
    ]
    rng = np.random.default_rng(0)
    monkeypatch.setattr(
        extraction, "_path_scores", lambda paths: 100 * rng.random(len(paths.ratios))
    )
    random_score_texts = [
        extraction._extract_text(page, extraction.THRESHOLD) for page in pages
    ]
    assert np.mean(np.equal(baseline_texts, random_score_texts)) < 0.2


def test_handles_duplicate_rows_and_conflicting_column_names(spark):
    pages_df = with_conflicting_columns(
        make_documents(
            spark, [(1, "<p>One.", "x")] * 2, "page_id int, html string, text string"
        )
    )
    assert pages_df.select("text", main_text("html")).collect() == [("x", "One.")] * 2


def test_threshold_controls_which_paths_are_content(spark):
    (low_threshold_text,) = apply_to_texts(
        spark, lambda page: main_text(page, threshold=0.05), [LAYOUTS["nameless boxes"]]
    )
    assert generate_sentences(10, 27) in low_threshold_text
    assert apply_to_texts(spark, main_text, []) == []


def test_extracts_sample_articles_with_and_without_semantic_tags(spark, sample_dir):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.sub("</?b>", "", re.search("(?s)<article>(.*)</article>", page)[1]),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = {
        row["page_id"]: row["html"]
        for row in read_stored_rows(sample_dir(0.01), "pages")
    }
    rows = queries.page_texts(spark, sample_dir(0.01)).collect()
    assert {row.page_id: row.text for row in rows} == {
        page_id: extract_article(page) for page_id, page in pages.items()
    }
    assert all(row.n_chars == len(row.text) for row in rows)

    def strip_semantic_markup(page):
        without_ad_class = page.replace('class="ad"', 'class="y"')
        with_opening_divs = re.sub(
            "<(article|nav|footer)>",
            lambda match: f'<div class="x{len(match[1])}">',
            without_ad_class,
        )
        return re.sub("</(article|nav|footer)>", "</div>", with_opening_divs)

    actual = apply_to_texts(
        spark, main_text, [*map(strip_semantic_markup, pages.values())]
    )
    assert sum(
        text == extract_article(page)
        for text, page in zip(actual, pages.values(), strict=True)
    ) > 0.9 * len(pages)
