"""Test HTML block parsing, the CRF, and main text extraction. All pages are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pytest

from orderflow.llm.crf import Chains, CrfModel, compute_marginals
from orderflow.llm.extraction import (
    extract_main_text,
    bootstrap_extractor,
    predict_main_texts,
    train_extractor,
)
from orderflow.llm.html_blocks import leaf_blocks
from orderflow.llm.page_layouts import labelled_page
from orderflow.llm.queries import page_texts, read_table
from tests.llm.handwritten_pages import PAGES
from tests.llm.held_out_pages import HELD_OUT_PAGES
from tests.llm.support import (
    collect_by_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, read_rows

FIRST, SECOND, OTHER, REMARK = (
    generate_text(count, count) + "." for count in (70, 45, 12, 60)
)
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(5))
ARTICLE_HTML = f"<h1>A title</h1><p>{FIRST}</p><p>Yes.</p><h2>More</h2><p>{SECOND}</p>"
ARTICLE_TEXT = f"A title {FIRST} Yes. More {SECOND}"
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav><ul>{LINKS}</ul></nav></header><main><article>{ARTICLE_HTML}</article>
        <section id="comments"><h2>Comments</h2>{f"<article><p>{REMARK}</p></article>" * 4}</section></main>
        <aside><p>{REMARK}</p></aside><footer><p>{OTHER}</p></footer>""",
    "named": f"""<body class="has-sidebar"><div class="cookieBanner">{OTHER}</div><div id="topMenu"><ul>{LINKS}</ul>
        </div><div class="wrap with-sidebar"><div class="entry-content">{ARTICLE_HTML}</div><div class="sidebar">
        <p>{REMARK}</p></div></div><div class="comment"><div class="text">{REMARK}</div></div>
        <div id="footer">{OTHER}</div>""",
    "interrupted": f"""<article><header><h1>A title</h1></header><p>{FIRST}</p><div class="ad-slot">{OTHER}</div>
        <p>Yes.</p><form><label>Your address</label><button>Join</button></form><h2>More</h2>
        <div style="display: none">{OTHER}</div><p>{SECOND}</p><footer>{OTHER}</footer></article>""",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{ARTICLE_HTML}<tr><td>&copy; Some company</table>",
    "nameless": f"""<div class="x1"><ul>{LINKS}</ul></div><div class="x2"><div class="x3">{ARTICLE_HTML}</div>
        <div class="x4"><h3>See also</h3><ul>{LINKS}</ul></div></div><div class="x5">&copy; Some company</div>""",
    "wrapped": f"""<form><div id="menu"><ul>{LINKS}</ul></div><div class="content-sidebar-wrap"><div class="post">
        {ARTICLE_HTML}</div><aside><p>{OTHER}</p></aside></div><div id="footer">{OTHER}</div></form>""",
    "plain": ARTICLE_HTML,
    "outweighed": f"<ul>{LINKS}</ul><div>{ARTICLE_HTML}</div><div>{f'<p>{REMARK}</p>' * 6}</div>",
    "captioned": f"<main>{ARTICLE_HTML}<section><h2>6 Comments</h2>{f'<p>{REMARK}</p>' * 6}</section></main>",
    "sections": f"""<ul>{LINKS}</ul><div><div><h1>A title</h1></div><section><div><p>{FIRST}</p><p>Yes.</p></div>
        </section><section><h2>More</h2><div><p>{SECOND}</p></div></section></div><div>&copy; Some company</div>""",
    "inline": f"""<article><h1>A title</h1><p>{FIRST}<span hidden><span>Unseen</span> words</span></p><p>Yes.</p>
        <ins class="adsbygoogle">{OTHER}</ins><h2>More</h2><amp-ad><p>{OTHER}</p></amp-ad><p>{SECOND}</p></article>""",
}


def create_pages_df(spark, rows):
    return create_documents_df(spark, rows).toDF("page_id", "html")


@pytest.fixture(scope="module")
def model(spark, medium_shop):
    return bootstrap_extractor(read_table(spark, medium_shop, "pages"))


@pytest.mark.parametrize(
    "page, texts",
    [
        ("<p>a<b>b</b>\n c<br>d<P>e</p>f<hr>g", ["ab c d", "e", "f", "g"]),
        (
            "<p>&lt;p&gt; &amp;amp; &#x41;&nbsp;&copy &am</p>1 < 2",
            ["<p> &amp; A © &am", "1 < 2"],
        ),
        (
            '<title>t</title><script>x = "</p><p>"</script>a<style>p{}</STYLE ><!-- <p>c --><svg/>b',
            ["ab"],
        ),
        (
            """<div title="a > b" lang=it's>a</div></div></p>b<a href='>'>c""",
            ["a", "bc"],
        ),
        (
            "<p>a<i>b</i><i class=ad>c</i>d</i>e<img class=ad>f<my-tag>g</my-tag>",
            ["ab", "c", "defg"],
        ),
        (
            'a<script src="a.js"/>code</script>b<script src="b.js"/>c<script>code</script>',
            ["abc"],
        ),
        (
            "a<svg><svg/><svg>b</svg>c</svg><video>d</video>e<template><template>f</template>",
            ["ae"],
        ),
        (
            '<div><b class="tags">a</b>b <b class="tags">c</b></div><pre><b class="meta">d</b>e',
            ["a", "b c", "de"],
        ),
        (
            '<p>a<b class="sr-only">b</b>c<b class="hidden md:inline">d</b>',
            ["a", "b", "cd"],
        ),
        ("a<!-- never closed <p>b", ["a"]),
        ("a<script>never closed <p>b", ["a"]),
        ("<div>" * 50_000 + "deep" + "<a " * 50_000, ["deep"]),
    ],
    ids=lambda value: str(value)[:20],
)
def test_leaf_blocks_handles_malformed_html(page, texts):
    assert [block.text for block in leaf_blocks(page)] == texts


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(1)
    chains = Chains.of(
        [[((f"{size}.{n}",), n % 2) for n in range(size)] for size in (6, 0, 1, 4)]
    )
    scores = rng.normal(size=11)
    transitions = rng.normal(size=(2, 2, 2))
    best_labels = CrfModel(
        {name: score for (name,), score in zip(chains.patterns, scores)}, transitions
    ).viterbi(chains)
    node_marginals, _ = compute_marginals(chains, scores, transitions)
    for span in (slice(0, 6), slice(6, 7), slice(7, 11)):
        labellings = np.array(list(product([0, 1], repeat=span.stop - span.start)))
        transition_scores = transitions[
            chains.joints[span][1:], labellings[:, :-1], labellings[:, 1:]
        ]
        weights = np.exp(labellings @ scores[span] + transition_scores.sum(axis=1))
        assert best_labels[span].tolist() == labellings[weights.argmax()].tolist()
        assert node_marginals[span, 1] == pytest.approx(
            weights @ labellings / weights.sum()
        )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(model, layout):
    assert predict_main_texts([LAYOUTS[layout]], model) == [ARTICLE_TEXT]


@pytest.mark.parametrize(
    "frame",
    ["{}", f"<nav>{LINKS}</nav>{{}}<footer>{OTHER}</footer>"],
    ids=["bare", "framed"],
)
@pytest.mark.parametrize(
    "name",
    ["discussion", "related-work", "legal-background", "social-impact", "methods"],
)
def test_keeps_content_with_topic_derived_id_or_class(model, frame, name):
    heading = name.replace("-", " ").title()
    intro_html = f"<h1>A title</h1><p>{FIRST}</p>"
    articles = {
        f'<article>{intro_html}<section id="{name}"><h2>{heading}</h2><p>{SECOND}</p></section></article>': heading,
        f'<article>{intro_html}<section id="{name}"><h2>More</h2><p>{SECOND}</p></section></article>': "More",
        f'<article>{intro_html}<section id="{name}"><p>Yes. {SECOND}</p></section></article>': "Yes.",
        f'<article>{intro_html}<h2 id="{name}">{heading}</h2><p>{SECOND}</p></article>': heading,
        f'<article class="post category-{name}"><h2>A title</h2><p>{FIRST}<p>Yes.<p>{SECOND}</article>': "Yes.",
        f'<article class="essay-on-{name}"><h2>A title</h2><p>{FIRST}<p>Yes.<p>{SECOND}</article>': "Yes.",
    }
    expected = [f"A title {FIRST} {middle} {SECOND}" for middle in articles.values()]
    assert predict_main_texts(list(map(frame.format, articles)), model) == expected


@pytest.mark.parametrize(
    "name", ['id="comments"', 'id="discussion"', 'class="acme-comment-thread"']
)
def test_removes_comment_threads_regardless_of_id_or_class(model, name):
    thread = f'<div><a href="/u">Reader</a><p>{REMARK}</p></div>' * 3
    assert predict_main_texts(
        [f"<article>{ARTICLE_HTML}</article><section {name}>{thread}</section>"], model
    ) == [ARTICLE_TEXT]


def test_keeps_article_subheading_that_resembles_boilerplate(model):
    page = f"<div>{ARTICLE_HTML.replace('More', 'Comments')}</div>"
    assert predict_main_texts([page], model) == [
        ARTICLE_TEXT.replace("More", "Comments")
    ]


def test_held_out_layouts_meet_exact_match_threshold(model):
    held_out = [labelled_page(seed) for seed in range(10**6, 10**6 + 300)]
    expected = [
        " ".join(block.text for block in leaf_blocks(page) if block.element.label)
        for page in held_out
    ]
    assert sum(
        map(str.__eq__, predict_main_texts(held_out, model), expected)
    ) >= 0.9 * len(held_out)


def find_extraction_errors(pages, model):
    """Return two sets of page names: those missing article text and those retaining boilerplate."""
    extracted = dict(zip(pages, predict_main_texts(list(pages.values()), model)))
    missing_text = {
        name
        for name, page in pages.items()
        if extracted[name].count("Keep") < page.count("Keep")
    }
    return missing_text, {name for name in pages if "Drop" in extracted[name]}


def test_handwritten_pages_match_exactly_except_notice_like_box(model):
    missing_text, with_boilerplate = find_extraction_errors(PAGES, model)
    assert missing_text <= {"tutorial"} and not with_boilerplate


def test_held_out_pages_lose_no_text_and_rarely_retain_boilerplate(model):
    missing_text, with_boilerplate = find_extraction_errors(HELD_OUT_PAGES, model)
    assert not missing_text and len(with_boilerplate) <= 3


def test_deeply_nested_comment_thread_takes_linear_time(model):
    thread = (
        f"<div><p>Reader 12:30</p><p>{OTHER}</p></div><div><p>Reader 12:31</p><p>{OTHER}</p>"
        * 5_000
    )
    assert predict_main_texts(
        [f'<article>{ARTICLE_HTML}</article><div id="comments">{thread}'], model
    ) == [ARTICLE_TEXT]


def test_crf_learns_from_training_labels(spark):
    training_rows = [
        (
            n,
            f'<article><p>{generate_text(30, n)}</p></article><aside data-label="main">{n}</aside>',
        )
        for n in range(9)
    ]
    model = train_extractor(create_pages_df(spark, training_rows))
    assert predict_main_texts(
        [f"<article><p>{FIRST}</p></article><aside>wanted</aside>"], model
    ) == ["wanted"]


def test_handles_edge_case_rows(spark, model):
    long_page = f"<nav>{LINKS}</nav><article>{f'<p>{FIRST}' * 5_000}</article>"
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{LINKS}</nav>"),
        (None, ARTICLE_HTML),
        (5, ARTICLE_HTML),
        (5, ARTICLE_HTML),
        (6, long_page),
    ]
    result_df = extract_main_text(
        with_conflicting_columns(create_pages_df(spark, rows), "text", "added"), model
    )
    assert result_df.columns == ["page_id", "html", "added", "text"]
    expected = {
        (1, ""): 1,
        (2, ""): 1,
        (3, ""): 1,
        (None, ARTICLE_TEXT): 1,
        (5, ARTICLE_TEXT): 2,
    }
    assert to_multiset(result_df.select("page_id", "text")) == expected | {
        (6, " ".join([FIRST] * 5_000)): 1
    }


def test_empty_input_returns_no_texts(spark):
    empty_df = create_pages_df(spark, [])
    for model in (train_extractor(empty_df), bootstrap_extractor(empty_df)):
        assert extract_main_text(empty_df, model).isEmpty()


def test_query_extracts_article_from_every_page(spark, large_shop):
    results_by_id = collect_by_id(page_texts(spark, large_shop), "page_id")
    for page in read_rows(large_shop, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article.replace("<b>", ""))).split()
        )
        assert list(results_by_id.pop(page["page_id"]).values()) == [
            page["page_id"],
            page["url"],
            text,
            len(text),
        ]
    assert not results_by_id
