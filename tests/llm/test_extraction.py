import html
import random
import re
from functools import cache
from itertools import combinations

import numpy as np
import pytest

from tests.helpers import get_executed_plan, frame, rows
from tests.llm.samples import collect_by_id, prose, stored, with_conflicting_columns
from trisketch.llm import extraction, queries
from trisketch.llm.example_pages import example_page
from trisketch.llm.extraction import (
    MainTextExtractor,
    best_subsequence,
    extract_main_text,
    drop_inline_boilerplate,
)
from trisketch.llm.extraction_training import (
    fit_labelled_pages,
    fit_token_weights,
    label_page,
    compute_region_marginals,
)

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"
MENU_HTML = "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(6))
# Synthetic page layouts. {body} is the article, and {0} to {3} are boilerplate text.
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav><ul>{MENU_HTML}</ul></nav></header><div class="cookie-notice">{{0}}</div>
        <main><div class=x1><p>{{1}}</div><article>{{body}}<footer>By someone</footer><section><article><p>{{2}}
        </article></section></article></main><aside><p>{{3}}</aside><footer>&copy; 2024</footer>""",
    "classes": f"""<body class="has-sidebar"><div id=topMenu><ul>{MENU_HTML}</ul></div><div class="content-sidebar-wrap">
        <div class="post-body">{{body}}</div><div class=sidebar><p>{{0}}</div><div id="comments"><div><p>{{1}}</div>
        <div><p>{{2}}</div></div></div><div class="site-footer">{{3}}</div>""",
    "form": "<form id=page><div>{0}</div><article>{body}</article><div>{1}<button>Send</button></div></form>",
    "bare": f"""<div><div><ul>{MENU_HTML}</ul></div><div><p>{{0}}</div></div><div><div>{{body}}</div></div>
        <div><div><p>{{1}}</div><div><p>{{2}}</div></div><div><a href=/about>About</a> <a href=/jobs>Jobs</a></div>""",
    "flat": """<div><a href=/>Home</a> | <a href=/n>News</a> | <a href=/s>Shop</a></div>
        <div>{0}</div>{body}<div>{1}</div>""",
    "table": """<table><tr><td colspan=3><b>Site</b><tr><td><a href=/a>One</a><br><a href=/b>Two</a><td>{body}
        <td>{0}<tr><td><p>{1}<p>{2}</table>""",
}

A = prose(1, 60)
B = prose(2, 50)
CHINESE = "汉字文章" * 150
# Synthetic pages with misleading or missing ids and class names, mapped to their expected article blocks.
MISLEADING_PAGES = {
    f'<main><article class="post tag-cookies"><h1>T</h1><p>{A}</p></article></main>': [
        "T",
        A,
    ],
    f'<article class="post category-social"><h1>T</h1><p>{A}</p></article>': ["T", A],
    f'<nav>{MENU_HTML}</nav><div class="share-enabled comments-open"><h1>T</h1><p>{A}<p>{B}</div>': [
        "T",
        A,
        B,
    ],
    f'<article><h1>T</h1><p>{A}</p><section id="related-work"><h2>R</h2><p>{B}</p></section>': [
        "T",
        A,
        "R",
        B,
    ],
    f"<div><h1>T</h1><div><p>{A}</p></div><div><p>{B}</p></div></div>": ["T", A, B],
    f"<div>标题</div><div>{CHINESE}</div><div>Copyright 2024 Some Site, all rights reserved</div>": [
        "标题",
        CHINESE,
    ],
    f"""<article><h1>T</h1><p>{A}</p><pre>x=1 <span class="hljs-comment"># why</span></pre>
        <ul><li><a href=/x>Source one</a></li></ul></article>""": [
        "T",
        A,
        "x=1 # why",
        "Source one",
    ],
}


@cache
def common_weights():
    return fit_labelled_pages(
        [page for seed in range(1500) if (page := label_page(*example_page(seed)))]
    )


def make_synthetic_page(layout, seed, boilerplate_words=25):
    first = prose(seed, 120)
    second = prose(-seed - 1, 90)
    body = f"""<h1>Title {seed}</h1><p>{first}<div class="ad">{prose(seed + 7, 40)}</div><h2 id="related-work">Part</h2>
        <ul><li>one<li>t<b>w</b>o</ul><table><tr><td>1<td>2</table><form><label>Mail</label><input></form>
        <p>See <a href="/x?a>b">this
        link</a> &amp; {second}</p><script>var p = "</p>";</script><!-- <p>draft</p> --><p>End."""
    text = (
        f"Title {seed}\n{first}\nPart\none\ntwo\n1\n2\nSee this link & {second}\nEnd."
    )
    return (
        LAYOUTS[layout].format(
            *(prose(seed + i + 50, boilerplate_words) for i in range(4)), body=body
        ),
        text,
    )


def extract_texts(spark, pages, weights=None):
    pages_df = frame(
        spark, [(i, None, page) for i, page in enumerate(pages)], PAGE_SCHEMA
    )
    return [
        text
        for _, _, text in rows(
            extract_main_text(pages_df, weights or fit_token_weights(pages_df))
        )
    ]


def test_best_subsequence_finds_maximum_subarray():
    rng = random.Random(0)
    for _ in range(300):
        scores = [rng.randrange(-5, 5) for _ in range(rng.randrange(12))]
        sums = (
            sum(scores[start:end])
            for end in range(len(scores) + 1)
            for start in range(end + 1)
        )
        assert sum(scores[best_subsequence(scores)]) == max(sums)
    assert best_subsequence([2, -5, 2]) == slice(0, 1)


def test_words_score_positive_tags_negative_and_extracted_region_has_max_score():
    extractor = MainTextExtractor(common_weights())
    for page in [
        *MISLEADING_PAGES,
        *(example_page(seed)[0] for seed in range(5000, 5060)),
    ]:
        tokens, texts = extractor.read(page)
        assert all(
            extractor.score(token._replace(words=1, tags=0)) > 0 for token in tokens
        )
        assert all(extractor.score(token._replace(words=0)) < 0 for token in tokens)
        scores = [extractor.score(token) for token in tokens]
        regions = [
            slice(0, 0),
            *(slice(*bounds) for bounds in combinations(range(len(tokens) + 1), 2)),
        ]
        best_region = max(regions, key=lambda region: sum(scores[region]))
        assert extractor.main_text(page) == "\n".join(
            texts[block] for block in drop_inline_boilerplate(tokens[best_region])
        )


def test_region_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    bounds = np.array([0, 6, 8, 20])
    scores = rng.normal(0, 3, 20)
    is_token = ~np.isin(np.arange(20), bounds)
    is_valid_start = is_token & (np.arange(20) % 2 == 1)
    log_normalizers, marginals = compute_region_marginals(
        scores, bounds, is_valid_start, is_token
    )
    for page, (low, high) in enumerate(zip(bounds, bounds[1:])):
        region_weights = {
            (a, b): np.exp(scores[a:b].sum())
            for a, b in combinations(range(low, high + 1), 2)
            if is_valid_start[a]
        }
        assert log_normalizers[page] == pytest.approx(
            np.log(sum(region_weights.values()))
        )
        unnormalized_marginals = [
            sum(weight for (a, b), weight in region_weights.items() if a <= i < b)
            for i in range(low, high)
        ]
        assert marginals[low:high] == pytest.approx(
            np.array(unnormalized_marginals) / sum(region_weights.values()), abs=1e-9
        )


def test_held_out_accuracy_requires_subsequence_search_and_both_weight_sets(
    monkeypatch,
):
    def compute_accuracy(weights):
        extractor = MainTextExtractor(weights)
        return np.mean(
            [
                extractor.main_text(page) == text
                for page, text in map(example_page, range(5000, 5400))
            ]
        )

    weights = common_weights()
    baseline_accuracy = compute_accuracy(weights)
    assert baseline_accuracy > 0.85
    assert compute_accuracy(weights._replace(hints=0 * weights.hints)) < 0.3
    assert compute_accuracy(weights._replace(tokens=0 * weights.tokens)) < 0.3
    monkeypatch.setattr(extraction, "best_subsequence", lambda scores: slice(None))
    assert compute_accuracy(weights) < 0.3


def test_self_labelled_page_does_not_leak_label_tags_into_features():
    page = label_page(
        "<div>a</div><main><p>b</p><article><h1>c</h1><p>d</p></article></main>", None
    )
    assert page.labels == [False, False, None, None] and not re.search(
        "article|main", repr(page.parts)
    )
    assert (
        label_page("<h1>a</h1><p>b</p><article><p>a comment</p></article>", None)
        is None
    )


@pytest.mark.parametrize("with_own_pages", [True, False])
def test_extracts_full_articles_without_boilerplate(spark, with_own_pages):
    cases = dict(
        make_synthetic_page(layout, seed) for layout in LAYOUTS for seed in range(8)
    )
    cases |= {page: "\n".join(blocks) for page, blocks in MISLEADING_PAGES.items()}
    assert extract_texts(
        spark, cases, None if with_own_pages else common_weights()
    ) == list(cases.values())


def test_training_on_labelled_pages_learns_layout_missing_from_examples(spark):
    def make_page(seed):
        article = prose(seed, 60)
        return (
            f"<div class=a><p>{article}</div><div class=b><p>{prose(seed + 99, 150)}</div>",
            article,
        )

    labelled_df = frame(
        spark, [make_page(seed) for seed in range(200)], "html STRING, text STRING"
    )
    weights = fit_token_weights(labelled_df, article="text")
    pages, texts = zip(*(make_page(seed) for seed in range(500, 505)))
    assert (
        extract_texts(spark, pages, weights)
        == list(texts)
        != extract_texts(spark, pages, common_weights())
    )


def test_malformed_and_extreme_markup(spark):
    # Deliberately malformed pages.
    cases = {
        "Just  text, 1 < 2 &gt; 0 &#233;&#x1F600;&nope; &lt;p&gt;": "Just text, 1 < 2 > 0 é😀&nope; <p>",
        "<ARTICLE><P>One<BR/>Two</b></div></p>Three<a href='cut": "One\nTwo\nThree",
        "<article><header><h1>Head</h1>By someone</header><p>Body<p hidden>No<script>open": "Head\nBody",
        "<nav><a href=/>Only a menu</a></nav><footer>and a footer</footer>": "",
        "<p>&#" + "9" * 5000 + ";": "�",
        "<div>" * 20_000 + "deep" + "<a <b " * 20_000: "deep",
        "<article>" + "<p>long text</p>" * 30_000: "\n".join(["long text"] * 30_000),
    }
    assert extract_texts(spark, cases) == list(cases.values())


def test_edge_case_rows(spark):
    data = [
        (1, "u", "<p>a"),
        (1, "u", "<p>a"),
        (None, None, "<p>b"),
        (2, "v", None),
        (3, "w", ""),
    ]
    pages_df = with_conflicting_columns(frame(spark, data, PAGE_SCHEMA)).selectExpr(
        "*", "1 AS text", "2 AS article"
    )
    result_df = extract_main_text(pages_df, fit_token_weights(pages_df))
    assert rows(result_df) == [
        (1, "u", "a"),
        (1, "u", "a"),
        (2, "v", ""),
        (3, "w", ""),
        (None, None, "b"),
    ]
    assert "Exchange" not in get_executed_plan(result_df)


def test_empty_input(spark):
    assert extract_texts(spark, []) == []


def test_report_matches_article_element_text(spark, small_tables):
    report = collect_by_id(queries.main_texts(spark, small_tables))
    for page_id, page in stored(small_tables, "pages", "page_id", "html").items():
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = re.split("</?(?:p|h1|br)>", article.replace("<b>", ""))
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        assert report[page_id][1:] == (text, len(text))
