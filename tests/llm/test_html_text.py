"""Test HTML main text extraction on the pages table, hand-written pages and held-out layouts."""

import re
from html import unescape
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import generate_text, read_table_rows
from tests.support import frame
from tidecast.llm import jobs
from tidecast.llm.dom import parse_page
from tidecast.llm.html_text import (
    select_best_subtrees,
    fit_extractor,
    extract_main_text,
)
from tidecast.llm.layouts import generate_annotated_layouts, generate_page

A, B, C = (generate_text(n, 45) for n in range(3))
HTML_CASES = {
    f"""<header><h1>Site</h1><nav><a href=/>Home</a></nav></header><div id=cookieNotice><p>{C}</div>
    <main><article><header><h1>Title</h1></header><p>{A}<div class="ad-slot">{C}</div><h2>Part</h2><p>{B}
    <ul><li>one<li>two</ul><form><p>Sign up here<input></form></article>
    <section id=comments><article><p>{C} {C} {C}</article></section></main><aside><p>{C}</aside><footer>{C}""": (
        f"Title\n{A}\nPart\n{B}\none\ntwo"
    ),
    f"""<div class="wrap has-sidebar"><div class=topMenu><a href=/>Home</a> <a href=/>News</a></div>
    <div class=post><h1>Title</h1><p>{A}</p><p>{B}</p></div><div class=sidebar><p>{C}</p></div>
    <div class=comment-list><div class=comment><p>{C}</p></div></div></div><div id=footer>Contact us</div>""": (
        f"Title\n{A}\n{B}"
    ),
    f"""<div><a href=/>Home</a> | <a href=/>News</a> | <a href=/>Shop</a></div>
    <div><h1>Title</h1><p>{A}</p><p>{B}</p><p>{C}</p></div><div>All of it ours</div>""": f"Title\n{A}\n{B}\n{C}",
    f"<p>{A}</p>": A,
    "<nav><a href=/>Home</a></nav><footer>Nothing else</footer>": "",
}


@pytest.fixture(scope="module")
def extract(spark):
    model = fit_extractor(generate_annotated_layouts(spark))

    def extract_texts(pages):
        df = frame(
            spark,
            [(n, html, "extra") for n, html in enumerate(pages)],
            "n long, html string, text string",
        )
        return [
            text
            for _, text in sorted(
                df.select("n", extract_main_text("html", model)).collect()
            )
        ]

    return extract_texts


def blocks(html):
    return [node.text for node in parse_page(html) if node.text]


def test_job_extracts_article_text(spark, data_dir):
    expected = []
    for page_id, url, html in read_table_rows(data_dir, "pages", "page_id, url, html"):
        parts = re.split(
            r"</?(?:p|h1|br)>",
            re.search(r"(?s)<article>(.*)</article>", html)[1].replace("<b>", ""),
        )
        text = "\n".join(
            filter(None, (" ".join(unescape(part).split()) for part in parts))
        )
        expected.append((page_id, url, text, len(text)))
    assert sorted(
        map(tuple, jobs.extract_articles(spark, data_dir).collect())
    ) == sorted(expected)


def test_hand_written_pages(extract):
    assert extract(HTML_CASES) == list(HTML_CASES.values())


def test_precision_and_recall_on_held_out_layouts(extract):
    pages = [generate_page(seed) for seed in range(10**6, 10**6 + 300)]
    n_correct = n_extracted = n_expected = 0
    for html, text in zip(pages, extract(pages)):
        extracted, expected = set(text.split("\n")), {
            node.text for node in parse_page(html) if node.is_main
        }
        n_correct, n_extracted, n_expected = (
            n_correct,
            n_extracted,
            n_expected,
        ) + np.array(
            [
                sum(map(len, lines))
                for lines in (extracted & expected, extracted, expected)
            ]
        )
    assert n_correct / n_extracted > 0.97 and n_correct / n_expected > 0.97


def test_handles_edge_case_pages(extract):
    long_page = "<article><h1>Title</h1>" + f"<p>{A}" * 5000
    deep_page = "<article><h1>Title</h1><p>" + "<b>" * 50_000 + A + "<div>" * 50_000
    pages = [None, "", " ", "<!-- never closed", long_page, deep_page, deep_page]
    assert extract(pages) == [
        "",
        "",
        "",
        "",
        "\n".join(["Title", *[A] * 5000]),
        f"Title\n{A}",
        f"Title\n{A}",
    ]
    assert extract([]) == []


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<P>a <b>b</b>c\n d<p>e<br/>f</div></p>g", ["a bc d", "e", "f", "g"]),
        (
            "&lt;p&gt; &amp;amp; &#x1F600;&#233; &copy 1 < 2 &#" + "9" * 5000 + ";",
            ["<p> &amp; 😀é © 1 < 2 \ufffd"],
        ),
        (
            '<script>x="</p><p>"</SCRIPT>a<style>p{}</style><!-- <p>b -->c<title>t</title>',
            ["ac"],
        ),
        (
            '<p title="a>b" class=x>c<span hidden>d</span><i style="display: none">e</i>f<button>g</button>',
            ["cf"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table><svg><path/><text>d</text></svg>e",
            ["a", "b", "c", "e"],
        ),
        ("<![if x]><?php y ?>a<p class='cut off", ["a"]),
    ],
    ids=["blocks", "references", "raw text", "hidden", "tables", "broken"],
)
def test_parses_markup_into_text_blocks(html, expected):
    assert blocks(html) == expected


@given(
    st.lists(
        st.sampled_from(
            [
                "<",
                ">",
                "</",
                "p",
                "li",
                "a",
                "svg",
                "script",
                "<!--",
                " ",
                "=",
                '"',
                "&#",
                "/",
            ]
        )
    )
)
def test_parses_arbitrary_markup_into_valid_tree(fragments):
    assert all(
        node.parent < i for i, node in enumerate(parse_page("".join(fragments))) if i
    )


@given(
    st.lists(st.tuples(st.integers(0, 99), st.integers(-5, 5)), min_size=1, max_size=8)
)
def test_subtree_selection_matches_brute_force_optimum(nodes):
    parents = np.array(
        [raw_parent % (i + 1) for i, (raw_parent, _) in enumerate(nodes)]
    )
    log_odds = np.array([score for _, score in nodes], float)
    masks = [np.array(flags) for flags in product([False, True], repeat=len(nodes))]
    is_selected = select_best_subtrees(parents, log_odds)
    assert is_selected[parents[is_selected]].all()
    assert log_odds[is_selected].sum() == max(
        log_odds[mask].sum() for mask in masks if mask[parents[mask]].all()
    )
