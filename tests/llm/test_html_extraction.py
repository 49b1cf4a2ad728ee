from __future__ import annotations

from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from costloom.llm.crf import forward_backward, viterbi
from costloom.llm.html_blocks import leaf_blocks
from costloom.llm.html_extraction import PRIOR_MODEL, fit_extractor, with_main_text
from costloom.operators.frames import create_literal_df
from tests.llm.support import prose

# Synthetic page layouts. {0} to {3} are the article's blocks, and {x} is boilerplate text.
LAYOUTS = [
    """<header><h1>Site</h1><p>{x}</p></header><nav><a href=/>Home</a></nav><main><article><header><h1>{0}</h1>
    <span>By someone</span></header><p>{1}<div class="ad-slot">{x}</div><p>{2}</p><aside><p>{x}</p></aside><p>{3}</p>
    <form><p>{x}</p><button>Send</button></form><section id=comments><article><p>{x}</p></article></section>
    </article></main><footer><p>{x}</p></footer>""",
    """<body class="has-sidebar"><div id=header>{x}</div><div class="cookieNotice"><p>{x}</p></div>
    <div class="post-content tag-social"><h2>{0}</h2><div>{1}</div><ul><li>{2}</ul><blockquote>{3}</blockquote></div>
    <div class=sidebar><p>{x}</p></div><div class="comment-content"><p>{x}</p></div><div>{x}</div>""",
    """<form><div role=navigation>{x}</div><div role=main><h1>{0}</h1><table><tr><td>{1}<td>{2}</table>
    <p hidden>{x}</p><p style="display: none">{x}</p><p>{3}</div><div role=contentinfo>{x}</div></form>""",
    """<title>{0}</title><ul><li><a href=/a>News</a><li><a href=/b>Sport</a><li><a href=/c>About us</a></ul>
    <h1>{0}</h1><p>{1}</p><p>{2}</p><p>{3}</p><div>&copy; Example Press</div>""",
    """<div class=k1><div><a href=/>Home</a> <a href=/a>News</a></div><div class=k2>{x}</div></div><div class=k3>
    <div class=k4><div>{0}</div><div>{1}</div><div>{2}</div><div>{3}</div></div>
    <div class=k5><div><b>Ann</b><p>{x}</p></div><div><b>Bo</b><p>{x}</p></div></div></div><div>Imprint</div>""",
    """<table><tr><td><a href=/>Home</a><br><a href=/a>News</a><td><h1>{0}</h1><p>{1}<p>{2}<p>{3}
    <td><h3>Elsewhere</h3><p>{x}</table>""",
    """<form><div class="layout sidebar-left"><div class=menu>{x}</div><article><h1>{0}</h1><p>{1}<p>{2}<p>{3}
    <div class=comments><div class=content><p>{x}</div></div></article></div></form>""",
]


def make_pages(spark, rows):
    return create_literal_df(
        spark, "page_id bigint, html string, truth string", rows
    ).repartition(2)


def make_article(seed):
    return [
        prose(seed, 6),
        f"{prose(seed + 1, 70)}.",
        f"{prose(seed + 2, 2)}.",
        f"{prose(seed + 3, 30)}.",
    ]


def labelling_score(labels, emissions, transitions):
    return np.dot(labels, emissions) + sum(
        transitions[label_pair] for label_pair in pairwise(labels)
    )


@pytest.mark.parametrize("length", range(1, 7))
def test_viterbi_and_forward_backward_match_brute_force(length):
    rng = np.random.default_rng(length)
    emissions = rng.normal(size=8)
    transitions = rng.normal(size=(2, 2))
    labellings = np.array(list(product([0, 1], repeat=length)))
    probabilities = np.exp(
        [
            labelling_score(labels, emissions[:length], transitions)
            for labels in labellings
        ]
    )
    probabilities /= probabilities.sum()
    assert (
        viterbi(emissions[:length].tolist(), transitions)
        == labellings[probabilities.argmax()].tolist()
    )
    marginals, expected_transition_counts = forward_backward(
        emissions[:, None], (np.arange(8) < length)[:, None], transitions
    )
    assert marginals[:length, 0] == pytest.approx(probabilities @ labellings)
    transition_counts = [
        np.bincount(2 * labels[:-1] + labels[1:], minlength=4) for labels in labellings
    ]
    assert expected_transition_counts.ravel() == pytest.approx(
        probabilities @ transition_counts
    )


def test_blocks_are_decoded_trimmed_and_free_of_markup():
    html = """<head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><!-- <p>no</p> -->
    <p> a&amp;b &lt;i&gt;\n&#233;&#x1F600;&nbsp; <b>bo</b>ld<br>next<p><b>open<br><p> </p>tail<![odd[ x ]]></i></div>"""
    assert [block.text for block in leaf_blocks(html)] == [
        "a&b <i> é😀 bold next",
        "open",
        "tail",
    ]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<p>one <noscript><p>Turn on scripts</p></noscript>two</p>", ["one two"]),
        ("<p>one <button><div>Share</div></button>two<p>three", ["one two", "three"]),
        ("<p>wo<video><p>No video<br><p>at all</video>rd", ["word"]),
        (
            "<ul><li>one <template><li>row</li></template>two<li>three</ul>",
            ["one two", "three"],
        ),
        ("<div>one<button>left open</div>two", ["one", "two"]),
        ("<noframes>No frames</noframes><datalist><option>a</datalist>one", ["one"]),
    ],
)
def test_skips_non_text_elements_without_splitting_blocks(html, expected):
    assert [block.text for block in leaf_blocks(html)] == expected


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/&#;!-[ '\"=x9",
                "<p>",
                "</p>",
                "<li>",
                "<a",
                " class",
                " role",
                "<script>",
                "<!",
            ]
        )
    )
)
def test_malformed_html_does_not_raise(fragments):
    assert all(
        block.text == block.text.strip() != ""
        for block in leaf_blocks("".join(fragments))
    )


def test_self_trained_model_generalises_to_unseen_layouts(spark, folder):
    model = fit_extractor(spark.read.parquet(f"{folder}/pages.parquet"))
    rows = [
        (
            page_id,
            layout.format(*make_article(4 * page_id), x=f"{prose(99, 40)}."),
            "\n".join(make_article(4 * page_id)),
        )
        for page_id, layout in enumerate(LAYOUTS)
    ]
    results = (
        with_main_text(make_pages(spark, rows), model).orderBy("page_id").collect()
    )
    assert [row.text for row in results] == [row.truth for row in results]


def test_supervised_model_learns_site_with_misleading_markup(spark):
    def make_page(page_id):
        cells = [prose(10 * page_id + i, 5) for i in range(3)]
        html = f"<p>{prose(page_id, 30)}.</p><table><td>{'<td>'.join(cells)}</table><p>{prose(1, 25)}."
        return page_id, html, "\n".join(cells)

    model = fit_extractor(
        make_pages(spark, [*map(make_page, range(20)), (20, "<p>x", None)]), "truth"
    )
    holdout_df = make_pages(spark, map(make_page, range(30, 40)))
    assert with_main_text(holdout_df, model).filter("text = truth").count() == 10
    assert with_main_text(holdout_df, PRIOR_MODEL).filter("text = truth").count() == 0


def test_handles_edge_case_pages_and_empty_input(spark):
    paragraphs = [f"{prose(seed, 12)}." for seed in range(5000)]
    rows = [
        (None, None, ""),
        (1, "", ""),
        *[(2, "<article><p>Short.", "Short.")] * 2,
        (3, "<nav><a href=/>Home</a></nav>", ""),
        (4, "<article><p>" + "<p>".join(paragraphs), "\n".join(paragraphs)),
        (5, "<main>" + "<div>" * 5000 + "Deep down.", "Deep down."),
    ]
    pages_df = make_pages(spark, rows).withColumn("text", F.lit(1))
    results = with_main_text(pages_df, fit_extractor(pages_df)).collect()
    assert len(results) == len(rows) and all(row.text == row.truth for row in results)
    assert fit_extractor(make_pages(spark, [])) is PRIOR_MODEL
    assert with_main_text(make_pages(spark, []), PRIOR_MODEL).collect() == []
