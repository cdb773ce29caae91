"""Test main text extraction: maximum subarray search and accuracy on held-out synthetic pages."""

import html
import random
import re

import pytest

from stallhouse.llm import main_text, queries
from tests.llm.support import generate_text, read_shared_rows, with_colliding_columns
from tests.support import collect_by_key, get_data_folder, collect_rows


def test_max_subarray_matches_brute_force():
    rng = random.Random(1)
    for size in [*range(30)] * 10:
        scores = [rng.randrange(-4, 4) for _ in range(size)]
        start, stop = main_text.find_max_subarray(scores)
        subarrays = (scores[a:b] for a in range(size + 1) for b in range(a, size + 1))
        assert sum(scores[start:stop]) == max(map(sum, subarrays))
    assert main_text.find_max_subarray([2, -5, 2]) == (0, 1)


def create_pages_df(spark, rows):
    return spark.createDataFrame(
        rows, "page_id bigint, html string, first int, last int"
    )


@pytest.fixture(scope="module")
def priors(spark):
    return main_text.learn_weights(create_pages_df(spark, []))


LONG_TEXT = generate_text("article", 40)


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<article><h1>T</h1><p>a <b>b</b>c\n&amp;&#233;&lt;p&gt;<p>d<br>e</article>",
            "T\na bc &é<p>\nd\ne",
        ),
        (
            f"<article><p>a</p><div class='ad-top'><p>{LONG_TEXT}</div><p>b</article>",
            "a\nb",
        ),
        (
            f"<main><article><p>short</p></article><section id=comments>{LONG_TEXT}</section></main>",
            "short",
        ),
        (
            f"<article><header><h1>T</h1></header><p>a<form>{LONG_TEXT}</form></article>",
            "T\na",
        ),
        (f"<article></article><div class=ad>{LONG_TEXT}</div><footer>{LONG_TEXT}", ""),
        (
            f"<header>{LONG_TEXT}</header><p title='a>b'>x <a href=/>y</a></p><aside>{LONG_TEXT}</aside>",
            "x y",
        ),
        (
            "<title>t</title><script>a='</p>'</script><!-- <p>c --><p>1 < 2<p hidden>x<p",
            "1 < 2",
        ),
        (
            f"<body class=sidebar><form><div class=has-sidebar><p>{LONG_TEXT}</div></form>",
            LONG_TEXT,
        ),
        ("<div>" * 20_000 + LONG_TEXT + "<a " * 50_000, LONG_TEXT),
        ("plain &#" + "9" * 5000 + "; text", "plain � text"),
    ],
    ids=range(10),
)
def test_removes_boilerplate_and_handles_malformed_html(priors, page, text):
    assert main_text.extract_article(page, priors) == text


def generate_non_semantic_page(seed):
    """Return a page without semantic markup, plus its article's start offset, end offset and text."""
    rng = random.Random(seed)
    blocks = [
        generate_text((seed, n), rng.choice([2, 6, 40, 90]))
        for n in range(rng.randrange(2, 8))
    ]
    blocks.insert(1, generate_text(seed, 60))
    links = "".join(
        f"<li><a href=#>{generate_text((seed, -n), 3)}</a></li>" for n in range(1, 9)
    )
    prefix = f"<html><body><div><div>{generate_text(-seed, 6)}</div><ul>{links}</ul></div><div>"
    article = "<table><tr><td>" + "</td></tr><tr><td>".join(blocks)
    suffix = f"</td></tr></table></div><div><div>{generate_text(seed + 0.5, 12)}</div><ul>{links}</ul></div>"
    return (
        prefix + article + suffix,
        len(prefix),
        len(prefix + article),
        "\n".join(blocks),
    )


def test_learned_weights_generalize_to_held_out_pages(spark, priors):
    labelled_df = create_pages_df(
        spark, [(n, *generate_non_semantic_page(n)[:3]) for n in range(100)]
    )
    learned_weights = main_text.learn_weights(labelled_df, ("first", "last"))
    held_out_pages = [generate_non_semantic_page(n) for n in range(100, 300)]

    def accuracy(weights):
        return (
            sum(
                main_text.extract_article(page, weights) == text
                for page, *_, text in held_out_pages
            )
            / 200
        )

    assert accuracy(learned_weights) >= 0.98 > accuracy(priors)


def test_returns_one_row_per_input_row(spark, priors):
    long_text = generate_text("long", 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "<p>a"),
        (3, "<p>a"),
        (None, f"<article>{long_text}"),
    ]
    pages_df = with_colliding_columns(
        create_pages_df(spark, [(*row, None, None) for row in rows]), "text"
    )
    extracted_df = main_text.extract_main_text(
        pages_df, main_text.learn_weights(pages_df, ("first", "last"))
    )
    assert collect_rows(extracted_df, "page_id", "text") == [
        (None, long_text),
        (1, ""),
        (2, ""),
        (3, "a"),
        (3, "a"),
    ]
    assert main_text.extract_main_text(create_pages_df(spark, []), priors).isEmpty()


def test_page_texts_match_reference_on_shared_dataset(spark):
    def extract_reference_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    texts = {
        row["page_id"]: extract_reference_text(row["html"])
        for row in read_shared_rows("pages", "sf0.1")
    }
    result = collect_by_key(
        queries.page_texts(spark, get_data_folder("sf0.1")),
        "page_id",
        "text",
        "n_chars",
    )
    assert result == {page_id: (text, len(text)) for page_id, text in texts.items()}
