import html
import re
from itertools import compress, product

import numpy as np
import pytest

from meterhouse.llm import extraction, queries
from meterhouse.llm.dom import DomForest
from meterhouse.llm.layouts import generate_labelled_layouts
from meterhouse.llm.tables import SCHEMAS, read_corpus_table
from meterhouse.sources.tables import literal_table
from tests.llm.corpus import row_multiset, read_stored_rows, with_clashing_columns

# Synthetic pages in which all boilerplate contains the word "junk".
STORY = ("A sentence of the story. " * 12).strip()
JUNK = "Some junk that reads well. " * 9
BODY = (
    f"<h1>Title</h1><p>{STORY}<p>Short &amp; <b>bo</b>ld<br>end<script>junk</script>."
)
BODY += f"<p>{STORY}</p>"
MAIN_TEXT = f"Title {STORY} Short & bold end. {STORY}"
LINKS = "<ul>" + "<li><a href='/'>junk</a>" * 5 + "</ul>"
LAYOUTS = [
    f"<header><p>junk</p><nav>{LINKS}</nav></header><main><article>{BODY}<aside>{JUNK}</aside>"
    f"</article><section id='comments'>{f'<article><p>{JUNK * 3}</p></article>' * 3}</section>"
    "</main>",
    f"<div class='cookieBanner'>{JUNK}</div><div class='wrap has-sidebar'><div class='post'>{BODY}"
    f"<div class='ad-slot'>junk</div></div><div class='sidebar'><p>{JUNK}</p></div></div>",
    f"<div class='a1'>{LINKS}</div><div class='b2'>{BODY}</div><div class='c3'>junk junk</div>",
    f"<form><table><tr><td>{LINKS}<td>{BODY}<tr><td class='footer'>junk</table></form>",
    f"<article>{BODY}<div hidden>junk</div><form><p>junk<input></form><div class='comment-list'>"
    f"<div><p>{JUNK}</div></div></article><footer>{JUNK}",
]


def pages(spark, rows):
    return with_clashing_columns(
        literal_table(spark, rows, SCHEMAS["pages"]).coalesce(2)
    )


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return extraction.train_extractor(read_corpus_table(spark, small_dir, "pages"))


def test_extracts_exact_article_text_from_all_crawled_pages(spark, large_dir):
    expected = []
    for page_id, url, page in read_stored_rows(
        large_dir, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]+>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert len(expected) > 10 * extraction.MAX_TRAINING_PAGES
    assert row_multiset(queries.main_text(spark, large_dir)) == row_multiset(expected)


@pytest.mark.parametrize("number", range(len(LAYOUTS)))
def test_hand_written_layouts(model, number):
    assert extraction.extract_main_text_batch([LAYOUTS[number]], model) == [MAIN_TEXT]


@pytest.mark.parametrize(
    "layout",
    [
        f"<nav>{LINKS}</nav><article class='post tag-social has-comments'>%s</article>",
        f"<div class='cookiebar'>{JUNK}</div><div class='maincontent'>%s</div>"
        f"<div class='commentlist'>{f'<p>{JUNK * 2}</p>' * 4}</div>",
        f"<div role='main'>%s</div><div role='complementary'><p>{JUNK * 3}</p></div>",
    ],
)
def test_extracts_short_article_without_headline(model, layout):
    assert extraction.extract_main_text_batch([layout % f"<p>{STORY}</p>"], model) == [
        STORY
    ]


def test_held_out_layouts(model):
    held_out_pages = generate_labelled_layouts(300, seed=1)
    forests = [DomForest([page]) for page in held_out_pages]
    expected = [" ".join(filter(None, compress(f.texts, f.label))) for f in forests]
    assert (
        np.mean(
            np.array(extraction.extract_main_text_batch(held_out_pages, model))
            == expected
        )
        > 0.85
    )


def test_tree_decoding_matches_brute_force():
    rng = np.random.default_rng(0)
    for _ in range(20):
        parents = np.array([0, *(rng.integers(node) for node in range(1, 8))])
        log_odds = rng.normal(size=8)
        candidates = map(np.array, product([False, True], repeat=8))
        best = max((c for c in candidates if (c <= c[parents]).all()), key=log_odds.dot)
        assert (extraction.decode_tree(parents, log_odds) == best).all()


def test_handles_empty_malformed_and_large_pages(spark, model):
    nested_html = f"<article>{'<div>' * 3000}{BODY}"
    long_html = f"<article><h1>Title</h1>{f'<p>{STORY}</i></span>' * 5000}"
    rows = [(None, None, None), (1, "u", ""), (1, "u", "<![bad[ x ]]><script>junk")]
    rows += [(2, None, nested_html), (3, "u", long_html), (3, "u", long_html)]
    texts = ["", "", "", MAIN_TEXT, *[" ".join(["Title", *[STORY] * 5000])] * 2]
    actual = extraction.extract_main_text(pages(spark, rows), model)
    expected = [
        (page_id, url, text, "clash") for (page_id, url, _), text in zip(rows, texts)
    ]
    assert row_multiset(actual.select("page_id", "url", "text", "key")) == row_multiset(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    model = extraction.train_extractor(pages(spark, []), n_layouts=20)
    assert extraction.extract_main_text(pages(spark, []), model).collect() == []


def test_character_references_of_any_length_are_decoded():
    # Deliberately malformed: these exceed Python's digit limit for str-to-int conversion.
    padded, huge = f"&#{'0' * 5000}233;", f"&#{'9' * 5000};"
    forest = DomForest(
        [f'<p title="{huge}">caf{padded} {huge} &#x{"f" * 5000}; &#00000000;</p>']
    )
    assert forest.texts[-1] == "café \ufffd \ufffd \ufffd"
