"""Text and benchmark items that are easily lost: made-up pages with telling class names, and short items."""

import pytest

from vintage_ledger.llm.contamination import benchmark_leaks
from vintage_ledger.llm.extraction import main_text

STORY = "The council met on Monday and agreed on next year's budget after a long debate."


@pytest.mark.parametrize("page, text", [
    (f'<div class="content has-sidebar"><p>{STORY}</p></div><div class="date">Today</div>', STORY),
    (f'<article class="no-comments"><p>{STORY}</p></article><div>Today</div>', STORY),
    (f'<article><p class="byline">By A. Writer</p><p>{STORY}</p></article>', f"By A. Writer\n{STORY}"),
    (f'<header>Site</header><article><header><h1>Budget</h1></header><p>{STORY}</p></article>', f"Budget\n{STORY}"),
    (f'<article><p>{STORY}</p><div class="sidebar">More</div></article>', STORY)])
def test_names_and_headers_do_not_hide_the_article(page, text):
    assert main_text(page, [])[0] == text


def test_short_items_are_found_word_for_word(spark, texts):
    items = spark.createDataFrame([(1, "What is the capital of France"), (2, "two plus two"), (3, "of the"), (4, None)],
                                  "item_id long, text string")
    documents = texts([(1, "Question: what is the capital of France? Paris."), (2, "What was the capital of France"),
                       (3, "So two plus two, of the"), (4, "two plus"), (5, None)])
    found = benchmark_leaks(documents, items).collect()
    assert {(r.doc_id, r.item_id, r.edits, r.first_word) for r in found} == {(1, 1, 0, 1), (3, 2, 0, 1)}
