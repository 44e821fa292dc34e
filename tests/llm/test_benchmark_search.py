"""The benchmark search against the edit distance of every item to every text, on made-up words."""

import random

import numpy as np

from vintage_ledger.llm import contamination as module


def edit_distance_within(item: list[str], text: list[str]) -> int:
    """Fewest word edits between ``item`` and any stretch of ``text``, one cell at a time."""
    above = [0] * (len(text) + 1)
    for word in item:
        row = [above[0] + 1]
        for k, other in enumerate(text):
            row.append(min(above[k] + (word != other), above[k + 1] + 1, row[k] + 1))
        above = row
    return min(above)


def test_search_agrees_with_the_edit_distance_of_all_pairs(spark, texts):
    draw = random.Random(21)
    words = [f"w{i}" for i in range(40)]
    items = [(i, [draw.choice(words) for _ in range(draw.randrange(3, 30))]) for i in range(60)]
    rows = []
    for i in range(150):
        leak = list(items[i % 60][1])
        for _ in range(draw.randrange(0, len(leak) // 3 + 1)):
            leak[draw.randrange(len(leak))] = draw.choice(words)
        rows.append((i, [draw.choice(words) for _ in range(40)] + leak + [draw.choice(words) for _ in range(40)]))
    expected = {}
    for d, text in rows:
        for i, item in items:
            edits = edit_distance_within(item, text)
            if edits <= (len(item) // 5 if len(item) >= 8 else 0):
                expected[d, i] = edits
    found = module.benchmark_leaks(texts([(d, " ".join(t)) for d, t in rows]), spark.createDataFrame(
        [(i, " ".join(item)) for i, item in items], "item_id long, text string")).collect()
    assert len(expected) > 80 and {(r.doc_id, r.item_id): r.edits for r in found} == expected


def test_very_common_passages_are_compared_in_parts(monkeypatch):
    """Items that share their words with each other and the text collide everywhere."""
    class Row:
        def __init__(self, item_id, text):
            self.item_id, self.text = item_id, text

    index = module._index([Row(i, f"one two three four five six seven eight nine {i}") for i in range(50)])
    code = np.tile(index.items[7][1], 20)
    first = np.array([0, 100, len(code)])
    whole = module._proposals(index, code, first, 0.2)
    monkeypatch.setattr(module, "MOST_COLLISIONS", 1000)
    assert whole and module._proposals(index, code, first, 0.2) == whole
