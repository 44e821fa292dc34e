"""Operators that weigh each text against the whole corpus, compared with plain counting on made-up rows."""

import hashlib
import math
import os
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from vintage_ledger.llm import language_model
from vintage_ledger.llm.alignment import Vocabularies, align_tokenizers
from vintage_ledger.llm.filter_audit import audit_filters, audit_orders, union_size
from vintage_ledger.llm.language_model import score_texts
from vintage_ledger.llm.perfect_hash import PerfectHash

DRAW = random.Random(7)
WORDS = ["the", "The", "of", "straße", "naïve", "<s>", "<|endoftext|>", "x" * 40, "don't", "3,141", "日本語", "a▁b", "&", "🙂"]
GAPS = [" ", " ", " ", " ", "\n", "  ", "\t", " \n ", "\r\n"]
#: Odd texts: null, empty, blank, edges of white space, a very long one, repeated ones.
ODD = [None, "", " ", "\n", " lead", "trail ", "a  b", "▁", "the of " * 20_000, "same same", "same same", "Same same"]
ROWS = list(enumerate(ODD + ["".join(w + DRAW.choice(GAPS) for w in DRAW.choices(WORDS, k=DRAW.randint(1, 90))) for _ in range(60)]))


# Language model -------------------------------------------------------------------

def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


@pytest.mark.parametrize("model_bytes", [10**9, 0], ids=["broadcast", "in segments"])
def test_base_scores_equal_plain_counts(spark, texts, monkeypatch, model_bytes):
    monkeypatch.setattr(language_model, "SEGMENT_TEXT", 50_000)  # several segments
    rows = [*ROWS, (3, "the of"), (3, "the of"), (None, "of the")]
    got = score_texts(texts(rows), F.col("doc_id") % 7 == 2, model_bytes=model_bytes).collect()
    seen = Counter(t for i, text in rows if i is None or i % 7 != 2 for t in tokens(text))
    total, different = sum(seen.values()), len(seen)

    def expected(i, text):
        own = tokens(text)
        base = sum(math.log10((seen[t] + 1) / (total + different + 1)) for t in own)
        return str(i), i is not None and i % 7 == 2, len(own), sum(t in seen for t in own), total, round(base, 5)

    assert sorted((str(r.doc_id), *r[1:5], round(r.base_score, 5)) for r in got) == sorted(expected(*r) for r in rows)
    assert all(r.score <= 0 and math.isfinite(r.score) for r in got)


def test_runs_of_words_are_learned_alike_in_both_ways(spark, texts):
    order = "one two three four five six seven eight nine ten".split()
    shuffled = [DRAW.sample(order, 10) for _ in range(50)]
    rows = [(k, " ".join(order)) for k in range(50)] + [(100 + k, " ".join(x)) for k, x in enumerate(shuffled)]
    scores = [{r.doc_id: r.score for r in score_texts(texts(rows), F.col("doc_id") % 10 == 0, order, size).collect()}
              for order, size in ((2, 10**9), (2, 0), (3, 10**9))]
    assert scores[0] == pytest.approx(scores[1])
    for found in scores:  # the usual order is likelier than all others, in texts not learned from too
        assert found[0] > max(found[100 + k] for k, x in enumerate(shuffled) if x != order)


def test_a_model_in_segments_moves_texts_once_and_asks_for_each_word_once(spark, texts):
    scored = score_texts(texts([(k, "to be or not to be") for k in range(50)]), F.lit(False), model_bytes=0)
    assert len(scored.collect()) == 50
    plan = scored._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "ReusedExchange" in plan
    block = pa.table({"block": [0] * 50, "held_out": [False] * 50, "text": ["to be or not to be"] * 50})
    asked = language_model._ask(3, 2)(block)
    assert sum(len(x) for x in asked.column("words").to_pylist()) == 8 * len({"to", "be", "or", "not", "end"})


def test_language_model_without_training_texts(spark, texts):
    assert score_texts(texts([]), F.lit(False)).collect() == []
    for size in (10**9, -1):
        row, = score_texts(texts([(1, "a b")]), F.lit(True), model_bytes=size).collect()
        assert tuple(row) == (1, True, 3, 0, 0, 0.0, 0.0)


# Tokenizer alignment --------------------------------------------------------------

def aligned(text, a, b, vocabularies):
    """Groups of token ids by walking both token sequences; None where a tokenizer changes the text."""
    if not text:
        return None
    sides = [(a.encode(f" {text}", add_special_tokens=False).ids, vocabularies.a_bytes), (b.encode(text), vocabularies.b_bytes)]
    if any(b"".join(known[i] for i in ids) != f" {text}".encode() for ids, known in sides):
        return None
    ends = [np.cumsum([len(known[i]) for i in ids]).tolist() for ids, known in sides]
    groups, done = [], [0, 0]
    for end in sorted(set(ends[0]) & set(ends[1])):
        reached = [place.index(end, k) + 1 for place, k in zip(ends, done)]
        groups.append([ids[k:n] for (ids, _), k, n in zip(sides, done, reached)])
        done = reached
    return groups


@pytest.mark.parametrize("lookup_bytes", [10**9, 2000], ids=["one pass", "several passes"])
def test_alignment_equals_a_walk_over_both_token_sequences(spark, texts, lookup_bytes):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    with open(files[0], encoding="utf-8") as x, open(files[1], "rb") as y:
        vocabularies = Vocabularies.of(x.read(), y.read())
    groups = {i: aligned(text, a, b, vocabularies) for i, text in ROWS}
    links = {i: [(p, q) for x, y in g or [] for p in x for q in y] for i, g in groups.items()}
    count = Counter(pair for own in links.values() for pair in set(own))
    best = Counter()
    for (p, _), n in count.items():
        best[p] = max(best[p], n)
    expected = {}
    for i, g in groups.items():
        written = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in g or [])
        expected[i] = (sum(len(x) for x, _ in g or []), sum(len(y) for _, y in g or []), len(g or []), len(links[i]),
                       sum(count[p] == best[p[0]] for p in links[i]), sum(count[p] for p in links[i]),
                       hashlib.sha256(written.encode()).hexdigest() if g else "")
    got = align_tokenizers(texts(ROWS), lookup_bytes=lookup_bytes).collect()
    assert len(got) == len(ROWS) and {r.doc_id: tuple(r)[1:] for r in got} == expected
    assert sum(g is None for g in groups.values()) >= 3


def test_alignment_of_nothing(spark, texts):
    assert align_tokenizers(texts([])).collect() == []
    assert [tuple(r) for r in align_tokenizers(texts([(None, None), (1, "")])).collect()] == [
        (None, 0, 0, 0, 0, 0, 0, ""), (1, 0, 0, 0, 0, 0, 0, "")]


def test_perfect_hash_gives_every_key_its_own_place():
    keys = np.unique(np.random.default_rng(3).integers(0, 2**40, 20_000))
    for own in (keys, keys[:1], keys[:0]):
        places = PerfectHash.from_bytes(PerfectHash.of(own).to_bytes())
        assert sorted(places.places(own)) == list(range(len(own)))
        assert places.places(keys).max(initial=-1) < max(1, len(own))


# Filter audit ---------------------------------------------------------------------

def test_union_sizes_equal_those_of_sets():
    for _ in range(300):
        lists = [sorted(DRAW.sample(range(60), DRAW.randint(0, 40))) for _ in range(DRAW.randint(0, 5))]
        assert union_size(lists) == len(set().union(*lists))


def test_audit_equals_running_the_filters_one_by_one(spark):
    texts = ["", None, "word " * 60, " ".join(f"w{k}" for k in range(70)), " ".join(f"W{k}" for k in range(70)), "A $ b",
             "same text", "same text", "same text", "x" * 100_000]
    rows = [(70_000 * k if k % 3 else k, DRAW.choice(texts), DRAW.choice(["s", "t", None, ""])) for k in range(1, 120)]
    labels = [(i, DRAW.choice([0, 1, None]), DRAW.choice([0, 1])) for i, *_ in rows[::2]]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns(
        {name: F.lit("clash") for name in ("part", "id", "A", "good", "range", "filters")})
    first = {}
    for i, text, _ in sorted(rows, key=lambda r: r[0]):
        first.setdefault(text or "", i)
    fails = {}
    for i, text, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        verdicts = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                    "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                    "E": first[text] < i}
        fails.setdefault(source or "", {})[i] = {f for f, failed in verdicts.items() if failed}
    good, toxic = ({label[0] for label in labels if label[k] == 1} for k in (1, 2))
    expected = {}
    for part, own in fails.items():
        removals = Counter()
        for order in permutations("ABCDE"):
            left = set(own)
            for step, f in enumerate(order, 1):
                gone = {i for i in left if f in own[i]}
                failing = {i for i in own if f in own[i]}
                expected[part, "".join(order), step] = [
                    len(left - gone), len(gone), len(failing - left), sum(own[i] == {f} for i in own),
                    len(gone & good), len(gone & toxic)]
                left -= gone
                removals[f] += len(gone)
        for key in [k for k in expected if k[0] == part]:
            expected[key].append(removals[key[1][key[2] - 1]])
    got = audit_filters(documents, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert len(got) == 600 * len(fails) and {tuple(r)[:3]: list(r)[3:] for r in got} == expected


def test_audit_of_few_or_no_documents(spark):
    schema = "id long, part string, A boolean, B boolean, good boolean, toxic boolean"
    assert audit_orders(spark.createDataFrame([], schema), "AB").collect() == []
    rows = [(1, "p", True, None, None, True), (1, "p", None, True, None, True), (2, "p", None, False, True, None)]
    got = {(r.filter_order, r.step): tuple(r)[3:] for r in audit_orders(spark.createDataFrame(rows, schema), "AB").collect()}
    assert got == {("AB", 1): (1, 1, 0, 0, 0, 1, 1), ("AB", 2): (1, 0, 1, 0, 0, 0, 1),
                   ("BA", 1): (1, 1, 0, 0, 0, 1, 1), ("BA", 2): (1, 0, 1, 0, 0, 0, 1)}
