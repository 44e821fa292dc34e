"""Operators over whole texts against plain versions of the same rules, on rows made up here."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from vintage_ledger.llm.components import connected_components
from vintage_ledger.llm.contamination import benchmark_leaks, edits_within
from vintage_ledger.llm.licence_texts import NOTICES, PHRASES
from vintage_ledger.llm.licences import scan_licences
from vintage_ledger.llm.near_duplicates import near_duplicates
from vintage_ledger.llm.secrets import find_secrets, redact
from vintage_ledger.llm.toxicity import fit, score_toxicity

SPACED, ALPHANUMERIC = r"[^\x20\x09-\x0D]+", r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sentence(draw, words):
    return " ".join(f"w{draw.randrange(3000)}" for _ in range(words))


def edited(draw, text, share):
    return " ".join(f"x{draw.randrange(10 ** 6)}" if draw.random() < share else w for w in text.split())


def shingles(text):
    words = re.findall(SPACED, lower(text))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_brute_force(texts):
    draw = random.Random(1)
    rows = [(i, sentence(draw, 60)) for i in range(60)]
    hub = sentence(draw, 200)
    rows += [(100 + i, edited(draw, hub, 0.012)) for i in range(60)] + [(200 + i, hub) for i in range(30)]
    rows += [(300 + i, edited(draw, rows[i][1], 0.02)) for i in range(40)]
    rows += [(400, None), (401, ""), (402, " \t\n"), (403, "One two"), (404, "one  TWO"), (405, "É two"),
             (406, "é two"), (407, sentence(draw, 30_000)), (408, hub + "\u00a0")]
    sets = {i: shingles(t) for i, t in rows}
    top = {i: i for i in sets}

    def find(i):
        while top[i] != i:
            i = top[i]
        return i

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                top[high] = low
    got = {r.doc_id: r for r in near_duplicates(texts(rows)).collect()}
    assert {i: r.component_id for i, r in got.items()} == {i: find(i) for i in sets}
    assert all(r.n_shingles == len(sets[i]) and r.kept == (find(i) == i) for i, r in got.items())


def test_pairs_that_six_minwise_tokens_part_are_linked(texts):
    """Texts of made-up words that share 8 of 10 shingles, chosen for having no early token in common."""
    from vintage_ledger.llm import near_duplicates as module

    pairs = [" ".join(f"w{(i * 13 + k) * 7919 % 1000003}" for k in range(12)) for i in range(60000)]
    batch = pa.RecordBatch.from_pydict({
        "doc_id": list(range(2 * len(pairs))), "text": [f"{text} {end}" for text in pairs for end in ("one", "two")]})
    sketch = np.concatenate([part.column("sketch").flatten().to_numpy().reshape(-1, module.SKETCH)
                             for part in module._sketches(iter([batch]))])
    parted = np.flatnonzero((sketch[::2, :6] != sketch[1::2, :6]).all(axis=1))
    assert len(parted)
    rows = [(2 * int(i) + k, f"{pairs[i]} {end}") for i in parted for k, end in enumerate(("one", "two"))]
    got = {r.doc_id: r.component_id for r in module.near_duplicates(texts(rows), percent=80).collect()}
    assert got == {doc: doc - doc % 2 for doc, _ in rows}


def test_near_duplicates_of_large_dense_and_star_groups(texts, monkeypatch):
    """With small nodes, groups far beyond a node are split and still linked as a whole."""
    from vintage_ledger.llm import near_duplicates as module
    monkeypatch.setattr(module, "NODE_LIMIT", 64)
    monkeypatch.setattr(module, "SHARED_MEMBERS", 16)
    draw = random.Random(2)
    dense = sentence(draw, 400)
    rows = [(i, dense + f" t{i}") for i in range(500)] + [(1000 + i, sentence(draw, 50)) for i in range(100)]
    got = {r.doc_id: r.component_id for r in module.near_duplicates(texts(rows)).collect()}
    assert {got[i] for i in range(500)} == {0}
    assert all(got[i] == i for i in range(1000, 1100))


def test_links_within_a_group_just_below_the_threshold_are_kept(texts, monkeypatch):
    """Texts that share most of their words are no copies (0.83 alike), but each has one among them (0.87)."""
    from vintage_ledger.llm import near_duplicates as module
    monkeypatch.setattr(module, "NODE_LIMIT", 200)
    draw = random.Random(4)
    common = sentence(draw, 196)
    rows = []
    for i in range(0, 1200, 2):
        own = [f"w{draw.randrange(10 ** 9)}" for _ in range(20)]
        copy = [f"x{i}" if k in (3, 9, 15) else w for k, w in enumerate(own)]
        rows += [(i, " ".join([common, *own])), (i + 1, " ".join([common, *copy]))]
    got = {r.doc_id: r.component_id for r in module.near_duplicates(texts(rows)).collect()}
    assert {i: c for i, c in got.items() if c != i - i % 2} == {}


def test_repeated_and_missing_document_ids(texts):
    text = "a b c d e f"
    got = near_duplicates(texts([(5, text), (5, text), (7, text), (None, text), (None, "other words")])).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1, r.kept) for r in got) == [
        (-1, -1, True), (-1, 5, False), (5, 5, True), (5, 5, True), (7, 5, False)]


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (3, 2)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "u long, v long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}}


def test_edited_benchmark_passages_are_found(spark, texts):
    draw = random.Random(3)
    items = [(i, sentence(draw, 12 + 4 * i)) for i in range(12)] + [(50, None), (51, "too short"), (52, "")]
    rows, planted = [(900, None), (901, ""), (902, "word")], set()
    for i, text in items[:12]:
        for k, share in enumerate((0, 0.06, 0.1)):
            leak = edited(draw, text, share)
            if sum(a != b for a, b in zip(leak.split(), text.split())) <= int(0.2 * len(text.split())):
                planted.add((10 * i + k, i))
            rows.append((10 * i + k, f"{sentence(draw, 300)} {leak.upper()}, {sentence(draw, 200)}"))
    rows += [(500 + i, sentence(draw, 400)) for i in range(50)]
    got = benchmark_leaks(texts(rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == planted
    assert all(r.edits == 0 for r in got if r.doc_id % 10 == 0)


def test_benchmark_passages_with_all_allowed_edits_are_found(spark, texts):
    """Edits anywhere, at every other word from the start, and cut beginnings and ends."""
    draw = random.Random(8)
    items = [(i, sentence(draw, 8 + i % 60)) for i in range(240)]
    rows = []
    for i, text in items:
        words = text.split()
        most = len(words) // 5
        mixed = [[w] for w in words]
        for k in draw.sample(range(len(words)), most):
            mixed[k] = draw.choice([[], ["new"], [words[k], "new"]])
        other = [f"x{k}" if k % 2 and k < 2 * most else w for k, w in enumerate(words)]
        even = [f"x{k}" if k % 5 == 4 else w for k, w in enumerate(words)]
        for k, leak in enumerate((sum(mixed, []), other, even, words[most:], words[:len(words) - most])):
            rows.append((10 * i + k, f"{sentence(draw, 50)} {' '.join(leak)} {sentence(draw, 50)}"))
        rows.append((10 * i + 5, " ".join(words[most:])))
    got = benchmark_leaks(texts(rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(i, i // 10) for i, _ in rows}


def test_edit_distance_to_a_stretch_of_text():
    item = np.array([1, 2, 3, 4, 5])
    for text, edits in (([9, 1, 2, 3, 4, 5, 9], 0), ([1, 2, 4, 5], 1), ([1, 7, 2, 3, 8, 4, 5], 2), ([], 5), ([9], 5)):
        assert edits_within(item, np.array(text)) == edits


def test_licence_phrases_match_brute_force_and_notices_add_labels(texts):
    notice = NOTICES["bsd"][0]
    rows = [(0, None), (1, ""), (2, "MIT License, mit-license mit  license"), (3, "the mit licenses"),
            (4, "mit apache license general public license mit"), (5, f"x {notice} y"),
            (6, " ".join(w for i, w in enumerate(notice.split()) if i % 17)), (7, "Licensed under CC BY-NC 4.0."),
            (8, "permission to use"), (9, "é general public license " * 3000), (10, "license mit")]
    got = {r.doc_id: r for r in scan_licences(texts(rows)).collect()}
    for i, text in rows:
        words = re.findall(ALPHANUMERIC, lower(text))
        places = [(at, label) for phrase, label in PHRASES.items() for at in range(len(words))
                  if words[at:at + len(phrase.split())] == phrase.split()]
        starts = [at for at, _ in places]
        r = got[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert 0 <= r.score <= 1
    assert [got[i].labels for i in (5, 6, 7, 8)] == ["bsd", "bsd", "cc-by-nc", ""]


def test_factorization_machine_learns_a_pair_that_weights_alone_miss():
    """Label 1 only where exactly both or neither of two terms occur."""
    draw = np.random.default_rng(4)
    both = draw.random((4000, 2)) < 0.5
    label = (both[:, 0] & both[:, 1]).astype(float)
    sets = [np.flatnonzero(b) + 1 for b in both]
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    model = fit(np.concatenate(sets), row, label)
    predicted = model.score(np.concatenate(sets), row, len(sets)) >= 0.5
    assert (predicted == label).mean() > 0.99
    assert np.abs(model.factor).max() > 0.1


def test_toxicity_on_held_out_documents(spark, texts):
    """Made-up insults mark the toxic rows."""
    draw = random.Random(5)
    rows = [(i, sentence(draw, 40) + (" you zorgling" if i % 6 == 0 else "")) for i in range(1500)]
    labels = spark.createDataFrame([(i, 1, int(i % 6 == 0)) for i in range(1500)] + [(2, 0, None), (None, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    got = {r.doc_id: r for r in score_toxicity(texts(rows + [(9001, None), (9002, "")]), labels).collect()}
    held = [i for i in range(1500) if got[i].held_out]
    assert 200 < len(held) < 400
    assert all(got[i].predicted == int(i % 6 == 0) for i in held)
    assert got[9001].score == got[9002].score < 0.5


def test_secrets_are_found_and_redacted(texts):
    """The credentials here are made up for the test."""
    key = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff"
    rows = [(0, None), (1, ""), (2, f'words token = "{key}" more {key}'), (3, "commit " + key[::-1]),
            (4, "see photo_album_large_image_2021.jpg and 4785380592391139"), (5, "\u0001 plain \u0002 text"),
            (6, f"password: {key[5:]}a" * 1)]
    docs = texts(rows)
    found = find_secrets(docs).collect()
    assert {(r.doc_id, r.candidate) for r in found} >= {(2, key), (6, key[5:] + "a")}
    assert {r.doc_id for r in found} <= {2, 3, 6}
    clean = redact(docs, find_secrets(docs))
    assert clean.columns == docs.columns
    kept = {r.doc_id: r.text for r in clean.collect()}
    assert kept[2] == 'words token = "<secret>" more <secret>'
    assert all(kept[i] == t for i, t in rows if i in (0, 1, 4, 5))


def test_unquoted_credentials_and_passwords_in_addresses_are_found(texts):
    """The credentials here are made up for the test."""
    key = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff"
    secret = {1: f"API_KEY={key}", 2: f"export DB_PASSWORD={key}\nPORT=1", 3: f"GET /v1?access_token={key}&page=2",
              4: f"postgres://admin:{key}@db.example.org:5432/main", 5: f"redis://:x admin:{key}@localhost/0",
              6: f"SERVICE_2_SECRET_KEY={key}", 7: f"see https://{key}@git.example.org/a.git"}
    plain = {11: "write to maria.gonzalez.1984@example.org", 12: "password help: mailto:maria.gonzalez.1984@example.org",
             13: "page=photo_album_large_image_2021.jpg", 14: "key contact maria.gonzalez.1984@mail.example.org"}
    docs = texts([*secret.items(), *plain.items()])
    kept = {r.doc_id: r.text for r in redact(docs, find_secrets(docs)).collect()}
    assert all(key not in kept[i] and "<secret>" in kept[i] for i in secret)
    assert kept[1] == "API_KEY=<secret>" and kept[4] == "postgres://admin:<secret>@db.example.org:5432/main"
    assert {i: kept[i] for i in plain} == plain


def test_redaction_without_ids_and_of_credentials_within_others(texts):
    """The credentials here are made up for the test."""
    key = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff"
    docs = texts([(None, f'token = "{key}"'), (None, "plain"), (1, f'token = "{key}" secret = "{key}90ab77c1"'),
                  (1, "another text"), (2, None)])
    kept = sorted((r.doc_id or 0, r.text or "") for r in redact(docs, find_secrets(docs)).collect())
    assert kept == [(0, "plain"), (0, 'token = "<secret>"'), (1, "another text"),
                    (1, 'token = "<secret>" secret = "<secret>"'), (2, "")]


@pytest.mark.parametrize("operator", [near_duplicates, scan_licences, find_secrets])
def test_empty_tables_give_empty_results(texts, operator):
    assert operator(texts([])).collect() == []


def test_empty_inputs_beside_documents(spark, texts):
    no_items = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_leaks(texts([(1, "a b c")]), no_items).collect() == []
    no_labels = spark.createDataFrame([], "doc_id long, toxic int")
    (row,) = score_toxicity(texts([(1, "a b c")]), no_labels).collect()
    assert row.score < 0.5 and row.predicted == 0
    assert score_toxicity(texts([]), no_labels).collect() == []
