"""Operators on pages, vectors and sources against plain versions, on rows made up here."""

import gzip
import os
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from vintage_ledger.llm.archives import arc_records, convert_archives, read_arc, read_warc
from vintage_ledger.llm.extraction import extract_main_text
from vintage_ledger.llm.mixing import apportion, mix_sources, targets
from vintage_ledger.llm.neighbours import nearest_neighbours
from vintage_ledger.llm.urls import judge_urls
from vintage_ledger.sources.store import shared_dir

RULES = {"org/": "allow", "example.org/es/": "block", "com/fr/": "allow", "com/de/": "block"}


def test_url_rules_and_vocabulary(spark):
    cases = {
        "http://A.example.org/es/1?q": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "x://y.com/de/#a": ("y.com", "/de/", "com/de/", "block"),
        "http://casino-win.com": ("casino-win.com", "", None, "block"),
        "http://free-bets.net/x": ("free-bets.net", "/x", None, "block"),
        "http://free-software.net/x": ("free-software.net", "/x", None, "allow"),
        "http://sussexxx.net/winners": ("sussexxx.net", "/winners", None, "allow"),
        "http://a.net?x=/y": ("a.net", "", None, "allow"),
        "http://a.net/b://c/d": ("a.net", "/b://c/d", None, "allow"),
        "no host/xxx": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "h", "r") for i, u in enumerate(cases)],
                                  "page_id long, url string, host string, rule string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, RULES).collect()}
    assert got == dict(enumerate(cases.values()))


PAGE = """<html><head><title>T</title></head><body><nav><a href="/">Home</a></nav>
<div class="layout"><div class="ad">Buy</div><div class="{name}"><h1>Head &amp;
 tail</h1><p>One <b>bold</b>ly <a href="x">linked</a> text.<br>Next<p>Two &lt;b&gt;
<script>var x = "</p>";</script><!-- no --><div class="comments">Nice!</div></div></div>
<footer>&copy; me</footer></body></html>"""


def test_main_text(spark):
    text = "Head & tail\nOne boldly linked text. Next\nTwo <b>"
    rows = [(i, f"http://h.com/{i}", PAGE.format(name=f"post p{i}")) for i in range(3)]
    rows += [(10, None, None), (11, "http://h.com/", ""), (12, "http://h.com/", "<p>bare"), (13, None, "just text"),
             (14, "http://k.com", '<div class="with-sidebar"><p>All of it.</p></div>')]
    got = {r.page_id: r for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
           .collect()}
    assert {i: r.text for i, r in got.items()} == {
        0: text, 1: text, 2: text, 10: "", 11: "", 12: "bare", 13: "just text", 14: "All of it."}
    assert got[0].n_chars == len(text) and got[0].url == "http://h.com/0"


def test_an_article_of_several_containers_stays_whole(spark):
    words = "a line of the story that goes on for a while"
    inside = (f"<article><h1>T</h1><section class='a'><p>{words}</p><blockquote>{words}</blockquote></section>"
              f"<section class='b'>{words}</section></article><div>aside from it</div>")
    beside = (f"<div class='story'><div id='x'>{words}</div><div class='y'>{words}</div><div class='z'>{words}</div></div>"
              "<div>aside from it</div>")
    rows = [(1, "http://a.com/", inside), (2, "http://b.com/", beside)]
    got = {r.page_id: r.text for r in extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "\n".join(["T", *[words] * 3]), 2: "\n".join([words] * 3)}


def test_pages_of_rarer_templates_keep_their_article(spark):
    words = "a line of the story that goes on for a while"
    common = f"<html><body><div><p>{words}</p><p>{words}</p></div></body></html>"
    rarer = f"<html><body><div>Today</div><main><p>{words}</p><p>{words}</p></main></body></html>"
    single = f"<html><body><div>Today</div><section><p>{words}</p><p>{words}</p></section></body></html>"
    rows = [(i, "http://a.com/", single if i == 0 else rarer if i % 10 == 0 else common) for i in range(60)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.text for r in got} == {f"{words}\n{words}"}
    assert {r.page_id: r.container for r in got if r.page_id < 11} == {
        0: "/html/body/section", **dict.fromkeys(range(1, 10), "/html/body/div"), 10: "/html/body/main"}


def test_neighbours_reach_their_recall(spark):
    draw = np.random.default_rng(6)
    vectors = draw.normal(size=(3000, 16)).astype(np.float32)
    vectors[1000:1900] = vectors[0]  # one vector holds nearly a third of all rows
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [1.0]), (None, rows[5][1]),
           (5200, [None] * 16)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = nearest_neighbours(frame, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()
    got: dict = {}
    for r in found:
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(got) == list(range(0, 3000, 50)) and all(len(g) == 5 for g in got.values())
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for query, near in got.items():
        cosine = unit @ unit[query]
        assert all(abs(cosine[i] - score) < 1e-12 for i, score in near)
        cosine[query] = -2
        hits += len({i for i, _ in near} & set(np.lexsort((np.arange(3000), -np.round(cosine, 12)))[:5].tolist()))
    assert hits >= 0.9 * 5 * len(got)
    assert [i for i, _ in got[0]] == [1000, 1001, 1002, 1003, 1004]
    assert [i for i, _ in got[1000]] == [0, 1001, 1002, 1003, 1004]


def test_neighbours_of_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert nearest_neighbours(spark.createDataFrame([], schema), F.col("vec_id") % 50 == 0).collect() == []
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [2.0, 2.0])], schema)
    got = nearest_neighbours(few, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.rank, r.vec_id) for r in got] == [(1, 1), (2, 2)]


def test_apportionment_follows_the_highest_quotients():
    draw = np.random.default_rng(7)
    for _ in range(40):
        votes, most = draw.integers(0, 50, 6).astype(float), draw.integers(0, 30, 6)
        seats, held = int(draw.integers(0, 60)), np.zeros(6, dtype=int)
        for _ in range(seats):
            quotients = np.where((held < most) & (votes > 0), votes / (2 * held + 1), -1)
            if quotients.max() < 0:
                break
            held[quotients.argmax()] += 1
        assert apportion(votes, seats, most).tolist() == held.tolist()


def test_targets_stop_at_three_times_the_size():
    assert targets([10, 100, 100], [5, 2, 1]).tolist() == [30.0, 120.0, 60.0]
    assert targets([0, 0], [5, 2]).tolist() == [0.0, 0.0]


def test_mix_meets_its_targets(spark, texts, monkeypatch):
    from vintage_ledger.llm import mixing
    monkeypatch.setattr(mixing, "SHARD_WORDS", 5_000)
    names = [None, "a", "b", "c", "é"]
    rows = [(i, "w " * (1 + i * 37 % 200)) for i in range(1000)] + [(2000, None), (2001, ""), (2002, "w " * 9000)]
    docs = texts(rows, source=lambda i: names[i % 5] if i % 3 else "a")
    got = mix_sources(docs).collect()
    again = {r.doc_id: r.taken for r in mix_sources(docs.repartition(7)).collect()}
    assert {r.doc_id: r.taken for r in got} == again and len(got) == len(rows)
    sizes = {i: len((t or "").split()) for i, t in rows}
    assert all(r.size == sizes[r.doc_id] and 0 <= r.taken <= 3 * r.size for r in got)
    by_source: dict = {}
    for r in got:
        taken, size, target = by_source.get((r.source_size, r.target), (0, 0, 0))
        by_source[r.source_size, r.target] = taken + r.taken, size + r.size, r.target
    assert abs(sum(t for _, _, t in by_source.values()) - sum(sizes.values())) < 1e-6
    for (source_size, target), (taken, size, _) in by_source.items():
        assert size == source_size and abs(taken - target) < 200
    assert mix_sources(texts([])).collect() == []


def _arc(version, records):
    """A made-up ARC file."""
    names, more = {1: (b"URL IP-address Archive-date Content-type Archive-length", b""),
                   2: (b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename "
                       b"Archive-length", b" 200 - - 0 f.arc")}[version]
    head = b"%d 0 Org\n" % version + names + b"\n"
    out = b"filedesc://f.arc 0.0.0.0 20010203040506 text/plain%s %d\n" % (more, len(head)) + head + b"\n"
    for url, body in records:
        out += url + b" 1.2.3.4 20010203040506 text/html%s %d\n" % (more, len(body)) + body + b"\n"
    return out


def test_archives_convert_and_read_back(spark, tmp_path):
    http = b"HTTP/1.0 200 OK\r\nX: y\r\n\r\n"
    long = "é\r\n\r\nWARC/1.0\r\n".encode() * 90
    one = _arc(1, [(b"http://a/1", http + long), (b"http://a/2", http + b"\n\nfiledesc://x 1\n"), (b"dns:a", b"1.2.3.4")])
    two = _arc(2, [(b"http://b/1", http + long), (b"http://b/2", http), (b"http://b/3", http + b"\xff\x00" * 700)])
    (tmp_path / "one.arc").write_bytes(one)
    (tmp_path / "two.arc.gz").write_bytes(gzip.compress(two))
    payloads = {"http://a/1": long, "http://a/2": b"\n\nfiledesc://x 1\n", "http://b/1": long, "http://b/2": b"",
                "http://b/3": b"\xff\x00" * 700, "dns:a": b"1.2.3.4"}
    read = {r.uri: bytes(r.payload) for r in read_arc(spark, str(tmp_path)).where("record_kind <> 'warcinfo'").collect()}
    assert read == payloads
    warc = os.path.join(shared_dir(spark), uuid.uuid4().hex)
    convert_archives(spark, str(tmp_path), warc)
    got = {r.uri: r for r in read_warc(spark, warc).where("record_type <> 'warcinfo'").collect()}
    assert {u: r.payload_bytes for u, r in got.items()} == {u: len(p) for u, p in payloads.items()}
    assert got["http://a/1"].record_type == "revisit" and got["http://a/1"].refers_to_uri == "http://b/1"
    assert got["http://a/1"].payload_digest == got["http://b/1"].payload_digest
    assert {u: bytes(r.payload) for u, r in got.items() if r.record_type != "revisit"} == {
        u: p for u, p in payloads.items() if u != "http://a/1"}
    assert got["dns:a"].record_type == "resource" and got["dns:a"].date == "2001-02-03T04:05:06Z"


def test_damaged_archives_are_refused():
    with pytest.raises(ValueError, match="ends early"):
        list(arc_records(_arc(1, [(b"http://a", b"body")])[:-3], "f"))
    with pytest.raises(ValueError, match="header fields"):
        list(arc_records(_arc(1, []) + b"http://a 1.2.3.4 5\n", "f"))
