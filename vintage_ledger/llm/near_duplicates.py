"""Groups of near-duplicate documents by a chosen-path set similarity join.

Every document is the set of its five-word shingles.  Documents branch into the nodes of
several independent trees by minwise tokens of their set: two sets of similarity s choose
the same token with probability s.  Small nodes are compared exhaustively on the full
sets; larger ones branch again, on several further tokens at once and in as many
branches as keep a pair at the threshold together once on average.  A node that shrinks no
more than pairs at the threshold part holds copies of one text; its members are compared in
blocks that share the same randomly chosen members, so that the whole node is linked without
comparing all pairs.  Members so multiply by little more than one for each time that a node
branches, whatever the size and likeness of a group.

Branching and blocks may part a linked pair.  So documents of large nodes meet once more, in
branches that together keep practically every pair at the threshold.  There only members of
different components need comparing, all of them: those whose sketches tell that they may be
linked are compared on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .storage import by_batch, broadcast_if_small, durable
from .words import SPACED, WordReader, mix, runs, slices

SHINGLE_WORDS = 5
SKETCH = 64
TREES = 6
#: Further trees of a single level.  A pair that no tree keeps together is never compared; with all of these that
#: happens to one pair in a hundred million at 80 percent.
FLAT_TREES = 6
#: Nodes of up to this many documents are compared exhaustively.
NODE_LIMIT = 1000
#: A larger node branches by up to this many tokens at once.
TOKENS = 8
#: Least chance that one branch keeps a pair at the threshold together.  There are as many branches as keep it
#: together once on average; more of them would copy the node's members faster than the branches shrink.
TOGETHER = 0.25
BRANCHES = 4
SHARED_MEMBERS = 48
#: Largest chance that the last branches part a pair at the threshold everywhere.
MISSED = 1e-5

_SKETCH_TYPE = "doc_id long, n_shingles long, set_key binary, sketch array<int>"
_FACTORS = mix(np.arange(1, SKETCH + 1, dtype=np.uint64)) | np.uint64(1)


def _sets(reader: WordReader, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle codes of each text, sorted within it, and where each text's begin."""
    words = reader.read(texts)
    code, row = runs(words.code, words.first, SHINGLE_WORDS)
    cuts = np.searchsorted(row, np.arange(len(texts) + 1))
    for a, b in zip(cuts[:-1], cuts[1:]):
        code[a:b].sort()
    fresh = np.ones(len(code), dtype=bool)
    fresh[1:] = (code[1:] != code[:-1]) | (row[1:] != row[:-1])
    return code[fresh], np.searchsorted(row[fresh], np.arange(len(texts) + 1))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    reader = WordReader(SPACED)
    for batch in batches:
        for part in slices(batch):
            code, cuts = _sets(reader, part.column("text"))
            filled = np.flatnonzero(np.diff(cuts))
            keys = np.zeros((part.num_rows, 2), dtype=np.uint64)
            sketch = np.zeros((part.num_rows, SKETCH), dtype=np.int32)
            if len(filled):
                at = cuts[filled]
                keys[filled, 0] = np.add.reduceat(mix(code), at)
                keys[filled, 1] = np.bitwise_xor.reduceat(mix(code + np.uint64(1)), at)
                for k, factor in enumerate(_FACTORS):
                    least = np.minimum.reduceat(code * factor, at)
                    sketch[filled, k] = (least >> np.uint64(32)).astype(np.uint32).view(np.int32)
            lists = pa.ListArray.from_arrays(
                np.arange(0, sketch.size + 1, SKETCH, dtype=np.int32), pa.array(sketch.ravel()))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(cuts)),
                 pa.array([k.tobytes() for k in keys], pa.binary()), lists],
                ["doc_id", "n_shingles", "set_key", "sketch"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    reader = WordReader(SPACED)
    for batch in batches:
        for part in slices(batch):
            code, cuts = _sets(reader, part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"),
                 pa.array([code[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())],
                ["doc_id", "shingles"])


def _links_within(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first one that it is linked with through any chain within the node."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    member = np.repeat(np.arange(n), sizes)
    codes = np.concatenate(sets)
    order = np.argsort(codes, kind="stable")
    codes, member = codes[order], member[order]
    fresh = np.ones(len(codes), dtype=bool)
    fresh[1:] = codes[1:] != codes[:-1]
    column = np.cumsum(fresh) - 1
    shared = np.bincount(column)[column] > 1  # the others are in no intersection
    column, member = column[shared], member[shared]
    common = np.zeros((n, n), dtype=np.float32)
    width = max(256, 4_000_000 // n)
    edges = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else 0) + width, width))
    for k, (a, b) in enumerate(zip(edges, [*edges[1:], len(column)])):
        if b > a:
            used, place = np.unique(column[a:b], return_inverse=True)
            held = np.zeros((n, len(used)), dtype=np.float32)
            held[member[a:b], place] = 1
            common += held @ held.T
    common = common.astype(np.int64)
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    top = np.full(n, -1)
    for i in range(n):
        if top[i] < 0:
            reached, new = linked[i].copy(), linked[i] & (top < 0)
            new[i] = reached[i] = True
            while new.any():
                top[new] = i
                new = linked[new].any(axis=0) & (top < 0)
    return top


def _compare_nodes(percent: int):
    """Links found in nodes whose rows lie next to each other."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, ids, sets = None, [], []

        def links() -> pa.RecordBatch:
            top = _links_within(sets, percent) if len(set(ids)) > 1 else np.arange(len(ids))
            pairs = {(ids[i], ids[t]) for i, t in enumerate(top) if ids[i] != ids[t]}
            return pa.RecordBatch.from_arrays(
                [pa.array([p[0] for p in pairs], pa.int64()),
                 pa.array([p[1] for p in pairs], pa.int64())], ["u", "v"])

        for batch in batches:
            for key, doc, codes in zip(*(batch.column(c).to_pylist()
                                         for c in ("node", "doc_id", "shingles"))):
                if key != node:
                    if len(ids) > 1:
                        yield links()
                    node, ids, sets = key, [], []
                ids.append(doc)
                sets.append(np.frombuffer(codes, dtype=np.uint64))
        if len(ids) > 1:
            yield links()
    return compare


def _may_be_linked(percent: int):
    """Members of each node whose sketch is near enough to that of a member of another component."""
    share = percent / 100
    # Sketches of a pair at the threshold agree in fewer places about once in a million times.
    least = SKETCH * share - 5 * (SKETCH * share * (1 - share)) ** 0.5

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def members(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
            node, doc, component, sketch = (np.concatenate(x) for x in zip(*parts))
            agree = np.zeros((len(doc), len(doc)), dtype=np.uint8)
            for place in sketch.T:
                agree += place[:, None] == place[None, :]
            kept = ((agree >= least) & (component[:, None] != component[None, :])).any(axis=1)
            return pa.RecordBatch.from_arrays([pa.array(node[kept]), pa.array(doc[kept])], ["node", "doc_id"])

        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            node, doc, component = (batch.column(c).to_numpy() for c in ("node", "doc_id", "component"))
            sketch = batch.column("sketch").flatten().to_numpy().reshape(-1, SKETCH)
            cuts = [0, *(np.flatnonzero(node[1:] != node[:-1]) + 1), len(node)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if b > a:
                    if held and held[0][0][0] != node[a]:
                        yield members(held)
                        held = []
                    held.append((node[a:b], doc[a:b], component[a:b], sketch[a:b]))
        if held:
            yield members(held)
    return near


def _near_members(nodes: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """``(node, doc_id)`` of the members that may be linked with one of another ``component``."""
    return (nodes.join(sketches.select("doc_id", "sketch"), "doc_id").select("node", "doc_id", "component", "sketch")
            .repartition("node").sortWithinPartitions("node")
            .transform(by_batch, _may_be_linked(percent), "node long, doc_id long"))


def _parted(crowded: DataFrame, percent: int) -> DataFrame:
    """``(node, doc_id)`` of members of different components that may be linked nevertheless.

    ``crowded`` holds ``doc_id``, ``component`` and ``sketch``.  A branch with more members than
    a node may have is cut into nodes in which each member outside its largest component meets
    every other member of the branch.
    """
    share = percent / 100
    width = next((w for w in range(TOKENS, 1, -1) if (1 - share ** w) ** (SKETCH // w) <= MISSED), 1)
    branches = F.array(*[F.xxhash64(F.lit(b), *[F.element_at("sketch", b * width + k + 1) for k in range(width)])
                         for b in range(SKETCH // width)])
    rows = durable(crowded.select("doc_id", "component", F.explode(branches).alias("branch")))
    mixed = (rows.groupBy("branch", "component").agg(F.count("*").alias("n"))
             .groupBy("branch").agg(F.sum("n").alias("size"), F.max("n").alias("most"),
                                    F.max_by("component", F.struct("n", "component")).alias("main"),
                                    F.count("*").alias("components"))
             .where("components > 1"))

    def parts(size):
        return F.when(F.col("size") <= NODE_LIMIT, 1).otherwise(F.ceil(2 * size / NODE_LIMIT)).cast("int")

    def part(seed: int, of: str):
        return F.pmod(F.xxhash64("branch", "doc_id", F.lit(seed)), F.col(of)).cast("int")

    placed = (rows.join(mixed, "branch")
              .withColumn("few", parts(F.col("size") - F.col("most"))).withColumn("all", parts(F.col("size")))
              .withColumn("i", part(1, "few")).withColumn("j", part(2, "all")))
    as_any = F.transform(F.sequence(F.lit(0), F.col("few") - 1), lambda i: F.xxhash64("branch", i, "j"))
    as_other = F.when(F.col("component") != F.col("main"), F.transform(
        F.sequence(F.lit(0), F.col("all") - 1), lambda j: F.xxhash64("branch", "i", j)))
    nodes = placed.select("doc_id", "component", F.explode(
        F.array_union(as_any, F.coalesce(as_other, F.array().cast("array<bigint>")))).alias("node"))
    return _near_members(nodes, crowded, percent)


def _tokens(percent: int) -> int:
    """Tokens to branch by at once: fewer for a lower threshold, whose pairs share fewer."""
    return next((k for k in range(TOKENS, 1, -1) if (percent / 100) ** k >= TOGETHER), 1)


def _first_nodes(chosen: DataFrame, trees: range) -> DataFrame:
    """``(doc_id, node)``: where each document stands at the first level of some trees."""
    return chosen.select("doc_id", F.explode(F.array(
        *[F.xxhash64(F.lit(t), F.element_at("sketch", t + 1)) for t in trees])).alias("node"))


def _with_sizes(level: DataFrame) -> DataFrame:
    """Members of nodes that have more than one, with their number as ``size``."""
    return durable(level.join(level.groupBy("node").agg(F.count("*").alias("size")).where("size > 1"), "node"))


def _different(nodes: DataFrame) -> DataFrame:
    """One of the nodes that have the same members: near copies meet in most trees."""
    # A node has about a thousand members at most, so sums of 44 bits don't overflow.
    members = [F.sum(F.shiftright(F.xxhash64("doc_id", F.lit(seed)), 20)).alias(f"members{seed}") for seed in (1, 2)]
    kept = (nodes.groupBy("node").agg(F.count("*").alias("size"), *members)
            .groupBy("size", "members1", "members2").agg(F.min("node").alias("node")).select("node"))
    return nodes.join(kept, "node", "left_semi")


def _nodes(chosen: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """``(node, doc_id)`` of all nodes to compare exhaustively, from ``(doc_id, sketch)``.

    Also the ids of the documents in nodes that were too large for that.
    """
    kept_share = (percent / 100) ** _tokens(percent)
    flat = _with_sizes(_first_nodes(chosen, range(TREES, TREES + FLAT_TREES)))
    few = flat.where(F.col("size") <= NODE_LIMIT).select("node", "doc_id", F.col("doc_id").alias("component"))
    done = _near_members(_different(few), chosen, percent)
    level = _first_nodes(chosen, range(TREES)).withColumn("above", F.lit(None).cast("long"))
    crowded = None
    while True:
        level = _with_sizes(level)
        small = level.where(F.col("size") <= NODE_LIMIT).select("node", "doc_id")
        dense = level.where((F.col("size") > NODE_LIMIT) & (F.col("size") > kept_share * F.col("above")))
        blocks = F.ceil(2 * F.col("size") / NODE_LIMIT)
        chance = F.pmod(F.xxhash64("node", "doc_id", F.lit(1)), F.col("size"))
        block = F.when(chance < SHARED_MEMBERS, F.sequence(F.lit(0), blocks - 1)).otherwise(
            F.array(F.pmod(F.xxhash64("node", "doc_id", F.lit(2)), blocks)))
        dense = (dense.select("node", "doc_id", F.explode(block).alias("block"))
                 .select(F.xxhash64("node", "block").alias("node"), "doc_id"))
        large = level.where(F.col("size") > NODE_LIMIT)
        if crowded is None:
            crowded = (large.select("doc_id").union(flat.where(F.col("size") > NODE_LIMIT).select("doc_id"))
                       .distinct())
        done = done.union(small).union(dense)
        large = large.where(F.coalesce(F.col("size") <= kept_share * F.col("above"), F.lit(True)))
        if large.isEmpty():
            return done, crowded

        def token(b: int, k: int):
            place = F.pmod(F.xxhash64("node", F.lit(b * TOKENS + k)), F.lit(SKETCH)) + 1
            return F.element_at("sketch", place.cast("int"))

        branches = F.array(*[F.xxhash64("node", F.lit(b), *[token(b, k) for k in range(_tokens(percent))])
                             for b in range(BRANCHES)])
        level = (large.join(chosen, "doc_id")
                 .select("doc_id", F.explode(branches).alias("node"), F.col("size").alias("above")))


def _links(documents: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Links ``(u, v)`` found on the full sets of each node's members."""
    compared = durable(nodes.select("doc_id").distinct())
    sets = (documents.join(broadcast_if_small(compared), "doc_id", "left_semi")
            .transform(by_batch, _full_sets, "doc_id long, shingles binary"))
    return (nodes.join(sets, "doc_id").repartition("node").sortWithinPartitions("node")
            .transform(by_batch, _compare_nodes(percent), "u long, v long"))


def near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """Put every document into the component of its near duplicates.

    Two documents are linked when their shingle sets' intersection has at least
    ``percent`` hundredths of their union's size.  Returns, for each row of
    ``documents`` (columns ``doc_id`` and ``text``; others are ignored): ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable by links) and
    ``kept`` (whether this is that document).

    Words are separated by white space, A-Z count as a-z.  A text of fewer than five
    words is one shingle.  Null and blank texts have no shingles and are linked with
    nothing.  Rows that repeat a ``doc_id`` count as one document.  A document without
    ``doc_id`` joins its exact copies' component, or none, and is kept in the latter case.
    """
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches = durable(documents.transform(by_batch, _sketches, _SKETCH_TYPE))
    # Exact copies have equal sets: one of them stands for all.
    classes = (sketches.where("n_shingles > 0").groupBy("set_key")
               .agg(F.min("doc_id").alias("chosen"), F.first("sketch").alias("sketch")))
    classes = durable(classes)
    chosen = classes.where("chosen is not null").select(F.col("chosen").alias("doc_id"), "sketch")
    nodes, crowded = _nodes(chosen, percent)
    components = connected_components(_links(documents, durable(_different(durable(nodes))), percent))
    if not crowded.isEmpty():
        components = durable(components)
        tops = components.withColumnRenamed("node", "doc_id")
        members = durable(chosen.join(crowded, "doc_id").join(tops, "doc_id", "left")
                          .select("doc_id", F.coalesce("component", "doc_id").alias("component"), "sketch"))
        parted = durable(_parted(members, percent))
        if not parted.isEmpty():
            components = connected_components(_links(documents, parted, percent)
                                              .union(components.select("node", "component")))
    classes = (classes.select("set_key", "chosen")
               .join(components, F.col("chosen") == F.col("node"), "left")
               .select("set_key", F.coalesce("component", "chosen").alias("component")))
    found = sketches.select("doc_id", "n_shingles", "set_key").join(
        classes, "set_key", "left")
    component = F.coalesce(F.when(F.col("n_shingles") > 0, F.col("component")), "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.col("doc_id").eqNullSafe(component).alias("kept"))
