"""Similarity join of documents on their word shingles: each document's number of links, and its class of linked documents.

Two documents link when their sets of five-word shingles have a Jaccard similarity of at
least 0.8.  The join is size-aware.  A small set is looked up by its subsets of the size
that a partner must share; a large set is looked up in inverted lists of its rarest
shingles.  The size that parts them is where enumerating subsets begins to cost more than
reading lists.  Every candidate is then compared exactly.

How it scales: texts are read twice and never shuffled.  Shingles travel packed by hash
range; only those that occur more than once go on, and only for documents in which so few
shingles are unique that a partner can exist.  Equal sets count as one node, so a group of
copies adds nothing.  Within a list, nodes are first compared with the list's most central
one; only nodes that are still in different classes are then compared with each other.
Links are counted within classes, where all of them lie.  A large class is cut into parts,
and each two parts are compared in a group of their own, without a row for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.hash_ranges import pack, pack_small, range_bits, ranges, run_starts, unpack, unpack_small
from crashlens.llm.words import mix, shingle_sets, slices, split_words
from crashlens.operators.components import connected_components
from crashlens.session import checkpoint_root
from crashlens.sources.tables import table_path

SHINGLE_WORDS = 5
PERCENT = 80


def least_overlap(a: int, b: int, percent: int = PERCENT) -> int:
    """The shingles that sets of these sizes must share to reach the similarity."""
    return -(-percent * (a + b) // (100 + percent))


def prefix_size(n, percent: int = PERCENT):
    """So many of a set's first shingles, in any fixed order, hold one of each partner's first shingles."""
    return n - -(-percent * n // 100) + 1


def _nodes(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One number for each shingle set, equal for equal sets."""
    sums = np.concatenate(([0], np.cumsum(mix(values ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64))).astype(np.uint64)
    return mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            values, first = shingle_sets(split_words(part.column("text")), SHINGLE_WORDS)
            yield pa.record_batch([part.column("doc_id"), pa.array(np.diff(first)), pa.array(_nodes(values, first))],
                                  names=["doc_id", "n_shingles", "node"])


def _send_shingles(bits: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, sent = TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in slices(batch):
                values, first = shingle_sets(split_words(part.column("text")), SHINGLE_WORDS)
                nodes, sizes = _nodes(values, first), np.diff(first)
                once = np.zeros(len(nodes), bool)
                once[np.unique(nodes, return_index=True)[1]] = True
                once &= sizes > 0
                kept = np.repeat(once, sizes)
                values, sizes, nodes = values[kept], sizes[once], nodes[once]
                if not len(values):
                    continue
                order = np.argsort(values)
                owner = np.repeat(np.arange(len(nodes), dtype=np.uint32), sizes)[order]
                values = values[order]
                block = (task << 32) + sent
                sent += 1
                rows = [(block, number, pack(values[at]), pack_small(owner[at]), None, None) for number, at in ranges(values, bits)]
                rows.append((block, int(mix(np.array([block], np.uint64))[0] >> np.uint64(64 - bits)), None, None, nodes.tobytes(), sizes.tobytes()))
                yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), _SENT_TYPES, strict=True)], names=_SENT)
    return send


_SENT = ["block", "range", "hashes", "owners", "nodes", "sizes"]
_SENT_TYPES = [pa.int64(), pa.int32(), *[pa.binary()] * 4]


def _keep_repeated(group: pa.Table) -> pa.Table:
    """Of a hash range, the shingles held by more than one node of the corpus, with the log of how many."""
    sent = group.to_pydict()
    rows = [(b, None, None, None, n, s) for b, n, s in zip(sent["block"], sent["nodes"], sent["sizes"], strict=True) if n is not None]
    hashes = [unpack(x) for x in sent["hashes"] if x is not None]
    if hashes:
        blocks = [b for b, x in zip(sent["block"], sent["hashes"], strict=True) if x is not None]
        owners = np.concatenate([unpack_small(x, len(h)) for x, h in zip((x for x in sent["owners"] if x is not None), hashes, strict=True)])
        source = np.repeat(np.arange(len(hashes), dtype=np.int32), [len(x) for x in hashes])
        hashes = np.concatenate(hashes)
        order = np.argsort(hashes, kind="stable")
        runs = run_starts(hashes[order])
        holders = np.diff(np.append(runs, len(order)))
        count = np.repeat(np.minimum(np.log2(holders) * 8, 255).astype(np.uint8), holders)
        kept = np.repeat(holders > 1, holders)
        order, count = order[kept], count[kept]
        back = np.argsort(source[order], kind="stable")
        order, count = order[back], count[back]
        cuts = np.searchsorted(source[order], np.arange(len(blocks) + 1))
        for i, b in enumerate(blocks):
            at = order[cuts[i] : cuts[i + 1]]
            if len(at):
                rows.append((b, pack(hashes[at]), pack_small(owners[at]), count[cuts[i] : cuts[i + 1]].tobytes(), None, None))
    return pa.table([pa.array(x, t) for x, t in zip(zip(*rows, strict=True) if rows else [[]] * 6, _KEPT_TYPES, strict=True)], names=_KEPT)


_KEPT = ["block", "hashes", "owners", "counts", "nodes", "sizes"]
_KEPT_TYPES = [pa.int64(), *[pa.binary()] * 5]


def _choose_nodes(group: pa.Table) -> pa.Table:
    """The block's nodes that can have a partner, with their repeated shingles, rarest first."""
    sent = group.to_pydict()
    nodes, sizes = next(((np.frombuffer(n, np.int64), np.frombuffer(s, np.int64)) for n, s in zip(sent["nodes"], sent["sizes"], strict=True) if n is not None))
    rows = []
    parts = [x for x in zip(sent["hashes"], sent["owners"], sent["counts"], strict=True) if x[0] is not None]
    if parts:
        hashes = np.concatenate([unpack(x[0]) for x in parts])
        owners = np.concatenate([unpack_small(x[1], len(x[2])) for x in parts])
        counts = np.concatenate([np.frombuffer(x[2], np.uint8) for x in parts])
        repeated = np.bincount(owners, minlength=len(nodes))
        single = sizes - repeated
        chosen = (repeated > 0) & (single < prefix_size(sizes))
        kept = chosen[owners]
        hashes, owners, counts = hashes[kept], owners[kept], counts[kept]
        order = np.lexsort((hashes, counts, owners))
        hashes, owners = hashes[order], owners[order]
        cuts = np.searchsorted(owners, np.arange(len(nodes) + 1))
        holders = np.exp2(counts[order] / 8)
        for i in np.flatnonzero(chosen).tolist():
            own = hashes[cuts[i] : cuts[i + 1]]
            rows.append((int(nodes[i]), int(sizes[i]), int(single[i]), float(holders[cuts[i]]), own.tobytes(), _sketch(own)))
    return pa.table([pa.array(x, t) for x, t in zip(zip(*rows, strict=True) if rows else [[]] * 6, _NODE_TYPES, strict=True)], names=_NODE)


_NODE = ["node", "size", "single", "list_length", "shingles", "sketch"]
_NODE_TYPES = [pa.int64(), pa.int32(), pa.int32(), pa.float64(), pa.binary(), pa.list_(pa.int64())]
SKETCH_LONGS = 16


def _sketch(shingles: np.ndarray) -> list[int]:
    """1,024 bits, each the parity of the shingles that fall on it.

    Two sets differ by at least as many shingles as their sketches differ by bits.
    """
    odd = np.bincount((mix(shingles) % np.uint64(64 * SKETCH_LONGS)).astype(np.int64), minlength=64 * SKETCH_LONGS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def _may_link() -> Column:
    """Whether pairs a, b pass two bounds that every link meets: on their sizes, and on how many shingles they don't share."""
    shared = F.ceil(PERCENT * (F.col("a_n") + F.col("b_n")) / (100 + PERCENT))
    bits = [F.bit_count(F.col("a_sketch")[i].bitwiseXOR(F.col("b_sketch")[i])) for i in range(SKETCH_LONGS)]
    return (F.col("a_single") + F.col("b_single") + sum(bits[1:], bits[0]) <= F.col("a_n") + F.col("b_n") - 2 * shared)


def subset_keys(size: int, repeated: int, boundary: int, percent: int = PERCENT) -> int:
    """How many subsets a set has to enumerate to meet every partner of up to ``boundary`` shingles."""
    partners = range(-(-percent * size // 100), min(boundary, 100 * size // percent) + 1)
    return sum(comb(repeated, least_overlap(size, m, percent)) for m in partners)


def cheapest_boundary(list_length: float, percent: int = PERCENT) -> int:
    """The largest set size for which subsets cost no more than reading the lists of its first shingles."""
    size = 1
    while subset_keys(size + 1, size + 1, size + 1, percent) <= prefix_size(size + 1, percent) * max(1.0, list_length):
        size += 1
    return size


def _keys(boundary: int):
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [[], [], [], []]
            for node, size, single, shingles in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
                shingles = np.frombuffer(shingles, np.uint64)
                found = []
                if size <= boundary:
                    for m in range(-(-PERCENT * size // 100), min(boundary, 100 * size // PERCENT) + 1):
                        k = least_overlap(size, m)
                        if k <= len(shingles):
                            chosen = np.array(list(combinations(np.sort(shingles).tolist(), k)), np.uint64)
                            found.append(mix(mix(chosen).sum(axis=1, dtype=np.uint64) + np.uint64(min(size, m) * 1000 + max(size, m))))
                if 100 * size // PERCENT > boundary:
                    found.append(shingles[: prefix_size(size) - single])
                found = np.concatenate(found) if found else np.zeros(0, np.uint64)
                out[0].append(found.view(np.int64))
                for column, value in zip(out[1:], (node, size, single), strict=True):
                    column.append(np.full(len(found), value))
            if out[0]:
                yield pa.record_batch([pa.array(np.concatenate(x), t) for x, t in zip(out, [pa.int64(), pa.int64(), pa.int32(), pa.int32()], strict=True)],
                                      names=["key", "node", "size", "single"])
    return keys


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b, m, n, x, y = (batch.column(c).to_pylist() for c in ("a", "b", "a_size", "b_size", "a_shingles", "b_shingles"))
        shared = np.array([len(np.intersect1d(np.frombuffer(p, np.uint64), np.frombuffer(q, np.uint64), assume_unique=True)) for p, q in zip(x, y, strict=True)], np.int64)
        linked = 100 * shared >= PERCENT * (np.array(m, np.int64) + np.array(n, np.int64) - shared)
        yield pa.record_batch([pa.array(np.array(v, np.int64)[linked]) for v in (a, b)], names=["src", "dst"])


def _links(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Of candidate pairs (a, b), those whose sets are similar enough."""
    side = lambda name: nodes.select(F.col("node").alias(name), F.col("size").alias(f"{name}_size"), F.col("shingles").alias(f"{name}_shingles"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(_compare, "src long, dst long")


#: A larger class is cut into parts of about so many nodes, or so many bytes of shingles.
PART_NODES, PART_BYTES = 2048, 16 << 20
_COLUMNS_AT_ONCE = 4096


def _shared_shingles(sets: list[np.ndarray], rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """How many shingles each set of ``rows`` shares with each of ``columns``."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, number, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    repeated = held > 1
    kept = repeated[number]
    owner, number = owner[kept], (np.cumsum(repeated) - 1)[number[kept]]
    order = np.argsort(number, kind="stable")
    owner, number = owner[order], number[order]
    shared = np.zeros((len(rows), len(columns)), np.float32)
    for at in range(0, int(repeated.sum()), _COLUMNS_AT_ONCE):
        a, b = np.searchsorted(number, (at, at + _COLUMNS_AT_ONCE))
        holds = np.zeros((len(sets), int(number[b - 1]) - at + 1), np.float32)
        holds[owner[a:b], number[a:b] - at] = 1
        shared += holds[rows] @ holds[columns].T
    return shared.astype(np.int64)


def _count_links(group: pa.Table) -> pa.Table:
    """For each node the number of documents that it links with, among the parts of its class in this group."""
    component, node, part, low, high, size, copies = (group.column(c).to_numpy() for c in ("component", "node", "part", "low", "high", "size", "copies"))
    shingles = group.column("shingles")
    order = np.argsort(component, kind="stable")
    linked = np.zeros(len(node), np.int64)
    for at in np.split(order, run_starts(component[order])[1:]):
        sets = [np.frombuffer(shingles[i].as_buffer(), np.uint64) for i in at.tolist()]
        rows, columns = np.flatnonzero(part[at] == low[at]), np.flatnonzero(part[at] == high[at])
        shared = _shared_shingles(sets, rows, columns)
        rows, columns = at[rows], at[columns]
        links = (100 * shared >= PERCENT * (size[rows][:, None].astype(np.int64) + size[columns] - shared)) & (rows[:, None] != columns)
        linked[rows] += links @ copies[columns]
        if low[at[0]] != high[at[0]]:
            linked[columns] += copies[rows] @ links
    return pa.table({"node": node, "linked": linked})


def _links_of_nodes(members: DataFrame, bits: int) -> DataFrame:
    """``(node, linked)``: how many documents of other nodes each node links with, from (component, node, copies, size, shingles)."""
    parts = F.ceil(F.greatest(F.count("*") / PART_NODES, F.sum(F.octet_length("shingles")) / PART_BYTES)).cast("int")
    large = members.groupBy("component").agg(parts.alias("parts")).where("parts > 1")
    placed = (members.join(F.broadcast(large), "component", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
              .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
              .withColumn("place", F.when(F.col("parts") > 1, F.xxhash64("component", "low", "high")).otherwise(F.pmod(F.xxhash64("component"), F.lit(1 << bits)))))
    return placed.groupBy("place").applyInArrow(_count_links, "node long, linked long").groupBy("node").agg(F.sum("linked").alias("linked"))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id, n_links)`` for every row of ``docs`` (columns doc_id and text; others are ignored).

    ``component_id`` is the smallest doc_id that links lead to, the row's own included; ``n_links`` is the
    number of other rows that the row itself links with.  A null or
    wordless text has no shingles and links with nothing.  A row without doc_id keeps its count, links
    nothing and has no component.  Rows that repeat a doc_id each stand for their own text.  An empty
    table gives an empty result.  The texts are read twice, so ``docs`` should be a table at rest.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = docs.mapInArrow(_describe, "doc_id long, n_shingles long, node long").checkpoint()
    named = docs.where("doc_id is not null")
    bits = range_bits(named)
    nodes = (named.mapInArrow(_send_shingles(bits), "block long, range int, hashes binary, owners binary, nodes binary, sizes binary")
             .groupBy("range").applyInArrow(_keep_repeated, "block long, hashes binary, owners binary, counts binary, nodes binary, sizes binary")
             .groupBy("block").applyInArrow(_choose_nodes, "node long, size int, single int, list_length double, shingles binary, sketch array<long>")
             .dropDuplicates(["node"]).checkpoint())
    length = nodes.agg(F.avg("list_length")).first()[0] or 1.0
    held = nodes.drop("list_length", "sketch").mapInArrow(_keys(cheapest_boundary(length)), "key long, node long, size int, single int")
    # The node with the fewest shingles of its own is the likeliest original of a group of edited copies.
    by_key = Window.partitionBy("key")
    lists = (held.withColumn("centre", F.min(F.struct("single", "node")).over(by_key)["node"])
             .withColumn("held_by", F.count("*").over(by_key)).where("held_by > 1").checkpoint())
    spokes = lists.where("node <> centre").select(F.col("centre").alias("a"), F.col("node").alias("b")).distinct()
    links = _links(spokes, nodes).checkpoint()
    classes = connected_components(links)

    placed = (lists.where("held_by > 2").select("key", "node", "size").join(classes, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    split = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("key")
    placed = placed.join(split, "key").join(nodes.select("node", "single", "sketch"), "node").checkpoint()
    left, right = (placed.select("key", *(F.col(c).alias(f"{n}{of}") for c, of in (("node", ""), ("size", "_n"), ("single", "_single"), ("sketch", "_sketch"), ("component", "_in"))))
                   for n in "ab")
    apart = left.join(right.withColumnRenamed("key", "b_key"), (F.col("key") == F.col("b_key")) & F.expr("a_in < b_in") & _may_link()).select("a", "b").distinct()
    more = _links(apart, nodes).checkpoint()
    if not more.isEmpty():
        classes = connected_components(links.union(more))

    smallest = (described.where("doc_id is not null and n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("lowest"), F.count("*").alias("copies"))
                .join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))).checkpoint()
    ends = smallest.groupBy("component").agg(F.min("lowest").alias("component_id"))
    named_classes = smallest.join(ends, "component").select("node", "component_id", "copies")
    members = classes.join(smallest.select("node", "copies"), "node").join(nodes.select("node", "size", "shingles"), "node")
    n_links = F.when(F.col("doc_id").isNotNull(), F.col("copies") - 1 + F.coalesce("linked", F.lit(0)))
    return (described.join(named_classes, "node", "left").join(_links_of_nodes(members, bits), "node", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
                    F.coalesce(n_links, F.lit(0)).alias("n_links")))


def near_duplicate_classes_job(spark, root: str) -> DataFrame:
    """Class of near copies and number of links for every row of the documents table."""
    return near_duplicate_classes(spark.read.parquet(table_path(root, "documents")))
