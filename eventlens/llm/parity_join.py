"""Near-duplicate join on word shingles by parity sketches.

Documents link when the Jaccard similarity of their shingle sets is at least 80 %. Then their
sets differ in at most a ninth of the sum of their sizes. A parity sketch is made by XOR: each
shingle flips bits of the word that its hash picks, so two sketches differ in no more words (or
bits) than the sets differ in shingles. For each band of sizes the sketch has more words than
similar sets can differ in; by the pigeonhole principle such sets agree on a whole word, and an
equality join on words finds every pair. A 512-bit sketch then drops most false pairs by its
Hamming distance, and the sets themselves decide about the rest. No link is lost.

What keeps hot groups small:

- documents with equal sets share one node, named by the set's digest;
- shingles that many documents share are left out of the words. The bound holds for any part of
  the sets, so this is exact; documents with little else are joined on all their shingles as well;
- in a large group all members are first compared with one of them. Only members that this
  leaves in different components are compared further, block against block: first by their
  sketches, which leaves few, then by their sets. Each task returns just the links that join
  what was still apart, so its result never outgrows its members.

Null and empty texts have no shingles and link with nothing. Rows with equal text always link.
Rows without an id are not compared and have no component; rows that repeat an id are documents
of their own, in the component of any of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.words import BASE, blocks, mix, shingle_sets
from eventlens.sources.tables import stored

WORDS = 5
#: Sizes of a band differ by this factor at most: that of the least similar sets that link.
BAND = 1.25
#: A group of up to so many documents is joined pair by pair at once.
SMALL_GROUP = 24
#: Members of a large group that one task compares with as many others.
BLOCK_MEMBERS = 8192
#: Shingles are counted in so many bins, which are added up in parts. Those of a bin are common if
#: they stand in this share of the documents, beyond what two average bins hold. All this steers
#: the work only; the result is the same for any values.
BINS, BIN_PARTS, COMMON_SHARE = 1 << 20, 1 << 8, 0.001
SKETCH = [f"s{i}" for i in range(8)]


def _long(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64), pa.int64())


def _node(shingles: np.ndarray) -> int:
    """The name that all texts with this shingle set share."""
    codes = mix(shingles + np.uint64(1))
    return int(mix(np.array([codes.sum() * np.uint64(BASE) + np.bitwise_xor.reduce(codes)])).view(np.int64)[0])


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, sizes, sketches = [], [], []
        for block in blocks(batch.column(1)):
            for s in shingle_sets(block, WORDS):
                sizes.append(len(s))
                nodes.append(_node(s))
                bits = np.bincount((mix(s + np.uint64(2)) >> np.uint64(55)).astype(np.int64), minlength=512) & 1
                sketches.append(np.packbits(bits.astype(np.uint8)).view(np.uint64))
        table = np.array(sketches, np.uint64).reshape(-1, 8)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
             *(_long(np.ascontiguousarray(c)) for c in table.T)], ["doc_id", "size", "node", *SKETCH])


def profiles(docs: DataFrame) -> DataFrame:
    """Stored (doc_id, size, node, 512-bit sketch) of every document."""
    schema = "doc_id long, size long, node long, " + ", ".join(f"{c} long" for c in SKETCH)
    return stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_profiles, schema), "shingle_profiles")


def common_bins(docs: DataFrame, least: float) -> np.ndarray:
    """For each bin of shingles, whether they stand in ``docs`` at least ``least`` times in all.

    Every text is counted. A task sends one count per bin, whatever the number of its texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BINS, np.uint32)
        for batch in batches:
            for block in blocks(batch.column(0)):
                counts += np.bincount(_bins(np.concatenate(list(shingle_sets(block, WORDS)))), minlength=BINS).astype(np.uint32)
        parts = counts.reshape(BIN_PARTS, -1)
        yield pa.RecordBatch.from_arrays([pa.array(range(BIN_PARTS), pa.int32()), pa.array([x.tobytes() for x in parts], pa.binary())],
                                         ["part", "counts"])

    def add(key: tuple, table: pa.Table) -> pa.Table:
        total = np.zeros(BINS // BIN_PARTS, np.int64)
        for counts in table["counts"]:
            total += np.frombuffer(counts.as_buffer(), np.uint32)
        return pa.table({"bin": np.flatnonzero(total >= least) + key[0].as_py() * len(total)})

    found = (docs.select("text").mapInArrow(count, "part int, counts binary")
             .groupBy("part").applyInArrow(add, "bin long").toArrow())
    common = np.zeros(BINS, bool)
    common[found["bin"].to_numpy()] = True
    return common


def _bins(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(BINS)).astype(np.int64)


def _words(shingles: np.ndarray, band: int, words: int, kind: int, empty: bool = False) -> np.ndarray:
    """Hashes of the sketch words, each with its band, place and kind; empty words only if asked for."""
    sketch, used = np.zeros(words, np.uint64), np.zeros(words, bool)
    if len(shingles):
        place = (mix(shingles + np.uint64(band + 3)) >> np.uint64(32)).astype(np.int64) % words
        order = np.argsort(place)
        place, codes = place[order], mix(shingles[order])
        heads = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        sketch[place[heads]] = np.bitwise_xor.reduceat(codes, heads)
        used[place[heads]] = True
    places = np.arange(words) if empty else np.flatnonzero(used)
    return mix(sketch[places] + mix(places.astype(np.uint64) << np.uint64(20) | np.uint64(band << 2 | kind)))


def signatures(shingles: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Sets that link have a signature in common, not counting the lowest bit. That bit is set in
    the band of the set's own size, and sets that link meet where it is set for one of them."""
    if not len(shingles):
        return shingles
    at = np.minimum(np.searchsorted(common, shingles), max(0, len(common) - 1))
    rare = shingles[common[at] != shingles] if len(common) else shingles
    signed, own = [], int(math.log(len(shingles)) / math.log(BAND) + 1e-9)
    for band in (own, own + 1):  # a similar larger set is in the next band at most
        out = []
        most = int(2 * BAND ** (band + 1) / 9 + 1e-6)  # shingles that similar sets of the band can differ in
        if not most:
            continue
        words = most + most // 10 + 2
        out.append(_words(rare, band, words, 0))
        if len(out[-1]) <= most:  # all of them may differ
            out.append(_words(shingles, band, words, 1))
            if len(out[-1]) <= most:
                out.append(_words(shingles, band, words, 2, empty=True))
        signed.append(np.concatenate(out) >> np.uint64(1) << np.uint64(1) | np.uint64(band == own))
    return np.concatenate(signed) if signed else shingles[:0]


def candidate_groups(docs: DataFrame, common: np.ndarray, buckets: int) -> DataFrame:
    """(signature, a, b): pairs of nodes that share a signature. In a large group every member
    ``b`` comes with one member ``a``, itself included, and with the group's signature."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[int, np.ndarray] = {}
            for block in blocks(batch.column(0)):
                for s in shingle_sets(block, WORDS):
                    if (node := _node(s)) not in found:
                        found[node] = signatures(s, s[common[_bins(s)]])
            signed = np.concatenate([*found.values(), np.zeros(0, np.uint64)])
            nodes = np.repeat(np.array(list(found), np.int64), [len(x) for x in found.values()])
            bucket = ((signed >> np.uint64(1)) % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            signed, nodes, bucket = signed[order], nodes[order], bucket[order]
            cuts = np.searchsorted(bucket, np.arange(buckets + 1)).tolist()
            filled = [i for i in range(buckets) if cuts[i] < cuts[i + 1]]
            yield pa.RecordBatch.from_arrays([
                pa.array(filled, pa.int32()),
                pa.array([signed[cuts[i]:cuts[i + 1]].tobytes() for i in filled], pa.binary()),
                pa.array([nodes[cuts[i]:cuts[i + 1]].tobytes() for i in filled], pa.binary())], ["bucket", "signed", "nodes"])

    return (docs.select("text").mapInArrow(sign, "bucket int, signed binary, nodes binary")
            .groupBy("bucket").applyInArrow(_group, "signature long, a long, b long"))


def _group(table: pa.Table) -> pa.Table:
    signed = np.frombuffer(b"".join(table["signed"].to_pylist()), np.uint64)
    nodes = np.frombuffer(b"".join(table["nodes"].to_pylist()), np.int64)
    order = np.argsort(signed, kind="stable")
    signed, nodes = signed[order], nodes[order]
    own, signed = (signed & np.uint64(1)).astype(bool), signed >> np.uint64(1)
    same = signed[1:] == signed[:-1]
    shared = np.append(same, False) | np.append(False, same)
    signed, nodes, own = signed[shared], nodes[shared], own[shared]
    order = np.lexsort((nodes, signed))
    signed, nodes, own = signed[order], nodes[order], own[order]
    first = np.append(True, (signed[1:] != signed[:-1]) | (nodes[1:] != nodes[:-1]))[:len(signed)]
    signed, nodes, own = signed[first], nodes[first], own[first]
    heads = np.flatnonzero(np.append(True, signed[1:] != signed[:-1])[:len(signed)])
    sizes = np.diff(np.append(heads, len(signed)))
    pairs = []
    for size in range(2, SMALL_GROUP + 1):
        members = heads[sizes == size][:, None] + np.arange(size)
        a, b = (members[:, x].ravel() for x in np.triu_indices(size, 1))
        met = own[a] | own[b]  # two smaller sets meet in the band of their own size
        pairs.append(np.stack([nodes[a[met]], nodes[b[met]]], 1))
    small = np.unique(np.concatenate(pairs), axis=0)
    owned = np.bincount(np.repeat(np.arange(len(sizes)), sizes), own, len(sizes)) > 0
    large = (sizes > SMALL_GROUP) & owned
    signed, nodes, sizes = (*(x[np.repeat(large, sizes)] for x in (signed, nodes)), sizes[large])
    # the member that is in most large groups is the likeliest to resemble the others
    _, kind, times = np.unique(nodes, return_inverse=True, return_counts=True)
    group = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((nodes, -times[kind], group))
    leaders = np.repeat(nodes[order][np.cumsum(sizes) - sizes], sizes) if len(sizes) else nodes
    return pa.table({
        "signature": pa.concat_arrays([pa.nulls(len(small), pa.int64()), _long(signed)]),
        "a": np.concatenate([small[:, 0], leaders]), "b": np.concatenate([small[:, 1], nodes])})


def _similar(a: np.ndarray, b: np.ndarray) -> bool:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= 80 * (len(a) + len(b) - shared)


def _overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for a, b in zip(batch.column(2), batch.column(3)):
            keep.append(_similar(*(np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))))
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def _near(x: str, y: str) -> Column:
    """Sketches no further apart than those of sets that link."""
    bits = F.bit_count(F.col(f"{x}.s0").bitwiseXOR(F.col(f"{y}.s0")))
    for c in SKETCH[1:]:
        bits = bits + F.bit_count(F.col(f"{x}.{c}").bitwiseXOR(F.col(f"{y}.{c}")))
    return 9 * bits <= F.col(f"{x}.size") + F.col(f"{y}.size")


def node_sets(docs: DataFrame, wanted: DataFrame, nodes: DataFrame) -> DataFrame:
    """Stored (node, shingles) of the ``wanted`` nodes. ``nodes`` has one row per node, with the id
    of a document that has its text."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                found = list(shingle_sets(block, WORDS))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_node(s) for s in found], pa.int64()), pa.array([s.tobytes() for s in found], pa.binary())],
                    ["node", "shingles"])

    # texts that share an id all come along; each finds its own node again
    holders = wanted.distinct().join(nodes, "node").select("doc_id")
    return stored(docs.select("doc_id", "text").join(holders, "doc_id", "left_semi").select("text")
                  .mapInArrow(sets, "node long, shingles binary").dropDuplicates(["node"]), "shingle_sets")


def verified(pairs: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Stored pairs (a, b) whose sets are similar enough."""
    near = stored(pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
                  .join(nodes.alias("x"), F.col("a") == F.col("x.node")).join(nodes.alias("y"), F.col("b") == F.col("y.node"))
                  .where(_near("x", "y")).select("a", "b"), "near_pairs")
    found = node_sets(docs, near.select(F.explode(F.array("a", "b")).alias("node")), nodes)
    both = (near.join(found.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a")
            .join(found.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b")
            .select("a", "b", "left", "right"))
    return stored(both.mapInArrow(_overlap, "a long, b long"), "similar_pairs")


def components(links: DataFrame) -> DataFrame:
    """Stored (node, root): the smallest node that each linked node can reach. Every round ties a
    node's larger neighbours to its smallest one, then its smaller ones, until all hang on roots."""
    edges, before = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), None
    while True:
        both = edges.union(edges.select("root", "node")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        wide = stored(both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                      .where("u <> v").distinct(), "component_edges")
        least = wide.groupBy("u").agg(F.min("v").alias("m"))
        edges = stored(wide.join(least, "u").select(F.explode(F.array("u", "v")).alias("node"), F.col("m").alias("root"))
                       .where("node <> root").distinct(), "component_edges")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return edges
        before = now


def _near_pairs(table: pa.Table, i: int, j: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of blocks ``i`` and ``j`` that are in different components and whose sketches are near
    enough, some left rows at a time."""
    block, root, size = (table[c].to_numpy() for c in ("block", "root", "size"))
    # unsigned, since numpy counts the bits of a negative number's absolute value
    sketch = np.stack([table[c].to_numpy() for c in SKETCH], 1).view(np.uint64)
    left, right = np.flatnonzero(block == i), np.flatnonzero(block == j)
    for some in np.array_split(left, max(1, len(left) * max(1, len(right)) // 500_000)):
        bits = np.bitwise_count(sketch[some, None] ^ sketch[None, right]).sum(2, dtype=np.int32)
        a, b = np.nonzero((9 * bits <= size[some, None] + size[None, right]) & (root[some, None] != root[None, right]))
        yield some[a], right[b]


def _apart(key: tuple, table: pa.Table) -> pa.Table:
    """The members that may have a similar one in another component."""
    signature, i, j = (k.as_py() for k in key)
    found = np.zeros(len(table), bool)
    for a, b in _near_pairs(table, i, j):
        found[a] = found[b] = True
    kept = table.select(["signature", "i", "j", "block", "node", "root"])
    return kept.filter(pa.array(found))


def _joining(key: tuple, table: pa.Table) -> pa.Table:
    """Links (a, b) that join components, each of which is joined only once."""
    _, i, j = (k.as_py() for k in key)
    node, root = table["node"].to_numpy(), table["root"].to_numpy()
    sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in table["shingles"]]
    of = {r: r for r in root.tolist()}

    def top(r: int) -> int:
        while of[r] != r:
            of[r] = r = of[of[r]]
        return r

    out = []
    for left, right in _near_pairs(table, i, j):
        for a, b in zip(left.tolist(), right.tolist()):
            x, y = top(int(root[a])), top(int(root[b]))
            if x != y and _similar(sets[a], sets[b]):
                of[x] = y
                out.append((node[a], node[b]))
    pairs = np.array(out, np.int64).reshape(-1, 2)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def remaining_links(groups: DataFrame, roots: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Stored links within large groups that join two components."""
    members = (groups.where("signature IS NOT NULL").select("signature", F.col("b").alias("node"))
               .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    split = (members.groupBy("signature").agg(F.min("root").alias("low"), F.max("root").alias("high"),
                                              F.ceil(F.count(F.lit(1)) / BLOCK_MEMBERS).cast("int").alias("blocks"))
             .where("low <> high").select("signature", "blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda o: F.struct(F.least(o, F.col("block")).alias("i"), F.greatest(o, F.col("block")).alias("j")))
    place = "signature long, i int, j int, block int, node long, root long"
    apart = stored(members.join(split, "signature").join(nodes, "node")
                   .withColumn("block", own).withColumn("meet", F.explode(meets)).select("signature", "meet.i", "meet.j", "block", "node", "root", "size", *SKETCH)
                   .groupBy("signature", "i", "j").applyInArrow(_apart, place), "nodes_apart")
    return stored(apart.join(nodes.drop("doc_id"), "node").join(node_sets(docs, apart.select("node"), nodes), "node")
                  .groupBy("signature", "i", "j").applyInArrow(_joining, "a long, b long"), "joining_links")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of each of ``docs`` (doc_id, text): the size of its
    shingle set and the smallest id that links reach from it, itself included."""
    spark = docs.sparkSession
    known = profiles(docs)
    nodes = stored(known.where("size > 0").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), *(F.first(c).alias(c) for c in ["size", *SKETCH])), "shingle_nodes")
    count, shingles = known.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    common = common_bins(docs, max(8, COMMON_SHARE * count) + 2 * shingles / BINS)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    signed = docs.join(nodes.select("doc_id"), "doc_id", "left_semi").select("text")
    groups = stored(candidate_groups(signed, common, buckets), "sketch_groups")
    links = verified(groups, nodes, docs)
    roots = components(links)
    more = remaining_links(groups, roots, nodes, docs)
    if not more.isEmpty():
        roots = components(links.union(more))
    placed = known.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = placed.where("size > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return (placed.join(smallest, "root", "left")
            .select("doc_id", F.col("size").alias("n_shingles"),
                    F.when((F.col("size") > 0) & F.col("doc_id").isNotNull(), F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id")))
