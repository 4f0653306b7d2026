"""Join texts by the overlap of their shingle sets with signature trees.

A text's set holds its distinct runs of five words; a text with fewer words has
all of them as one shingle.  Texts with equal sets become one class, with a bitmap of
its shingles as signature.

To be similar enough, two sets must share one of their rarest shingles: with a
wanted similarity of 80 %, one of the rarest fifth of each.  Classes that share such a shingle go
to the same family, named after the one of them that shares most.  A family's signatures form a tree: each node
holds the combined bitmap of what lies below it, and the least and greatest set size.  The tree is walked against itself,
two nodes at a time.  A pair of nodes is left out if the common bits and the sizes rule
out the wanted similarity, or if all that lies below is connected already.

What the signatures leave possible connects sets to far fewer and smaller groups, each set in one.  Their
texts are then fetched and their trees walked again, now with a full comparison
at the bottom.  No link is missed: the bounds are exact, and only links inside a connected group are skipped.

Null texts and texts without words have no set and stay alone, as do rows
without an id.  Rows that share an id count as one document, linked by any of its texts.

All tables here grow with the texts, and their files are far smaller than their rows in memory.
So joins ask for a merge: Spark would broadcast tables with small files through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.components import connected
from gridcast.llm.groups import whole_groups
from gridcast.llm.neardup import shingles
from gridcast.llm.text import blocks, mix
from gridcast.session import cut_lineage

PERCENT = 80
#: Cells of the table that tells frequent shingles from rare ones.
CELLS = 1 << 20
CELL_ROWS = 1 << 12
#: Cells this many doublings above the mean hold shingles that are frequent.
FREQUENT = 6
#: Shingles of a family that one task holds.
FAMILY_SHINGLES = 4_000_000
#: A signature has a word of 64 bits for so many shingles, or more.
SHINGLES_PER_WORD = 32
#: Nodes under one node of a tree.
FAN = 8
#: Pairs of nodes, pairs of bitmaps, and elements of sets that are looked at together.
PAIRS = 1 << 14
BITMAP_BYTES = 1 << 22
ELEMENTS = 1 << 20


def named_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted shingles of each text, where each text's begin, and a number that names the set."""
    hashes, bounds = shingles(texts)
    sums = np.append(np.uint64(0), np.cumsum(hashes, dtype=np.uint64))
    return hashes, bounds, mix(sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)


def signatures(hashes: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """A bitmap of each set, whose length is a power of two that grows with the set."""
    sizes = np.diff(bounds)
    words = 1 << np.ceil(np.log2(np.maximum(sizes / SHINGLES_PER_WORD, 4))).astype(np.int64)
    begins = np.append(0, np.cumsum(words))
    bits = np.zeros(begins[-1], np.uint64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    place = mix(hashes) & (64 * words[owner] - 1).astype(np.uint64)
    np.bitwise_or.at(bits, begins[owner] + (place >> np.uint64(6)).astype(np.int64), np.uint64(1) << (place & np.uint64(63)))
    return [bits[a:b].tobytes() for a, b in zip(begins, begins[1:])]


def describe_sets(documents: DataFrame) -> DataFrame:
    """doc_id, text_key, n_shingles, signature and the set's name ``node``, per row of ``documents`` (doc_id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            hashes, bounds, node = named_sets(block.column(2))
            yield pa.record_batch([*block.columns[:2], pa.array(np.diff(bounds)), pa.array(node), pa.array(signatures(hashes, bounds), pa.binary())],
                                  ["doc_id", "text_key", "n_shingles", "node", "signature"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return (documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
            .mapInArrow(run, f"doc_id {kind}, text_key long, n_shingles long, node long, signature binary"))


def frequency_ranks(texts: DataFrame, cells: int = CELLS) -> np.ndarray:
    """How frequent the shingles of each cell are in ``texts`` (text), in steps of a doubling; a shingle's cell is its remainder."""
    width = min(cells, CELL_ROWS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells, np.int32)
        for block in blocks(batches):
            total += np.bincount((shingles(block.column(0))[0] % np.uint64(cells)).astype(np.int64), minlength=cells).astype(np.int32)
        for k, part in enumerate(total.reshape(-1, width)):
            yield pa.record_batch([pa.array([k]), pa.array([part.tobytes()])], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                total[k] = total.get(k, 0) + np.frombuffer(counts, np.int32).astype(np.int64)
        for k, counts in total.items():
            yield pa.record_batch([pa.array([k]), pa.array([np.ceil(np.log2(1 + counts)).astype(np.uint8).tobytes()])], ["part", "ranks"])

    rows = (texts.select("text").mapInArrow(count, "part long, counts binary").repartition("part")
            .mapInArrow(add, "part long, ranks binary").collect())
    ranks = np.zeros((cells // width, width), np.uint8)
    for row in rows:
        ranks[row.part] = np.frombuffer(row.ranks, np.uint8)
    return ranks.reshape(-1)


def shared_rare_shingles(documents: DataFrame, ranks: np.ndarray, percent: int) -> DataFrame:
    """node and shingle: the rarest shingles of each set, as many as similar sets must share one of, if another set has them too.

    Those in very frequent cells are taken to have company, so that their
    holders can be spread over many tasks.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)
    frequent = int(ranks.mean()) + FREQUENT

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            hashes, bounds, node = named_sets(block.column(0))
            sizes = np.diff(bounds)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            rank = shared.value[(hashes % np.uint64(len(shared.value))).astype(np.int64)]
            order = np.lexsort((hashes, rank, owner))
            needed = -(-sizes * percent // 100)
            once = np.zeros(len(sizes), bool)
            once[np.unique(node, return_index=True)[1]] = True
            chosen = order[(np.arange(len(hashes)) - bounds[owner] <= (sizes - needed)[owner]) & once[owner]]
            of = node[owner[chosen]]
            spread = np.where(rank[chosen] >= frequent, 1 + of % 1021, 0).astype(np.int32)
            yield pa.record_batch([pa.array(hashes[chosen].view(np.int64)), pa.array(of), pa.array(spread)], ["shingle", "node", "spread"])

    def in_company(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, alone = (None, None), None
        for batch in batches:
            shingle, node, spread = (c.to_numpy() for c in batch.columns)
            if not len(shingle):
                continue
            same = np.append(shingle[0] == before[0], shingle[1:] == shingle[:-1])
            new = ~(same & np.append(node[0] == before[1], node[1:] == node[:-1]))
            at = np.flatnonzero(new)
            joins = same[at] | (spread[at] > 0)
            keep = joins | np.append(same[at[1:]], False)[:len(at)]
            if alone and len(at) and same[at[0]]:
                yield pa.record_batch([pa.array([alone[0]]), pa.array([alone[1]])], ["shingle", "node"])
            if len(at):
                last = at[-1]
                alone = None if keep[-1] else (shingle[last], node[last])
            yield pa.record_batch([pa.array(shingle[at[keep]]), pa.array(node[at[keep]])], ["shingle", "node"])
            before = shingle[-1], node[-1]

    return (documents.select("text").mapInArrow(choose, "shingle long, node long, spread int")
            .repartition("shingle", "spread").sortWithinPartitions("shingle", "node").mapInArrow(in_company, "shingle long, node long"))


def families(common: DataFrame, sizes: DataFrame) -> DataFrame:
    """family, node, n and first of nodes that hold the same shingle in ``common`` (shingle, node) and have like ``sizes`` (node, n).

    A family spans two neighbouring doublings of the size.  It is named after
    the member that shares most, which comes first.
    """
    doubling = F.floor(F.log2("n")).cast("int")
    banded = common.join(sizes.hint("merge"), "node").withColumn("band", F.explode(F.array(doubling, doubling + 1)))
    shared = banded.groupBy("shingle", "band").agg(F.count("*").alias("holders")).where("holders > 1").drop("holders")
    banded = cut_lineage(banded.join(shared.hint("merge"), ["shingle", "band"]))
    company = banded.groupBy("node").agg(F.count("*").alias("company"))
    centers = (banded.join(company.hint("merge"), "node").groupBy("shingle", "band")
               .agg(F.max_by("node", F.struct("company", "node")).alias("center")))
    return (banded.join(centers.hint("merge"), ["shingle", "band"])
            .select(F.xxhash64("center", "band").alias("family"), "node", "n", (F.col("center") == F.col("node")).alias("first")).distinct())


class Forest:
    """Signature trees over the sets of many groups at once.

    ``group`` rises and ``linked`` names what each set is connected with.  If
    ``sets`` gives the shingles of all sets and where each one's begin, links
    are confirmed in full; else what the signatures leave possible is one.
    """

    def __init__(self, signatures: list[bytes], sizes: np.ndarray, group: np.ndarray, linked: np.ndarray, percent: int,
                 sets: tuple[np.ndarray, np.ndarray] | None = None):
        self.percent, self.linked, self.sizes, self.full = percent, linked, sizes, sets is not None
        if self.full:
            hashes, self.bounds = sets
            names, self.codes = np.unique(hashes, return_inverse=True)
            self.span = max(1, len(names))
            self.keys = np.repeat(np.arange(len(sizes)), sizes) * self.span + self.codes
        width = max(map(len, signatures))
        # A shorter bitmap is repeated: it then holds all bits that its shingles could have.
        bits = np.frombuffer(b"".join(s * (width // len(s)) for s in signatures), np.uint64).reshape(len(sizes), -1)
        extra = sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64) * [len(s) for s in signatures] // width
        #: Per level: where the nodes' children begin, combined bits, least and greatest size, most shingles beyond the bits.
        self.levels = [(np.arange(len(sizes) + 1), bits, sizes, sizes, extra)]
        while True:
            begins = np.append(True, group[1:] != group[:-1])
            if begins.all():
                break
            heads = np.flatnonzero(begins)
            place = np.arange(len(group)) - heads[np.cumsum(begins) - 1]
            first = np.flatnonzero(place % FAN == 0)
            _, bits, low, high, extra = self.levels[-1]
            self.levels.append((np.append(first, len(group)), np.bitwise_or.reduceat(bits, first), np.minimum.reduceat(low, first),
                                np.maximum.reduceat(high, first), np.maximum.reduceat(extra, first)))
            group = group[first]

    def _uniform(self) -> list[np.ndarray]:
        """Per level, what all sets below each node are linked with, or -1."""
        out = [self.linked]
        for first, *_ in self.levels[1:]:
            low = np.minimum.reduceat(out[-1], first[:-1])
            out.append(np.where(low == np.maximum.reduceat(out[-1], first[:-1]), low, -1))
        return out

    def _possible(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether sets below nodes ``a`` and ``b`` may be similar enough."""
        _, bits, low, high, extra = self.levels[level]
        p = self.percent
        fits = (100 * high[a] >= p * low[b]) & (100 * high[b] >= p * low[a])
        some = np.flatnonzero(fits)
        step = max(1, BITMAP_BYTES // bits[:1].nbytes)
        for k in range(0, len(some), step):
            at = some[k:k + step]
            one, other = a[at], b[at]
            most = np.bitwise_count(bits[one] & bits[other]).sum(axis=1, dtype=np.int64) + np.minimum(extra[one], extra[other])
            fits[at] = (100 + p) * np.minimum(most, np.minimum(high[one], high[other])) >= p * (low[one] + low[other])
        return fits

    def similar(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether sets ``a`` and ``b`` are similar enough, by full comparison."""
        swap = self.sizes[a] > self.sizes[b]
        a, b = np.where(swap, b, a), np.where(swap, a, b)
        common = np.zeros(len(a), np.int64)
        ends = np.cumsum(self.sizes[a])
        low = 0
        while low < len(a):
            high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + ELEMENTS, "right")))
            n = self.sizes[a[low:high]]
            pair = np.repeat(np.arange(high - low), n)
            element = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(self.bounds[a[low:high]], n)
            wanted = b[low:high][pair] * self.span + self.codes[element]
            found = self.keys[np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)] == wanted
            common[low:high] = np.bincount(pair[found], minlength=high - low)
            low = high
        return (100 + self.percent) * common >= self.percent * (self.sizes[a] + self.sizes[b])

    def _merge(self, a: np.ndarray, b: np.ndarray) -> None:
        """Give sets that the links ``a``, ``b`` lead to one common name."""
        names, codes = np.unique(self.linked, return_inverse=True)
        least = np.arange(len(names))
        a, b = codes[a], codes[b]
        while True:
            one, other = least[a], least[b]
            if (one == other).all():
                break
            np.minimum.at(least, np.maximum(one, other), np.minimum(one, other))
            while (least[least] != least).any():
                least = least[least]
        self.linked = names[least][codes]

    def compare(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Links among the given pairs; sets they connect are linked from now on."""
        open_ = self.linked[a] != self.linked[b]
        a, b = a[open_], b[open_]
        yes = self._possible(0, a, b)
        a, b = a[yes], b[yes]
        if self.full:
            yes = self.similar(a, b)
            a, b = a[yes], b[yes]
        if len(a):
            self._merge(a, b)
        return a, b

    def links(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Links between sets of the same group that lead to all others: every tree is walked against itself."""
        top = len(self.levels) - 1
        roots = np.arange(len(self.levels[top][0]) - 1)
        uniform = self._uniform()
        waiting = [(top, roots, roots)] if top else []
        while waiting:
            level, a, b = waiting.pop()
            if len(a) > PAIRS:
                waiting += [(level, a[k:k + PAIRS], b[k:k + PAIRS]) for k in range(0, len(a), PAIRS)]
                continue
            on = (uniform[level][a] == -1) | (uniform[level][a] != uniform[level][b])
            a, b = a[on], b[on]
            on = (a == b) | self._possible(level, a, b)
            a, b = a[on], b[on]
            if not len(a):
                continue
            if level == 0:
                # The first few may link what the others would link again.
                for part in (slice(0, len(a) // 16), slice(len(a) // 16, None)):
                    one, other = self.compare(a[part], b[part])
                    if len(one):
                        yield one, other
                        uniform = self._uniform()
                continue
            first = self.levels[level][0]
            n_b = first[b + 1] - first[b]
            n = (first[a + 1] - first[a]) * n_b
            pair = np.repeat(np.arange(len(a)), n)
            k = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            one, other = first[a][pair] + k // n_b[pair], first[b][pair] + k % n_b[pair]
            on = (one < other) if level == 1 else (one <= other)
            waiting.append((level - 1, one[on], other[on]))


def tree_links(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar sets of each tile of ``members`` (tile, node, linked, first, n, signature and maybe text)."""
    full = "text" in members.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            # Trees whose signatures have the same length are walked together.
            tile, length = table.column("tile").to_numpy(), pc.binary_length(table.column("signature")).to_numpy()
            heads = np.flatnonzero(np.append(True, tile[1:] != tile[:-1]))
            length = np.repeat(np.maximum.reduceat(length, heads), np.diff(np.append(heads, len(tile))))
            for some in np.unique(length):
                yield solve(table.filter(pa.array(length == some)))

    def solve(table: pa.Table) -> pa.RecordBatch:
        sizes, tile, linked, first = (table.column(c).to_numpy() for c in ("n", "tile", "linked", "first"))
        order = np.lexsort((sizes, linked, ~first, tile))
        starts, sizes, tile = (np.cumsum(sizes) - sizes)[order], sizes[order], tile[order]
        sets = None
        if full:
            hashes = np.concatenate([shingles(block.column(0))[0] for block in blocks(table.select(["text"]).to_batches())])
            bounds = np.append(0, np.cumsum(sizes))
            sets = hashes[np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)], bounds
        forest = Forest(table.column("signature").take(pa.array(order)).to_pylist(), sizes, tile, linked[order], percent, sets)
        heads = np.flatnonzero(np.append(True, tile[1:] != tile[:-1]))
        others = np.setdiff1d(np.arange(len(tile)), heads)
        found = [forest.compare(heads[np.searchsorted(heads, others, "right") - 1], others), *forest.links()]
        a, b = (order[np.concatenate(side)] for side in zip(*found))
        nodes = table.column("node").to_numpy()
        return pa.record_batch([pa.array(nodes[a]), pa.array(nodes[b])], ["a", "b"])

    columns = ["tile", "node", "linked", "first", "n", "signature", *(["text"] if full else [])]
    return members.select(columns).repartition("tile").sortWithinPartitions("tile").mapInArrow(run, "a long, b long")


def _shares(members: DataFrame, name: str, limit: int) -> DataFrame:
    """family and, as ``name``, how many tasks its ``members`` (family, n) need."""
    return members.groupBy("family").agg(F.ceil(F.sum("n") / limit).cast("int").alias(name))


def link_families(members: DataFrame, sets: DataFrame, percent: int, limit: int = FAMILY_SHINGLES) -> DataFrame:
    """Links (a, b) that connect all similar sets of each family in ``members`` (family, node, n, first).

    ``sets`` has one row per node with its signature and, for a comparison in full, its text.  A family
    too large for one task is dealt into shares that all hold its first member.  Members that this
    leaves unlinked with that are then compared with the whole family, again in shares.
    """
    def fetch(dealt: DataFrame) -> DataFrame:
        return dealt.select("node", "n", "tile", "linked", "first").distinct().join(sets.hint("merge"), "node")

    shares = cut_lineage(_shares(members, "shares", limit))
    share = F.pmod(F.xxhash64("node"), F.col("shares")).cast("int")
    tiles = F.when(F.col("first"), F.sequence(F.lit(0), F.col("shares") - 1)).otherwise(F.array(share))
    dealt = (members.join(shares.hint("merge"), "family").withColumn("linked", F.col("node"))
             .withColumn("share", F.explode(tiles)).withColumn("tile", F.xxhash64("family", "share")))
    links = cut_lineage(tree_links(fetch(dealt), percent))

    large = shares.where("shares > 1").select("family")
    if large.isEmpty():
        return links
    linked = connected(links).withColumnRenamed("component", "linked")
    placed = members.join(large.hint("merge"), "family").join(linked.hint("merge"), "node", "left").withColumn("linked", F.coalesce("linked", "node"))
    main = placed.where("first").select("family", F.col("linked").alias("main"))
    placed = cut_lineage(placed.join(main.hint("merge"), "family").withColumn("rest", F.col("linked") != F.col("main")))
    both = _shares(placed.where("rest"), "rests", limit // 2).join(_shares(placed, "shares", limit // 2).hint("merge"), "family")
    placed = placed.join(both.hint("merge"), "family")
    one = (placed.where("rest").withColumn("i", F.pmod(F.xxhash64("node"), F.col("rests")).cast("int"))
           .withColumn("j", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))))
    other = placed.withColumn("j", share).withColumn("i", F.explode(F.sequence(F.lit(0), F.col("rests") - 1)))
    dealt = one.unionByName(other).withColumns({"first": F.lit(False), "tile": F.xxhash64("family", "i", "j")})
    return links.union(tree_links(fetch(dealt), percent))


def join_similar(documents: DataFrame, percent: int = PERCENT, limit: int = FAMILY_SHINGLES) -> DataFrame:
    """One row per row of ``documents``: doc_id, n_shingles and component_id.

    ``component_id`` is the smallest doc_id that links of at least ``percent`` lead to.
    """
    sets = cut_lineage(describe_sets(documents))
    known = sets.where("n_shingles > 0 and doc_id is not null")
    classes = cut_lineage(known.groupBy("node").agg(F.min("doc_id").alias("least_id"), F.first("n_shingles").alias("n"),
                                                    F.first("signature").alias("signature"),
                                                    F.min(F.struct("doc_id", "text_key")).alias("sample")))
    common = cut_lineage(shared_rare_shingles(documents.where("doc_id is not null"), frequency_ranks(documents), percent))
    members = cut_lineage(families(common, classes.select("node", "n")))
    possible = connected(link_families(members, classes.select("node", "signature"), percent, 4 * limit))
    members = cut_lineage(possible.join(classes.select("node", "n").hint("merge"), "node")
                          .select(F.col("component").alias("family"), "node", "n", (F.col("component") == F.col("node")).alias("first")))
    samples = classes.join(members.select("node").hint("merge"), "node").select("node", "signature", "sample.*")
    texts = cut_lineage(documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text").join(samples.hint("merge"), ["doc_id", "text_key"])
                        .select("node", "signature", "text").dropDuplicates(["node"]))
    links = link_families(members, texts, percent, limit)
    # An id on rows with different texts links them.
    several = known.groupBy("doc_id").agg(F.min("node").alias("b"), F.max("node").alias("high")).where("b <> high")
    links = links.union(known.join(several.hint("merge"), "doc_id").select(F.col("node").alias("a"), "b"))

    named = classes.join(cut_lineage(connected(links)).hint("merge"), "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = cut_lineage(named.join(least.hint("merge"), "component").select("node", "component_id"))
    return (sets.drop("signature").join(named.hint("merge"), "node", "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.when(F.col("n_shingles") > 0, F.col("component_id"))
                                               .otherwise(F.col("doc_id"))))
            .select("doc_id", "n_shingles", "component_id"))
