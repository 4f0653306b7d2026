"""Group near duplicates: sketch, band, estimate, then compare full sets of shingles.

A text's set holds its distinct runs of five words; a text with fewer words has
all of them as one shingle.  Its sketch has 128 registers.  Each takes the
smallest of exponentially distributed hashes of the set, rounded down to a power
of a base near 1 and cut to 16 bits.  Sketches of parts merge by the maximum, and two registers are equal
about as often as the sets overlap.

Texts with equal sets become one class.  Classes whose registers agree in one of
32 bands of four share a bucket; sets with a similarity of 0.75 miss each other
in all bands five times in a million.  In each bucket the class with the most company is
compared with all others first, which settles tight groups with few pairs.  What
that shows about two classes in different groups rules out nearly all pairs of them;
the rest pass a likelihood estimate from both sketches before their full sets are compared.

Null texts and texts without words have no set and stay alone, as do rows
without an id.  Rows that share an id count as one document; one of their texts
stands for them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.components import connected
from gridcast.llm.text import LOWER, SpanHasher, blocks, mix, text_bytes, window_hashes, word_spans
from gridcast.session import cut_lineage

SHINGLE = 5
PERCENT = 75
REGISTERS = 128
BAND = 4
BASE = 1.001
RATE = 20.0
#: Pairs whose estimate lies below this share of the wanted similarity are dropped: over five standard errors.
DOUBT = 0.7


def shingles(column: pa.Array, width: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, sorted, and where each text's begin."""
    data, starts = text_bytes(column)
    data = LOWER[data]
    first, end, bounds = word_spans(data, starts)
    words, n_words = SpanHasher(data)(first, end), np.diff(bounds)
    owner = np.repeat(np.arange(len(n_words)), n_words)
    found, of = [], []
    for k in range(1, width + 1):
        hashes, at = window_hashes(words, bounds, k)
        if k < width:
            alone = n_words[owner[at]] == k
            hashes, at = hashes[alone], at[alone]
        found.append(hashes)
        of.append(owner[at])
    hashes, owner = np.concatenate(found), np.concatenate(of)
    order = np.argsort(hashes)
    order = order[np.argsort(owner[order].astype(np.uint16 if len(n_words) < 1 << 16 else np.int64), kind="stable")]
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(n_words) + 1))


def sketch(hashes: np.ndarray, bounds: np.ndarray, registers: int = REGISTERS) -> np.ndarray:
    """A row of registers for each set.

    Every element sends out points at random distances, each to a random
    register, which keeps the nearest.  Elements stop once they are past all
    registers of their set, so large sets cost little more than one point each.
    """
    n_sets = len(bounds) - 1
    nearest = np.full((n_sets, registers), np.inf)
    flat = nearest.reshape(-1)
    owner = np.repeat(np.arange(n_sets), np.diff(bounds))
    state, place = hashes, np.zeros(len(hashes))
    step = 0
    while len(state):
        step += 1
        draw = mix(state + np.uint64(step * 0x9E3779B97F4A7C15 % 2**64))
        place = place - np.log(((draw >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / (RATE * registers)
        np.minimum.at(flat, owner * registers + (draw % np.uint64(registers)).astype(np.int64), place)
        sets = np.unique(owner) if len(owner) < n_sets else slice(None)
        farthest = np.zeros(n_sets)
        farthest[sets] = nearest[sets].max(axis=1)
        on = place < farthest[owner]
        state, place, owner = state[on], place[on], owner[on]
    with np.errstate(divide="ignore"):
        return np.clip(np.floor(1 - np.log(nearest) / np.log(BASE)), 0, 2**16 - 1).astype(">u2")


def estimate(one: np.ndarray, other: np.ndarray, n_one: np.ndarray, n_other: np.ndarray) -> np.ndarray:
    """The similarity under which the registers' order in both sketches is most likely, for known set sizes."""
    above, below = (one > other).sum(axis=1), (one < other).sum(axis=1)
    equal = one.shape[1] - above - below
    u = n_one / (n_one + n_other)
    best, score = np.zeros(len(u)), np.full(len(u), -np.inf)

    def share(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)

    for similarity in np.linspace(0, 1, 101):
        more, less = share(u - (1 - u) * similarity), share(1 - u - u * similarity)
        chance = np.clip([more, less, 1 - more - less], 1e-9, 1)
        likely = (np.log(chance) * [above, below, equal]).sum(axis=0)
        best, score = np.where(likely > score, similarity, best), np.maximum(likely, score)
    return best


def sketch_texts(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles, two sums that identify the set, and registers, per row of ``documents`` (doc_id, text)."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            hashes, bounds = shingles(block.column(1))
            sums = [np.append(np.uint64(0), np.cumsum(h, dtype=np.uint64)) for h in (hashes, mix(hashes ^ np.uint64(0x5555)))]
            found = [pa.array((s[bounds[1:]] - s[bounds[:-1]]).view(np.int64)) for s in sums]
            registers = pa.array([r.tobytes() for r in sketch(hashes, bounds)], pa.binary())
            yield pa.record_batch([block.column(0), pa.array(np.diff(bounds)), *found, registers],
                                  ["doc_id", "n_shingles", "sum1", "sum2", "registers"])

    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_shingles long, sum1 long, sum2 long, registers binary")


def _sizes_fit(a: str, b: str, percent: int) -> Column:
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _similar(a: str, b: str, common: str, percent: int) -> Column:
    return 100 * F.col(common) >= percent * (F.col(a) + F.col(b) - F.col(common))


def _side(classes: DataFrame, name: str, *columns: str) -> DataFrame:
    return classes.select(F.col("node").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in columns))


def compare(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Full sets of each pair (a, b): their sizes n_a and n_b, how many shingles are common, and those that only b has."""
    kind = pairs.schema["a"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text_a"):
            (one, b1), (other, b2) = shingles(block.column(2)), shingles(block.column(3))
            sizes = [np.diff(b) for b in (b1, b2)]
            pair = np.concatenate([np.repeat(np.arange(len(n)), n) for n in sizes])
            hashes = np.concatenate([one, other])
            order = np.lexsort((hashes, pair))
            hashes, pair, second = hashes[order], pair[order], order >= len(one)
            twin = (hashes[1:] == hashes[:-1]) & (pair[1:] == pair[:-1])
            common = np.bincount(pair[1:][twin], minlength=len(block))
            only = second & ~np.append(False, twin)[:len(second)]
            added = pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes[1] - common)).astype(np.int32), hashes[only].view(np.int64))
            yield pa.record_batch([*block.columns[:2], *map(pa.array, (*sizes, common)), added],
                                  ["a", "b", "n_a", "n_b", "common", "added"])

    return (pairs.join(_side(classes, "a", "text"), "a").join(_side(classes, "b", "text"), "b")
            .select("a", "b", "text_a", "text_b")
            .mapInArrow(run, f"a {kind}, b {kind}, n_a long, n_b long, common long, added array<long>"))


def open_pairs(stars: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) from different groups that may be similar, though neither is the center they were compared with.

    What both sets hold lies in the center's set or is one of the shingles that
    it lacks.  So two sets have at most those shared extra shingles more in
    common than each has with the center.  Pairs with shared extra shingles are
    found by them; for the others that bound leaves partners of few sizes.
    """
    placed = (stars.join(groups, F.col("b") == F.col("node"), "left")
              .select("a", "b", F.col("n_b").alias("n"), "common", "added", F.coalesce("component", "b").alias("component")))
    mixed = placed.groupBy("a").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("a")
    placed = cut_lineage(placed.join(mixed, "a"))

    shingle = placed.select("a", F.explode("added").alias("shingle"), "b", "n", "common", "component")
    bridges = (shingle.groupBy("a", "shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("holders"))
               .where("low <> high").select("a", "shingle", "holders"))
    # A partner shares at least this many, so one of them is among the rarest of the others.
    needed = F.greatest(F.lit(1), F.ceil(F.col("n") * percent / 100) - F.col("common"))
    own = Window.partitionBy("a", "b")
    shingle = cut_lineage(shingle.join(bridges, ["a", "shingle"])
                          .withColumn("rank", F.row_number().over(own.orderBy("holders", "shingle")))
                          .withColumn("extra", F.count("*").over(own)).where(F.col("rank") <= F.col("extra") - needed + 1)
                          .drop("rank", "holders"))

    def two(table: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
        return tuple(table.select(*keys, *(F.col(c).alias(f"{c}_{s}") for c in table.columns if c not in keys)) for s in "xy")

    apart = F.col("component_x") != F.col("component_y")
    enough = (100 + percent) * (F.least("common_x", "common_y") + F.least("extra_x", "extra_y")) >= percent * (F.col("n_x") + F.col("n_y"))
    x, y = two(shingle, ["a", "shingle"])
    by_shingle = x.join(y, ["a", "shingle"]).where(apart & (F.col("b_x") < F.col("b_y")) & _sizes_fit("n_x", "n_y", percent) & enough)

    x, y = two(placed.drop("added"), ["a"])
    least = F.ceil(F.col("n_y") * percent / 100)
    most = F.floor(F.col("common_y") * (100 + percent) / percent) - F.col("n_y")
    y = y.where(most >= least).withColumn("n_x", F.explode(F.sequence(least, most)))
    alone = (100 + percent) * F.least("common_x", "common_y") >= percent * (F.col("n_x") + F.col("n_y"))
    by_size = x.join(y, ["a", "n_x"]).where(apart & alone)
    return (by_shingle.select("b_x", "b_y").union(by_size.select("b_x", "b_y"))
            .select(F.least("b_x", "b_y").alias("a"), F.greatest("b_x", "b_y").alias("b")).distinct())


def confirm(pairs: DataFrame, classes: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough; ``classes`` has node, n, registers and text."""
    kind = pairs.schema["a"].dataType.simpleString()

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                one, other = (np.frombuffer(b"".join(batch.column(k).to_pylist()), ">u2").reshape(batch.num_rows, -1) for k in (3, 5))
                close = estimate(one, other, batch.column(2).to_numpy(), batch.column(4).to_numpy())
                yield batch.select([0, 1]).filter(pa.array(close >= DOUBT * percent / 100))

    names = f"a {kind}, b {kind}"
    close = (pairs.join(_side(classes, "a", "n", "registers"), "a").join(_side(classes, "b", "n", "registers"), "b")
             .select("a", "b", "n_a", "registers_a", "n_b", "registers_b").mapInArrow(likely, names))
    return compare(close, classes).where(_similar("n_a", "n_b", "common", percent)).select("a", "b")


def near_duplicates(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One row per row of ``documents``: doc_id, n_shingles, component_id and kept.

    ``component_id`` is the smallest doc_id that links of at least ``percent``
    lead to; ``kept`` tells whether it is the row's own.
    """
    sketches = cut_lineage(sketch_texts(documents))
    of_set = ["n_shingles", "sum1", "sum2"]
    classes = (sketches.where("n_shingles > 0 and doc_id is not null").groupBy(*of_set)
               .agg(F.min("doc_id").alias("node"), F.min("registers").alias("registers")))
    classes = cut_lineage(classes)

    bands = [F.xxhash64(F.lit(k), F.substring("registers", 2 * BAND * k + 1, 2 * BAND)) for k in range(REGISTERS // BAND)]
    members = (classes.select("node", F.col("n_shingles").alias("n"), F.explode(F.array(*bands)).alias("bucket"))
               .withColumn("size", F.count("*").over(Window.partitionBy("bucket"))).where("size > 1"))
    members = cut_lineage(members)
    wanted = members.select("node").distinct()
    full = cut_lineage(classes.select("node", F.col("n_shingles").alias("n"), "registers").join(wanted, "node")
                       .join(documents.select(F.col("doc_id").alias("node"), "text"), "node").dropDuplicates(["node"]))

    company = members.groupBy("node").agg(F.sum("size").alias("company"))
    centers = (members.join(company, "node").groupBy("bucket")
               .agg(F.max_by(F.struct("node", "n"), F.struct("company", "n", "node")).alias("center")))
    pairs = (members.join(centers, "bucket").where("node <> center.node")
             .select(F.col("center.node").alias("a"), F.col("node").alias("b")).distinct())
    stars = cut_lineage(compare(pairs, full))
    links = stars.where(_similar("n_a", "n_b", "common", percent)).select("a", "b")
    groups = cut_lineage(connected(links))
    more = cut_lineage(confirm(open_pairs(stars, groups, percent), full, percent))
    if not more.isEmpty():
        groups = cut_lineage(connected(links.union(more)))

    named = (classes.join(groups, "node", "left")
             .select(*of_set, F.coalesce("component", "node").alias("component_id")))
    return (sketches.drop("registers").join(named, of_set, "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def drop_near_duplicates(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One row of each group of near duplicates, with all columns; rows without an id all stay."""
    others = near_duplicates(documents, percent).where("not kept and doc_id is not null").select("doc_id").distinct()
    one_each = documents.join(others, "doc_id", "left_anti").select(*documents.columns)
    repeated = documents.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
    if repeated.isEmpty():
        return one_each
    return (one_each.where("doc_id is not null").dropDuplicates(["doc_id"])
            .unionByName(one_each.where("doc_id is null")))
