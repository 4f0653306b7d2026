"""Group spelling variants: words that differ from a far more common word by one letter.

Words of one length and of the next are compared in blocks.  One edit leaves the front
or the back half of a word as it is, so a block holds the words with one half in common.  Inside
a block the product of the matrix of letter counts with itself gives the squared distance of all
counts at once.  One edit changes it by at most two; only such pairs are compared letter by letter.

Null texts have no words.  Repeated rows count each time, and rows without an id as if it were empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.groups import deal_groups, whole_groups
from gridcast.llm.words import lower_ascii
from gridcast.session import cut_lineage

SHORTEST = 7
#: A word's form is so many times as common, at least.
COMMONER = 10
#: Members of a block that one task compares.
BLOCK_WORDS = 4096
#: Words whose letter counts are multiplied at once; small blocks share a product.
PRODUCT_WORDS = 256
LETTERS = np.zeros(256, np.int64)
LETTERS[[*range(97, 123), *range(0xC0, 0x100)]] = np.arange(26 + 64)
N_LETTERS = 26 + 64


def letter_runs(documents: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """doc_id and run of every run of at least ``shortest`` letters in ``documents`` (doc_id, text); A-Z count as a-z."""
    runs = F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(f"[a-z\\u00C0-\\u00FF]{{{shortest},}}"), F.lit(0))
    return documents.select("doc_id", F.explode(runs).alias("run"))


def slip(doc_id: Column, run: Column, every: int = 31) -> Column:
    """``run`` without one letter where the hash of id and run is a multiple of ``every``: slips at fixed places."""
    h = F.crc32(F.concat(F.coalesce(doc_id.cast("string"), F.lit("")), F.lit(":"), run).cast("binary"))
    at = (h % F.length(run)).cast("int")
    return F.when(h % every == 0, F.concat(F.substring(run, F.lit(1), at), F.substring(run, at + 2, F.length(run)))).otherwise(run)


def count_words(words: DataFrame, shortest: int = SHORTEST, least: int = 2) -> DataFrame:
    """word and n of the ``words`` (word) that are long and frequent enough."""
    return words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)


def _half_blocks(words: DataFrame) -> DataFrame:
    """The blocks that each word belongs to: block, word and whether it is the longer kind there.

    Blocks of length L hold words of L letters and, as partners only, those of
    L + 1.  Either the first L // 2 letters or the last L - L // 2 are alike.
    """
    def rows(length: Column, longer: bool) -> Column:
        half = F.floor(length / 2).cast("int")
        front, back = F.substring("word", F.lit(1), half), F.substring(F.col("word"), half - length, length - half)
        return F.array(*(F.struct(F.xxhash64(length, F.lit(side), part).alias("block"), F.lit(longer).alias("longer"))
                         for side, part in (("front", front), ("back", back))))

    own = F.length("word")
    return words.select("word", F.explode(F.concat(rows(own, False), rows(own - 1, True))).alias("place")).select("place.*", "word")


def close_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of words of a tile whose letter counts have a squared distance of at most two."""
    for table in whole_groups(batches):
        tiles, longer = table.column(0).to_numpy(), table.column(1).to_numpy()
        words = table.column(2).combine_chunks()
        names = words.to_pylist()
        letters = LETTERS[np.frombuffer("".join(names).encode("latin-1"), np.uint8)]
        ends = np.cumsum([len(w) for w in names])
        cuts = np.append(np.flatnonzero(tiles[1:] != tiles[:-1]) + 1, len(tiles))
        low = 0
        one, other = [], []
        while low < len(tiles):
            last = max(np.searchsorted(cuts, low, "right"), np.searchsorted(cuts, low + PRODUCT_WORDS, "right") - 1)
            high = int(cuts[last])
            for a, b in _close(tiles, longer, letters, ends, low, high):
                one.append(a)
                other.append(b)
            low = high
        a, b = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (one, other))
        yield pa.record_batch([words.take(pa.array(a)), words.take(pa.array(b))], ["a", "b"])


def _close(tiles: np.ndarray, longer: np.ndarray, letters: np.ndarray, ends: np.ndarray,
           low: int, high: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Close pairs among the rows from ``low`` to ``high``, a strip of the product at a time."""
    size, first = high - low, ends[low - 1] if low else 0
    lengths = np.diff(np.append(first, ends[low:high]))
    place = np.repeat(np.arange(size), lengths) * N_LETTERS + letters[first:ends[high - 1]]
    counts = np.bincount(place, minlength=size * N_LETTERS).reshape(size, N_LETTERS).astype(float)
    squares, tile, partner = (counts**2).sum(axis=1), tiles[low:high], longer[low:high]
    for k in range(0, size, PRODUCT_WORDS):
        strip = slice(k, k + PRODUCT_WORDS)
        distance = squares[strip, None] + squares - 2 * counts[strip] @ counts.T
        near = (distance <= 2) & (tile[strip, None] == tile) & ~(partner[strip, None] & partner)
        a, b = np.nonzero(near)
        once = a + k < b
        yield a[once] + k + low, b[once] + low


def near_words(words: DataFrame) -> DataFrame:
    """a and b of each pair in ``words`` (word) that one inserted, deleted or replaced letter sets apart."""
    dealt = deal_groups(_half_blocks(words), "block", "word", F.lit(1), BLOCK_WORDS)
    pairs = (dealt.select("tile", "longer", "word").repartition("tile").sortWithinPartitions("tile")
             .mapInArrow(close_counts, "a string, b string"))
    # A pair alike in both halves is found in two blocks, and in a heavy block more than once.
    return (pairs.where(F.levenshtein("a", "b", 1) == 1)
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _follow(forms: DataFrame) -> DataFrame:
    """word and root: where the chain of ``forms`` (word, form) that starts at each word ends."""
    roots = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        step = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        on = cut_lineage(roots.join(step, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"))
        roots = on.select("word", "root")
        if on.where("further is not null").isEmpty():
            return roots


def group_spellings(words: DataFrame, commoner: int = COMMONER) -> DataFrame:
    """One row per row of ``words`` (word, n; each word once): word, form, root, n, n_near and form_n.

    ``form`` is the most frequent near word (of equals the smallest) if it is at
    least ``commoner`` times as frequent; ``root`` is where following forms ends.
    """
    words = cut_lineage(words)
    pairs = cut_lineage(near_words(words))
    both = pairs.union(pairs.select("b", "a")).toDF("other", "word")
    best = F.min(F.struct((-F.col("other_n")).alias("order"), "other"))
    near = (both.join(words.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
            .groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best")))
    fits = -F.col("best.order") >= commoner * F.col("n")
    judged = cut_lineage(words.join(near, "word", "left")
                         .select("word", F.when(fits, F.col("best.other")).alias("form"), "n",
                                 F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                 F.when(fits, -F.col("best.order")).alias("form_n")))
    roots = _follow(judged.where("form is not null"))
    return (judged.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
