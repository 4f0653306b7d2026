"""Find benchmark passages in documents with a prefix-filtered join.

Every run of ``WINDOW`` consecutive words of a benchmark item is a window; a
shorter item is one window.  A document holds a window only if it holds the
window's rarest word, so that word alone is looked up: words are ordered by how
often the whole corpus uses them, and windows with a word it never uses are left
out.  The place of the rare word gives the only place where the window can start;
bounds rule out starts outside the document, and the words there are compared one by one.

Documents pass through once, word by word, and only found windows are shuffled.
All steps are built-in functions.  Null texts have no words; a row of documents
gets its own result, also where ids repeat or are null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.words import word_list
from gridcast.session import cut_lineage

WINDOW = 10
MAX_SHIPPED = 500_000


def item_windows(benchmark: DataFrame, width: int = WINDOW) -> DataFrame:
    """window (list of words) and items (ids as text, null: empty) of ``benchmark`` (item_id, text)."""
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - width + 1))
    return (benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), word_list(F.col("text")).alias("words"))
            .where(F.size("words") > 0)
            .select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, F.lit(width)))).alias("window"))
            .groupBy("window").agg(F.collect_set("item").alias("items")))


def _shipped(table: DataFrame, max_rows: int) -> DataFrame:
    """``table`` marked for sending to all tasks when it is small; else Spark shuffles both sides."""
    return F.broadcast(table) if table.limit(max_rows + 1).count() <= max_rows else table


def rarest_words(documents: DataFrame, windows: DataFrame, max_shipped: int = MAX_SHIPPED) -> DataFrame:
    """``windows`` with their rarest word in ``documents`` and its place (from 0)."""
    words = windows.select("window", F.posexplode("window").alias("place", "word"))
    wanted = _shipped(cut_lineage(words.select("word").distinct()), max_shipped)
    counts = (documents.select(F.explode(word_list(F.col("text"))).alias("word")).join(wanted, "word")
              .groupBy("word").agg(F.count("*").alias("n")))
    rare = (words.join(counts, "word", "left").groupBy("window")
            .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "place", "word")).alias("rare")))
    return (windows.join(rare.where("rare.n > 0"), "window")
            .select("window", "items", F.col("rare.place").alias("place"), F.col("rare.word").alias("word")))


def find_windows(documents: DataFrame, benchmark: DataFrame, keep: list[str | Column], width: int = WINDOW,
                 max_shipped: int = MAX_SHIPPED) -> DataFrame:
    """Per row of ``documents``: the columns ``keep``, n_words, n_hit (words in any window found) and items (sorted)."""
    rare = _shipped(cut_lineage(rarest_words(documents, cut_lineage(item_windows(benchmark, width)), max_shipped)), max_shipped)
    # A last entry without a word stands for the document itself, so that those without windows stay.
    words = F.concat("words", F.array(F.lit(None).cast("string")))
    kept = documents.select(F.struct(*keep).alias("kept"), word_list(F.col("text")).alias("words"))
    placed = (kept.select(F.monotonically_increasing_id().alias("row"), "kept", "words")
              .select("row", "kept", "words", F.posexplode(words).alias("at", "word"))
              .select("row", "at", "word", F.when(F.col("word").isNull(), F.col("kept")).alias("kept"),
                      F.greatest(F.lit(0), F.col("at") - width + 1).alias("from"),
                      F.slice("words", F.greatest(F.lit(0), F.col("at") - width + 1) + 1, F.lit(2 * width - 1)).alias("near")))
    start = F.col("at") - F.col("place")
    same = (start >= 0) & (F.slice("near", F.greatest(F.lit(1), start - F.col("from") + 1), F.size("window")) == F.col("window"))
    found = (placed.join(rare, "word", "left").where(F.col("word").isNull() | same)
             .select("row", "kept", "items", F.when(F.col("word").isNull(), F.col("at")).alias("n_words"),
                     start.alias("start"), (start + F.size("window")).alias("end")))
    before = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    new = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0))))
    return (found.withColumn("new", new).groupBy("row")
            .agg(F.max_by("kept", "n_words").alias("kept"), F.max("n_words").cast("long").alias("n_words"),
                 F.coalesce(F.sum("new"), F.lit(0)).alias("n_hit"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
            .select("kept.*", "n_words", "n_hit", "items"))


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per row of ``documents``: doc_id, n_words, n_hit, n_items, items_sha256 and contaminated."""
    return (find_windows(documents, benchmark, ["doc_id"])
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated")))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` that hold no benchmark window, with all their columns."""
    def key(source: DataFrame) -> list[Column]:
        return [source["doc_id"].alias("found_id"), F.xxhash64(source["text"]).alias("found_text")]

    hit = find_windows(documents, benchmark, key(documents)).where("n_hit > 0").select("found_id", "found_text").distinct()
    same = documents["doc_id"].eqNullSafe(hit["found_id"]) & (F.xxhash64(documents["text"]) == hit["found_text"])
    return documents.join(hit, same, "left_anti")
