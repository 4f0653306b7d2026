"""Quality rules: how much more a text resembles trusted texts than the whole corpus.

Words and word pairs are hashed into a fixed number of buckets.  One multinomial
is counted over trusted texts, one over all texts; a text's score is the mean
log ratio of the two over its n-grams.  Every text whose score reaches a
threshold stays.  The threshold comes from trusted texts that the counts have
not seen and that pass the fixed rules, so it keeps nearly all texts of that kind
at any corpus size.  Short texts, whose scores vary most, do not lower it.

Null texts have no words: their counts and score are 0 and the fixed rules
reject them.  Repeated rows are judged alike; the order of rows has no effect.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.text import SpanHasher, blocks, text_bytes, window_hashes, word_spans
from gridcast.session import cut_lineage

BUCKETS = 1 << 14
PRIOR = 4 * BUCKETS
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
FEATURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityModel:
    """Log ratio of each bucket and the lowest score that stays."""

    log_ratio: np.ndarray
    threshold: float


def _ngrams(words: np.ndarray, bounds: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text of each word and word pair."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    pairs, at = window_hashes(words, bounds, 2)
    return (np.concatenate([words, pairs]) % np.uint64(buckets)).astype(np.int64), np.concatenate([text, text[at]])


def _repeats(keys: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """How often each row's key occurs within its owner, and whether the row is not the first."""
    _, first, inverse, counts = np.unique(keys + owner.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93),
                                          return_index=True, return_inverse=True, return_counts=True)
    later = np.ones(len(keys), bool)
    later[first] = False
    return counts[inverse], later


def text_features(column: pa.Array, log_ratio: np.ndarray) -> dict[str, np.ndarray]:
    """Counts that the fixed rules use, and the score, for each text of an Arrow column."""
    data, starts = text_bytes(column)
    n = len(starts) - 1
    hashes = SpanHasher(data)
    first, end, bounds = word_spans(data, starts)
    words = hashes(first, end)
    n_words = np.diff(bounds)

    def per_text(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[at])

    word_bytes = np.zeros(len(data) + 1, np.int64)
    np.add.at(word_bytes, first, 1)
    np.add.at(word_bytes, end, -1)
    in_word = np.cumsum(word_bytes)[:-1] > 0

    breaks = np.flatnonzero(data == 10)
    line_start = np.sort(np.concatenate([starts[:-1], breaks + 1]))
    line_end = np.sort(np.concatenate([breaks, starts[1:]]))
    line_text = np.repeat(np.arange(n), 1 + per_text(data == 10, starts))
    filled = np.searchsorted(first, line_start) < np.searchsorted(first, line_end)
    line_text = line_text[filled]
    _, repeated = _repeats(hashes(line_start[filled], line_end[filled]), line_text)

    text_of_word = np.repeat(np.arange(n), n_words)
    windows, at = window_hashes(words, bounds, 3)
    found, _ = _repeats(windows, text_of_word[at])
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[at[found > 1] + k] = True

    bucket, owner = _ngrams(words, bounds, len(log_ratio))
    total = np.bincount(owner, log_ratio[bucket], n)
    return {
        "n_words": n_words,
        "word_chars": per_text(in_word & ((data & 0xC0) != 0x80), starts),
        "n_symbols": per_text(SYMBOLS[data], starts),
        "n_dup_lines": np.bincount(line_text[repeated], minlength=n),
        "n_repeat_words": per_text(covered, bounds),
        "score": total / np.maximum(1, np.bincount(owner, minlength=n)),
    }


def _trusted(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``text`` of all ``documents`` labelled good and not toxic, and whether it is ``held`` back for the threshold."""
    ids = (labels.where((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0) & F.col("doc_id").isNotNull())
           .select("doc_id").distinct().withColumn("held", F.pmod(F.xxhash64("doc_id", F.lit("held")), F.lit(5)) == 0))
    # Two passes read these texts.  The ids grow with the corpus, so they are never sent whole to every task.
    return cut_lineage(documents.select("doc_id", "text").join(ids.hint("merge"), "doc_id").select("text", "held"))


def fit_quality(documents: DataFrame, labels: DataFrame, buckets: int = BUCKETS, prior: float = PRIOR, lost: float = 0.002, margin: float = 0.02) -> QualityModel:
    """Count both multinomials and set the threshold.

    The corpus counts cover all texts.  Trusted texts are all those labelled good
    and not toxic; a fifth, picked by a hash of the id, is left out of the counts.  The threshold lies ``margin`` below
    the score that a share of ``lost`` of that fifth misses, counted over texts
    that pass the fixed rules.  Without such texts no score is too low.
    """
    trusted = _trusted(documents, labels)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(buckets, np.int64)
        for block in blocks(batches):
            data, starts = text_bytes(block.column(0))
            first, end, bounds = word_spans(data, starts)
            sums += np.bincount(_ngrams(SpanHasher(data)(first, end), bounds, buckets)[0], minlength=buckets)
        used = np.flatnonzero(sums)
        yield pa.record_batch([pa.array(used), pa.array(sums[used])], ["bucket", "n"])

    sums = np.zeros((2, buckets))
    for k, texts in enumerate((documents.select("text"), trusted.where("not held").select("text"))):
        counts = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
        sums[k, counts["bucket"].to_numpy(np.int64)] = counts["n"].to_numpy(float)
    corpus = (sums[0] + 1) / (sums[0].sum() + buckets)
    log_ratio = np.log((sums[1] + prior * corpus) / (sums[1].sum() + prior) / corpus)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found = _judge(block.column(0), QualityModel(log_ratio, -np.inf))
            yield pa.record_batch([pa.array(found["score"][found["kept"]])], ["score"])

    held = (trusted.where("held").select("text").mapInArrow(scores, "score double")
            .agg(F.percentile("score", F.lit(lost))).first()[0])
    return QualityModel(log_ratio, -np.inf if held is None else held - margin)


def _judge(column: pa.Array, model: QualityModel) -> dict[str, np.ndarray]:
    found = text_features(column, model.log_ratio)
    n, repeated = found["n_words"], found["n_repeat_words"]
    found["base_failed"] = (n < 50) | (100 * repeated > 50 * n)
    found["kept"] = ~found["base_failed"] & (found["score"] >= model.threshold)
    return found


def judge_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """One row per row of ``documents``: doc_id, rule counts, base_failed, kept and score."""
    names = [*FEATURES, "base_failed", "kept", "score"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found = _judge(block.column(1), model)
            yield pa.record_batch([block.column(0), *(pa.array(found[x]) for x in names)], ["doc_id", *names])

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, {', '.join(f'{x} long' for x in FEATURES)}, base_failed boolean, kept boolean, score double"
    return documents.select("doc_id", "text").mapInArrow(judge, schema)


def keep_good(documents: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``documents`` that pass all rules, with all their columns."""
    at = documents.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            yield block.filter(pa.array(_judge(block.column(at), model)["kept"]))

    return documents.mapInArrow(keep, documents.schema)
