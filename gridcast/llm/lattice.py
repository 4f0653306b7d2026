"""Score texts by a unigram model over words, with unseen words spelled from a fixed vocabulary.

A word's spelling is a lattice: every way to cut it into pieces of an existing
tokenizer vocabulary is a path, and a forward recursion in log space adds up the
probability of all paths.  The vocabulary's own scores start the piece weights;
a few rounds of expected counts over all training words fit them to the corpus.
A word is either taken whole, with its discounted share of the training tokens,
or spelled; its probability is the sum of both, so all words share one
distribution and none has probability 0.

Texts repeat their own words and keep to one language.  So each text draws words
from its own distribution, which scatters around the common one (a Dirichlet
with a weight of ``PRIOR_WORDS`` words); its probability is the average over all
such distributions, which has a closed form in how often each word occurs.

The recursion runs once per distinct word, not per token.  Words above a count
that at most ``MAX_SHIPPED`` words reach go to all tasks; the rest, which no text
repeats often, are joined by key.

Null texts hold only the end of the text.  Every input row gets a row, also
where ids repeat or are null; a null id counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.text import LOWER, SpanHasher, blocks, text_bytes, word_spans
from gridcast.session import cut_lineage

MAX_SHIPPED = 1 << 18
ROUNDS = 2
CHUNK = 1 << 14
PRIOR_WORDS = 1500.0
LOG10 = float(np.log(10))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in ten, by its id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 10 == 0


def log_gamma(x, log):
    """Logarithm of the gamma function for x >= 1, for arrays (``np.log``) and columns (``F.log``)."""
    z = x + 7
    low = x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5) * (x + 6)
    series = 1 / (12 * z) - 1 / (360 * z * z * z) + 1 / (1260 * z * z * z * z * z)
    return (z - 0.5) * log(z) - z + 0.5 * float(np.log(2 * np.pi)) + series - log(low)


def log_draws(log_share, n, log, exp, prior: float):
    """Log weight of drawing ``n`` times (1 or more) what has this log share of the common distribution.

    That is the product of share * prior + i over i from 0 to n - 1.
    """
    start = log_share + float(np.log(prior))
    return start + log_gamma(exp(start) + n, log) - log_gamma(exp(start) + 1, log)


class Pieces:
    """Log probability of each vocabulary piece, of ending a word, and their lookup by content."""

    def __init__(self, pieces: list[bytes], weights: np.ndarray, stop: float):
        data = np.frombuffer(b"".join(pieces), np.uint8)
        ends = np.cumsum([len(p) for p in pieces])
        keys = SpanHasher(data)(np.concatenate([[0], ends[:-1]]), ends)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[keys >> np.uint64(44)] = True
        self.longest = max(map(len, pieces))
        self.set_weights(weights, stop)

    def set_weights(self, weights: np.ndarray, stop: float) -> None:
        """``weights`` has one positive number per piece and ``stop`` is that of a word's end."""
        total = weights.sum() + stop
        self.log_p = np.append(np.log(weights / total), -np.inf)
        self.log_stop = float(np.log(stop / total))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Index of each key's piece, or the number of pieces where there is none."""
        found = np.full(keys.shape, len(self.keys))
        at = np.nonzero(self.maybe[keys >> np.uint64(44)])
        some = keys[at]
        place = np.minimum(np.searchsorted(self.keys, some), len(self.keys) - 1)
        found[at] = np.where(self.keys[place] == some, self.order[place], len(self.keys))
        return found

    def spell(self, words: pa.Array, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of each word over all its cuts; with ``counts``, also how often each piece is expected."""
        data, starts = text_bytes(words)
        hashes = SpanHasher(data)
        lengths = np.diff(starts)
        result = np.full(len(lengths), self.log_stop)
        expected = np.zeros(len(self.keys) + 1)
        order = np.argsort(lengths, kind="stable")
        for n in np.unique(lengths[lengths > 0]):
            same = order[np.searchsorted(lengths[order], n):np.searchsorted(lengths[order], n, "right")]
            for at in range(0, len(same), CHUNK):
                rows = same[at:at + CHUNK]
                spans = starts[rows] + np.arange(n)[:, None]
                ids = [self.find(hashes(spans[:n - k + 1], spans[:n - k + 1] + k)) for k in range(1, min(n, self.longest) + 1)]
                arcs = [self.log_p[i] for i in ids]
                ahead = np.zeros((n + 1, len(rows)))
                for j in range(1, n + 1):
                    ahead[j] = np.logaddexp.reduce([ahead[j - k] + arcs[k - 1][j - k] for k in range(1, min(j, len(arcs)) + 1)])
                result[rows] = ahead[n] + self.log_stop
                if counts is None:
                    continue
                back = np.zeros((n + 1, len(rows)))
                for i in range(n - 1, -1, -1):
                    back[i] = np.logaddexp.reduce([back[i + k] + arcs[k - 1][i] for k in range(1, min(n - i, len(arcs)) + 1)])
                for k, (found, arc) in enumerate(zip(ids, arcs), 1):
                    used = found < len(self.keys)
                    share = np.exp((ahead[:n - k + 1] + arc + back[k:] - ahead[n])[used]) * np.broadcast_to(counts[rows], found.shape)[used]
                    expected += np.bincount(found[used], share, len(expected))
        return result, expected[:-1]


def load_pieces(model_file: str) -> Pieces:
    """The pieces of a sentencepiece model as bytes, weighted by the order of its scores."""
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=model_file)
    scores: dict[bytes, float] = {bytes([b]): -np.inf for b in range(256)}
    for i in range(model.get_piece_size()):
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)):
            piece = model.id_to_piece(i).replace("▁", "").lower().encode()
            if piece:
                scores[piece] = max(scores.get(piece, -np.inf), model.get_score(i))
    rank = np.argsort(np.argsort([-s for s in scores.values()], kind="stable"))
    weights = 1 / (rank + 1.0)
    return Pieces(list(scores), weights, weights.sum() / 2)


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case bytes of all texts, and each word's first and end byte and each text's first word."""
    data, starts = text_bytes(column)
    data = LOWER[data]
    return data, *word_spans(data, starts)


def count_words(documents: DataFrame) -> DataFrame:
    """word, key and n (occurrences in training texts) of every word of ``documents`` (text, held_out)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, size=4 << 20):
            data, first, end, bounds = _words(block.column(0))
            keys = SpanHasher(data)(first, end)
            trained = np.repeat(~block.column(1).to_numpy(zero_copy_only=False), np.diff(bounds))
            keys, at, word = np.unique(keys, return_index=True, return_inverse=True)
            first, end = first[at], end[at]
            lengths = end - first
            offsets = np.concatenate([[0], np.cumsum(lengths)])
            taken = data[np.repeat(first - offsets[:-1], lengths) + np.arange(offsets[-1])]
            words = pa.LargeStringArray.from_buffers(len(keys), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(taken))
            n = np.bincount(word, trained, len(keys)).astype(np.int64)
            yield pa.record_batch([words.cast(pa.string()), pa.array(keys.view(np.int64)), pa.array(n)], ["word", "key", "n"])

    return (documents.select("text", "held_out").mapInArrow(count, "word string, key long, n long")
            .groupBy("key").agg(F.min("word").alias("word"), F.sum("n").alias("n")))


def fit_pieces(words: DataFrame, pieces: Pieces, rounds: int = ROUNDS) -> Pieces:
    """Fit the piece weights by expected counts to all training words (word, n), each taken once.

    Spelling stands in for words that training did not hold, and those resemble
    the many rare words, not the few frequent ones.
    """
    for _ in range(rounds):
        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, seen = np.zeros(len(pieces.keys)), 0.0
            for block in blocks(batches, "word"):
                total += pieces.spell(block.column(0), np.ones(len(block)))[1]
                seen += len(block)
            used = np.flatnonzero(total)
            yield pa.record_batch([pa.array(np.append(used, -1)), pa.array(np.append(total[used], seen))], ["piece", "n"])

        found = (words.where("n > 0").select("word").mapInArrow(expect, "piece long, n double")
                 .groupBy("piece").agg(F.sum("n").alias("n")).toPandas())
        at, n = found["piece"].to_numpy(), found["n"].to_numpy()
        if n[at < 0].sum() > 0:
            weights = np.full(len(pieces.keys), 0.01)
            weights[at[at >= 0]] += n[at >= 0]
            pieces.set_weights(weights, n[at < 0].sum())
    return pieces


@dataclass(frozen=True)
class WordCounts:
    """Sizes of the training corpus: texts, word tokens, distinct words, and words seen once and twice."""

    texts: int
    tokens: int
    types: int
    once: int
    twice: int

    @property
    def train_tokens(self) -> int:
        return self.tokens + self.texts

    def base(self, n):
        """log10 of the plain smoothed share of a token seen ``n`` times."""
        types = self.types + (self.texts > 0)
        return np.log10((n + 0.1) / (self.train_tokens + 0.1 * (types + 1)))

    def word(self, n: np.ndarray, log_spelled: np.ndarray) -> np.ndarray:
        """Log of a word's share of all words: its discounted count, plus what all discounts leave to spelling."""
        if not self.tokens:
            return log_spelled
        discount = (self.once + 0.5) / (self.once + 2 * self.twice + 1)
        whole = np.where(n > 0, n - discount, 0) / self.tokens
        with np.errstate(divide="ignore"):
            return np.logaddexp(np.log(whole), np.log(discount * self.types / self.tokens) + log_spelled)

    def length(self, n_words: np.ndarray, prior: float) -> np.ndarray:
        """Log probability that a text has this many words, less the log weight of that many draws."""
        end = (self.texts + 0.5) / (self.train_tokens + 1)
        return np.log(end) + n_words * np.log1p(-end) - log_draws(0.0, n_words, np.log, np.exp, prior)


def score_texts(documents: DataFrame, pieces: Pieces, max_shipped: int = MAX_SHIPPED,
                prior: float = PRIOR_WORDS) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text), learned from those that are not held out.

    Columns: doc_id, held_out, n_tokens, n_known, train_tokens, base_score and
    score.  Words are runs without white space, A-Z in lower case; the end of a
    text counts as a token.  Both scores are log10 probabilities of the text.
    """
    documents = documents.select("doc_id", "text").withColumn("held_out", held_out(F.col("doc_id")))
    words = cut_lineage(count_words(documents))
    texts = documents.where(~F.col("held_out")).count()
    size = words.agg(F.sum("n"), F.count(F.when(F.col("n") > 0, 1)), F.count(F.when(F.col("n") == 1, 1)),
                     F.count(F.when(F.col("n") == 2, 1))).first()
    sizes = WordCounts(texts, size[0] or 0, *size[1:])
    fitted = fit_pieces(words, pieces)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "word"):
            n = block.column(2).to_numpy()
            score = sizes.word(n, fitted.spell(block.column(0))[0])
            yield pa.record_batch([block.column(1), block.column(2), pa.array(sizes.base(n)), pa.array(score)],
                                  ["key", "n_trained", "base", "word_score"])

    weights = cut_lineage(words.select("word", "key", "n").mapInArrow(
        weigh, "key long, n_trained long, base double, word_score double"))

    # The count that at most max_shipped words reach, from a histogram with few bins.
    step = F.floor(F.log2(F.col("n_trained")) * 8)
    bins = weights.where("n_trained > 0").groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect()
    shipped, least = 0, None
    for b in bins:
        shipped += b["count"]
        if shipped > max_shipped:
            break
        least = b["step"]
    common = weights.where(step >= F.lit(least)).select("key", "base", "word_score").toPandas() if least is not None else None
    keys = np.zeros(0, np.uint64) if common is None else common["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    values = np.zeros((0, 2)) if common is None else common[["base", "word_score"]].to_numpy()[order]
    shared = documents.sparkSession.sparkContext.broadcast((keys[order], values))
    base_end = float(sizes.base(texts))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_keys, known = shared.value
        row = TaskContext.get().partitionId() << 40
        names = ["row", "doc_id", "key", "n", "n_tokens", "n_known", "base_score", "score"]
        for block in blocks(batches):
            data, first, end, bounds = _words(block.column(1))
            n_texts, n_words = len(block), np.diff(bounds)
            hashes = SpanHasher(data)(first, end)
            text = np.repeat(np.arange(n_texts), n_words)
            place = np.minimum(np.searchsorted(known_keys, hashes), max(0, len(known_keys) - 1))
            hit = known_keys[place] == hashes if len(known_keys) else np.zeros(len(hashes), bool)
            # How often each text holds each common word.
            pairs, n = np.unique(text[hit] * max(1, len(known)) + place[hit], return_counts=True)
            owner, word = np.divmod(pairs, max(1, len(known)))
            base = np.bincount(owner, n * known[word, 0], n_texts) + base_end
            score = np.bincount(owner, log_draws(known[word, 1], n, np.log, np.exp, prior), n_texts) + sizes.length(n_words, prior)
            yield pa.record_batch([
                pa.array(row + np.arange(n_texts)), block.column(0), pa.array(row + np.arange(n_texts)), pa.array(np.zeros(n_texts, np.int64)), pa.array(n_words + 1),
                pa.array(np.bincount(text[hit], minlength=n_texts) + int(texts > 0)), pa.array(base), pa.array(score)], names)
            text, hashes = text[~hit], hashes[~hit]
            rest = np.lexsort((hashes, text))
            text, hashes = text[rest], hashes[rest]
            new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1]))) if len(text) else np.zeros(0, np.int64)
            none = pa.nulls(len(new))
            yield pa.record_batch([
                pa.array(row + text[new]), none.cast(block.column(0).type), pa.array(hashes[new].view(np.int64)),
                pa.array(np.diff(np.append(new, len(text)))), *(none.cast(t) for t in (pa.int64(), pa.int64(), pa.float64(), pa.float64()))], names)
            row += n_texts

    kind = documents.schema["doc_id"].dataType.simpleString()
    parts = documents.select("doc_id", "text").mapInArrow(
        add_up, f"row long, doc_id {kind}, key long, n long, n_tokens long, n_known long, base_score double, score double")
    zero = F.lit(0)
    n = F.col("n")
    return (parts.join(weights, "key", "left").groupBy("row").agg(
                F.max("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"),
                F.sum(F.coalesce("n_known", F.when(F.col("n_trained") > 0, n), zero)).alias("n_known"),
                F.sum(F.coalesce("base_score", n * F.col("base"))).alias("base_score"),
                (F.sum(F.coalesce("score", log_draws(F.col("word_score"), n, F.log, F.exp, prior))) / LOG10).alias("score"))
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known",
                    F.lit(sizes.train_tokens).cast("long").alias("train_tokens"), "base_score", "score"))
