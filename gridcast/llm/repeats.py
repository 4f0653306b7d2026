"""Remove long strings that occur more than once, within or across texts.

Every string of ``LENGTH`` bytes has an anchor: the substring of ``GRAM`` bytes
with the smallest hash.  Equal strings have equal anchors at the same distance, so strings
are compared only with others of their anchor.  Neighbouring strings that share an anchor form
one stretch; most anchors occur once and end there.  Stretches that occur as a
whole more than once are repeated from end to end.  Different stretches around one anchor go to
one task, which sorts their suffixes and compares neighbours.  Anchors with very
many different stretches are settled by counting the hashes of their strings instead.

Runs of words are found in the same way, in texts that have a code of fixed width in place of each
word.  So a run counts by its words, however short they are and whatever stands between them.

Null texts are empty.  A string that also starts in another row counts as
repeated even if that row is an exact copy with the same id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.suffixes import repeated_starts
from gridcast.llm.text import SpanHasher, blocks, mix, text_bytes, word_spans
from gridcast.session import cut_lineage

LENGTH = 400
GRAM = 100
STEP = 1 << 19
PLACE = np.uint64((1 << 24) - 1)
SORTED_BYTES = 1 << 19
MAX_STRETCHES = 4096
#: Characters of a word's code, and words that anchor a run.
CODE = 5
GRAM_WORDS = 12
LETTER = np.array([c >= 128 or chr(c).isalnum() for c in range(256)])


def stretches(data: np.ndarray, starts: np.ndarray, length: int = LENGTH, gram: int = GRAM) -> Iterator[tuple[np.ndarray, ...]]:
    """First place, number of strings, anchor and content hash of each stretch; places count from the first text."""
    ends = np.repeat(starts[1:], np.diff(starts))
    width = length - gram + 1
    for low in range(0, len(data) - length + 1, STEP):
        part = data[low:low + STEP + length - 1]
        hashes = SpanHasher(part)
        n = len(part) - gram + 1
        grams = hashes(slice(0, n), slice(gram, gram + n))
        least, size = (grams & ~PLACE) | np.arange(n, dtype=np.uint64), 1
        while 2 * size <= width:
            least, size = np.minimum(least[:-size], least[size:]), 2 * size
        if size < width:
            least = np.minimum(least[:size - width], least[width - size:])
        anchor = (least & PLACE).astype(np.int64)
        inside = np.arange(low + length, low + length + len(anchor)) <= ends[low:low + len(anchor)]
        changed = np.append(True, anchor[1:] != anchor[:-1])
        first = np.flatnonzero(inside & (changed | ~np.append(False, inside[:-1])))
        last = np.flatnonzero(inside & np.append(changed[1:] | ~inside[1:], True))
        content = mix(hashes(first, last + length) + (anchor[first] - first).astype(np.uint64))
        yield first + low, last - first + 1, grams[anchor[first]], content


def text_key() -> Column:
    """The same for exact copies of a row, which are repeated in the same places."""
    return F.xxhash64("doc_id", "text").alias("text_key")


def find_repeats(documents: DataFrame, length: int = LENGTH, gram: int = GRAM, max_stretches: int = MAX_STRETCHES) -> DataFrame:
    """text_key and spans (start and end in bytes, sorted, maybe overlapping) of each text with repeated strings."""
    return _find(documents.select(text_key(), "text"), length, gram, max_stretches)


def word_codes(column: pa.Array) -> pa.Array:
    """Each text with ``CODE`` characters in place of each word; marks around a word do not count."""
    data, starts = text_bytes(column)
    first, end, bounds = word_spans(data, starts)
    letters = np.flatnonzero(LETTER[data])
    low, high = np.searchsorted(letters, first), np.searchsorted(letters, end)
    some = low < high
    inner = first.copy(), end.copy()
    inner[0][some], inner[1][some] = letters[low[some]], letters[high[some] - 1] + 1
    words = SpanHasher(data)(*inner)
    codes = np.empty((len(words), CODE), np.uint8)
    for k in range(CODE):
        words, codes[:, k] = words // np.uint64(127), words % np.uint64(127) + np.uint64(1)
    return pa.Array.from_buffers(pa.string(), len(starts) - 1,
                                 [None, pa.py_buffer((bounds * CODE).astype(np.int32)), pa.py_buffer(codes)])


def find_repeated_runs(documents: DataFrame, n_words: int) -> DataFrame:
    """text_key and runs (first word and the one after the last, maybe overlapping) of each text with repeated runs of ``n_words`` words."""
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            yield pa.record_batch([block.column(0), word_codes(block.column(1))], ["text_key", "text"])

    coded = documents.select(text_key(), "text").mapInArrow(code, "text_key long, text string")
    return (_find(coded, n_words * CODE, min(GRAM_WORDS, n_words) * CODE, MAX_STRETCHES)
            .select("text_key", F.transform("spans", lambda s: F.struct(
                F.ceil(s["start"] / CODE).alias("start"), F.floor(s["end"] / CODE).alias("end"))).alias("runs")))


def count_repeated_words(documents: DataFrame, n_words: int) -> DataFrame:
    """text_key and n_repeated_words: how many words lie in runs of ``n_words`` words that occur more than once, for texts with any."""
    nothing = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("n"))

    def add(so_far: Column, run: Column) -> Column:
        at = F.greatest(so_far["at"], run["end"])
        return F.struct(at.alias("at"), (so_far["n"] + at - F.greatest(so_far["at"], run["start"])).alias("n"))

    runs = find_repeated_runs(documents, n_words)
    return runs.select("text_key", F.aggregate("runs", nothing, add)["n"].alias("n_repeated_words"))


def _find(texts: DataFrame, length: int, gram: int, max_stretches: int) -> DataFrame:
    """The spans of repeated strings in ``texts`` (text_key, text)."""
    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            data, starts = text_bytes(block.column(1))
            keys = block.column(0).to_numpy()
            for first, count, anchor, content in stretches(data, starts, length, gram):
                text = np.searchsorted(starts, first, "right") - 1
                yield pa.record_batch([pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), pa.array(keys[text]),
                                       pa.array(first - starts[text]), pa.array(count.astype(np.int32))],
                                      ["anchor", "content", "text_key", "start", "count"])

    around = Window.partitionBy("anchor")
    shared = cut_lineage(texts.mapInArrow(anchored, "anchor long, content long, text_key long, start long, count int")
                         .withColumn("n", F.count("*").over(around)).where("n > 1").drop("n"))
    kinds = cut_lineage(shared.groupBy("anchor", "content")
                        .agg(F.count("*").alias("n"), F.min(F.struct("text_key", "start", "count")).alias("sample")))
    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    wanted = kinds.join(mixed, "anchor").select("anchor", "content", "kinds", "sample.*")
    data = texts.select("text_key", F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("data"))
    samples = cut_lineage(wanted.join(data, "text_key")
                          .select("anchor", "content", "kinds", "count",
                                  F.substring("data", F.col("start").cast("int") + 1, F.col("count") + length - 1).alias("bytes")))

    def rows(anchors: np.ndarray, contents: np.ndarray, begins: np.ndarray, found: np.ndarray) -> pa.RecordBatch:
        """Runs of repeated places as rows, relative to the stretch that holds them."""
        edge = np.diff(np.concatenate([[0], found.view(np.int8), [0]]))
        first, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        of = np.searchsorted(begins, first, "right") - 1
        return pa.record_batch([pa.array(anchors[of]), pa.array(contents[of]), pa.array(first - begins[of]), pa.array(end - begins[of])],
                               ["anchor", "content", "low", "high"])

    def layout(held: list[pa.RecordBatch]) -> tuple[np.ndarray, ...]:
        table = pa.Table.from_batches(held)
        anchors, contents, count = (table.column(k).to_numpy() for k in (0, 1, 2))
        data = np.frombuffer(b"".join(table.column(3).to_pylist()), np.uint8)
        begins = np.append(0, np.cumsum(count + length - 1)[:-1])
        allowed = np.zeros(len(data) + 1, np.int64)
        allowed[begins] += 1
        allowed[begins + count] -= 1
        return anchors, contents, begins, data, np.cumsum(allowed)[:-1] > 0

    def sort_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            anchors = batch.column(0).to_numpy()
            cuts = np.append(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, len(anchors))
            sizes = np.cumsum(batch.column(2).to_numpy() + length - 1)
            at = 0
            if held and len(anchors) and held[-1].column(0)[-1].as_py() != anchors[0] and size >= SORTED_BYTES:
                yield solve(held)
                held, size = [], 0
            for cut in cuts[:-1]:
                if size + sizes[cut - 1] - (sizes[at - 1] if at else 0) >= SORTED_BYTES:
                    yield solve([*held, batch.slice(at, cut - at)])
                    held, size, at = [], 0, int(cut)
            if at < len(anchors):
                held.append(batch.slice(at))
                size += int(sizes[-1] - (sizes[at - 1] if at else 0))
        if held:
            yield solve(held)

    def solve(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        anchors, contents, begins, data, allowed = layout(held)
        return rows(anchors, contents, begins, repeated_starts(data, allowed, length))

    few = samples.where(F.col("kinds") <= max_stretches).select("anchor", "content", "count", "bytes")
    ranges = "anchor long, content long, low long, high long"
    parts = few.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(sort_suffixes, ranges)

    def hash_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "bytes"):
            if block.num_rows:
                anchors, contents, begins, data, allowed = layout([block])
                at = np.flatnonzero(allowed)
                of = np.searchsorted(begins, at, "right") - 1
                yield pa.record_batch([pa.array(SpanHasher(data)(at, at + length).view(np.int64)), pa.array(anchors[of]),
                                       pa.array(contents[of]), pa.array(at - begins[of])], ["string", "anchor", "content", "low"])

    many = samples.where(F.col("kinds") > max_stretches).select("anchor", "content", "count", "bytes")
    if not many.isEmpty():
        strings = cut_lineage(many.mapInArrow(hash_strings, "string long, anchor long, content long, low long"))
        twice = strings.groupBy("string").count().where("count > 1").select("string")
        parts = parts.union(strings.join(twice, "string").select("anchor", "content", "low", F.col("low") + 1))
    whole = kinds.where("n > 1").select("anchor", "content", F.lit(0).cast("long").alias("low"), F.col("sample.count").cast("long").alias("high"))
    spans = (shared.join(whole.union(parts), ["anchor", "content"])
             .select("text_key", F.struct((F.col("start") + F.col("low")).alias("start"),
                                          (F.col("start") + F.col("high") + length - 1).alias("end")).alias("span")))
    return spans.groupBy("text_key").agg(F.array_sort(F.collect_set("span")).alias("spans"))


def cut_repeats(documents: DataFrame, text_type: str = "binary", length: int = LENGTH, n_words: int | None = None) -> DataFrame:
    """``documents`` without its repeated strings and, if ``n_words`` is given, without repeated runs of so many words.

    Each row keeps all columns but ``text``, as the struct ``row``.  Added are
    text (what is left: bytes, or with ``text_type`` "string" a text without
    characters that were cut apart), n_bytes, n_removed and n_spans.
    """
    found = find_repeats(documents, length)
    if n_words:
        found = found.join(find_repeated_runs(documents, n_words), "text_key", "full")
    else:
        found = found.withColumn("runs", F.lit(None).cast("array<struct<start: long, end: long>>"))
    found = cut_lineage(found)
    others = [c for c in documents.columns if c != "text"]
    joined = (documents.select(F.struct(*others).alias("row"), "text", text_key()).join(found, "text_key", "left")
              .select("row", "text", F.col("spans.start").alias("starts"), F.col("spans.end").alias("ends"),
                      F.col("runs.start").alias("first_words"), F.col("runs.end").alias("next_words")))

    def run_spans(block: pa.RecordBatch) -> Iterator[list[tuple[int, int]]]:
        """Where each text's runs lie in bytes, with the white space after them."""
        if block.column(4).null_count == len(block):
            yield from ([] for _ in range(len(block)))
            return
        data, starts = text_bytes(block.column(1))
        first, _, bounds = word_spans(data, starts)
        for k, (low, high) in enumerate(zip(block.column(4).to_pylist(), block.column(5).to_pylist())):
            edges = np.append(first[bounds[k]:bounds[k + 1]], starts[k + 1]) - starts[k] if low else None
            yield [(int(edges[a]), int(edges[b])) for a, b in zip(low or (), high or ())]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            out = []
            for text, starts, ends, runs in zip(*(block.column(k).to_pylist() for k in (1, 2, 3)), run_spans(block)):
                data = (text or "").encode()
                kept, at, n_spans = [], 0, 0
                for start, end in sorted([*zip(starts or (), ends or ()), *runs]):
                    if start > at or not n_spans:
                        kept.append(data[at:start])
                        n_spans += 1
                    at = max(at, end)
                kept = b"".join([*kept, data[at:]])
                out.append((kept if text_type == "binary" else kept.decode(errors="ignore"), len(data), len(data) - len(kept), n_spans))
            columns = list(zip(*out)) or [[]] * 4
            types = [pa.binary() if text_type == "binary" else pa.string(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.record_batch([block.column(0), *(pa.array(c, t) for c, t in zip(columns, types))],
                                  ["row", "text", "n_bytes", "n_removed", "n_spans"])

    row = joined.schema["row"].dataType.simpleString()
    return joined.mapInArrow(cut, f"row {row}, text {text_type}, n_bytes long, n_removed long, n_spans long")
