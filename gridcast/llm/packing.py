"""Pack tokenized texts into fixed windows with near-equal loads.

Each text becomes its token ids and one end id.  Whole windows are cut off its
front; what is left is cut into parts, and the parts of a few hundred texts are
dealt to windows by multiway differencing: the two partial partitions with the
largest imbalance are merged so that heavy windows of one meet light windows of
the other.  When a window of the result holds more than fits, the parts are
dealt again to one window more.

The work is one pass without a shuffle: a task packs the texts of its own
partition, and keeps only the parts of the current group in memory.  A null or
empty text is just the end id.  Repeated rows are packed as often as they occur.
"""

from __future__ import annotations

import base64
import heapq
import json
from collections.abc import Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from gridcast.llm.text import blocks

WINDOW = 1024
PART = 256
GROUP = 1024
END_ID = 0


def differencing(sizes: np.ndarray, k: int) -> np.ndarray:
    """The part, from 0 to k - 1, of each size, so that the parts have near-equal sums."""
    heap = []
    for i, size in enumerate(sizes):
        loads = np.zeros(k, np.int64)
        loads[0] = size
        heap.append((-int(size), i, loads))
    heapq.heapify(heap)
    merges: list[tuple[int, int, int, np.ndarray]] = []
    last = len(sizes)
    while len(heap) > 1:
        _, a, x = heapq.heappop(heap)
        _, b, y = heapq.heappop(heap)
        loads = x + y[::-1]
        order = np.argsort(-loads, kind="stable")
        loads = loads[order]
        merges.append((last, a, b, order))
        heapq.heappush(heap, (int(loads[-1] - loads[0]), last, loads))
        last += 1
    # Each partition's windows, heaviest first, as windows of the final partition.
    places = {last - 1: np.arange(k)}
    for merged, a, b, order in reversed(merges):
        at = np.empty(k, np.int64)
        at[order] = places.pop(merged)
        places[a], places[b] = at, at[::-1]
    return np.array([places[i][0] for i in range(len(sizes))], np.int64)


def deal(sizes: np.ndarray, window: int) -> np.ndarray:
    """The window of each size; no window holds more than ``window``, and few are used."""
    k = max(1, -(-int(sizes.sum()) // window))
    while True:
        place = differencing(sizes, k)
        if np.bincount(place, sizes, k).max() <= window:
            return place
        k += 1


#: How a byte-level vocabulary splits texts before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def load_encoder(path: str):
    """The encoder of a rank file: lines of a base64 token and its id.

    The JSON file of the same name beside it lists the added tokens, such as
    <|endoftext|>.  Each of them in a text becomes its single id.
    """
    from tiktoken import Encoding
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    added = json.loads(Path(path).with_suffix(".json").read_text("utf-8"))["added_tokens"]
    encoding = Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={t["content"]: t["id"] for t in added})
    return partial(encoding.encode, allowed_special="all")


def pack_texts(documents: DataFrame, tokenizer: str, window: int = WINDOW, part: int = PART,
               group: int = GROUP, end_id: int = END_ID) -> DataFrame:
    """One row per piece: doc_id, start, length, ids, doc_tokens, sequence_id and offset.

    ``documents`` has doc_id and text; ``tokenizer`` is the path of a rank file of
    a byte-level tokenizer that every worker can read, as is its JSON file.  ``ids`` holds the piece's token ids as
    little-endian unsigned 32-bit numbers.  Every id of a text lies in exactly
    one piece, and the pieces of a sequence follow each other from offset 0.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(tokenizer)
        sequence = TaskContext.get().partitionId() << 32
        rest: list[tuple] = []

        def rows(pieces: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
            columns = list(zip(*pieces)) or [[]] * 7
            types = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)],
                                   ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        def packed(parts: list[tuple]) -> list[tuple]:
            nonlocal sequence
            sizes = np.array([p[2] for p in parts], np.int64)
            place = deal(sizes, window)
            used = np.zeros(place.max() + 1, np.int64)
            out = []
            for p, w in zip(parts, place):
                out.append((*p, sequence + int(w), int(used[w])))
                used[w] += p[2]
            sequence += len(used)
            return out

        id_type = pa.int64()
        for block in blocks(batches):
            id_type = block.column(0).type
            whole = []
            for doc, text in zip(block.column(0).to_pylist(), block.column(1).to_pylist()):
                ids = np.array([*encode(text or ""), end_id], "<u4")
                full = len(ids) // window * window
                for at in range(0, full, window):
                    whole.append((doc, at, window, ids[at:at + window].tobytes(), len(ids), sequence, 0))
                    sequence += 1
                for at in range(full, len(ids), part):
                    piece = ids[at:at + part]
                    rest.append((doc, at, len(piece), piece.tobytes(), len(ids)))
            while len(rest) >= group:
                whole += packed(rest[:group])
                del rest[:group]
            yield rows(whole, id_type)
        if rest:
            yield rows(packed(rest), id_type)

    return documents.select("doc_id", "text").mapInArrow(
        pack, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
