"""Spelling variants, set joins and vector clusters against plain Python versions, on small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.llm import components, setjoin
from gridcast.llm.centroids import cluster_vectors, hilbert_index
from gridcast.llm.jobs import similar_text_groups, spelling_variants, vector_clusters
from gridcast.llm.setjoin import join_similar
from gridcast.llm.spelling import count_words, group_spellings, letter_runs, near_words, slip

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sentences() -> list[tuple[int | None, str | None]]:
    """Made up for the test: texts whose words share few syllables, families of edited copies, and odd rows."""
    rng = random.Random(3)
    words = ["".join(rng.choices(["tha", "Él", "ing", "ço", "ster", "mo"], k=rng.randint(1, 4))) for _ in range(150)]

    def prose(n: int) -> str:
        return " ".join(min(rng.choices(words, k=3)) for _ in range(n))

    rows: list[tuple[int | None, str | None]] = [(i, prose(rng.choice([4, 30, 120]))) for i in range(100)]
    for family in range(4):
        base = prose(80 + 60 * family).split()
        for i in range(40):
            copy = list(base)
            for _ in range(rng.randint(0, 4 + 2 * family)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((1000 + 100 * family + i, " ".join(copy)))
    rows += [(2000, None), (2001, ""), (2002, " \n"), (2003, "one"), (2004, "ONE"), (None, prose(30)), (None, None), (2005, "é" * 3000),
             (2006, rows[110][1]), (2007, rows[110][1]), (2007, rows[110][1]), (2008, prose(4000)), (2009, "Ýmothasing ÝMOTHASING ýmothasing")]
    return rows


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(sentences(), "doc_id long, text string").selectExpr("*", "1 as node", "'x' as tile").repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    k = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a != b and (a[k + 1:] == b[k + 1:] if len(a) == len(b) else a[k:] == b[k + 1:])


def test_spelling_variants_equal_brute_force(documents, empty):
    count: Counter[str] = Counter()
    for doc_id, text in sentences():
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(LOWER)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            count[run if h % 31 else run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    n = {w: c for w, c in count.items() if len(w) >= 7 and c > 1}
    near = {w: [x for x in n if one_edit(w, x)] for w in n}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-n[x], x), default=None)
        form[word] = best if best and n[best] >= 10 * n[word] else None

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    runs = letter_runs(documents)
    words = count_words(runs.select(slip(F.col("doc_id"), F.col("run")).alias("word")))
    found = {tuple(r) for r in group_spellings(words).collect()}
    assert found == {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}
    assert sum(f is not None for f in form.values()) > 20
    assert group_spellings(count_words(letter_runs(empty).withColumnRenamed("run", "word"))).count() == 0


def test_chains_of_forms_end_at_the_root(spark):
    rows = [("aaaaaaaa", 100000), ("aaaaaaab", 9000), ("aaaaaabb", 800), ("aaaaabbb", 70), ("aaaabbbb", 6), ("zzzzzzzz", 5)]
    found = {r.word: r for r in group_spellings(spark.createDataFrame(rows, "word string, n long")).collect()}
    assert {w: r.root for w, r in found.items()} == {w: "zzzzzzzz" if w[0] == "z" else "aaaaaaaa" for w, _ in rows}
    assert found["aaaabbbb"].form == "aaaaabbb" and found["zzzzzzzz"].n_near == 0


def test_words_of_a_heavy_block_all_meet(spark, monkeypatch):
    """Blocks larger than a task's share are dealt over several tasks without losing a pair."""
    monkeypatch.setattr("gridcast.llm.spelling.BLOCK_WORDS", 20)
    rng = random.Random(1)
    words = sorted({"stem" + "".join(rng.choices("abc", k=rng.choice([4, 5]))) for _ in range(150)})
    found = {(r.a, r.b) for r in near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert found == {(a, b) for a in words for b in words if a < b and one_edit(a, b)}


def shingle_set(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("limit", [2_000_000, 2000])
def test_similar_texts_equal_brute_force(documents, empty, limit):
    """The small limit deals each family over several tasks."""
    sets = [(i, shingle_set(t)) for i, t in sentences()]
    of = {i: i for i, _ in sets if i is not None}

    def root(i: int) -> int:
        return i if of[i] == i else root(of[i])

    links = 0
    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if i is not None and j is not None and a and b and 100 * len(a & b) >= 80 * len(a | b):
                links += 1
                one, other = sorted((root(i), root(j)))
                of[other] = one
    found = Counter(tuple(r) for r in join_similar(documents, limit=limit).collect())
    assert found == Counter((i, len(s), None if i is None else root(i)) for i, s in sets)
    assert links > 200 and len({root(i) for i in of}) > 120
    assert join_similar(empty).count() == 0


def vectors() -> list[tuple[int | None, list[float | None] | None]]:
    rng = random.Random(8)
    middles = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(6)]
    rows = [(i, [m + rng.gauss(0, 0.2) for m in rng.choice(middles)]) for i in range(900)]
    rows += [(5000 + i, rows[3][1]) for i in range(300)] + [(7, rows[7][1]), (None, rows[1][1])]
    return rows + [(9000, None), (9001, [1.0]), (9002, [None] * 8), (9003, [float("nan")] * 8), (9004, [float("inf")] + [0.0] * 7),
                   (9005, [1e30] * 8), (9006, [30000.0] * 8)]


def test_vector_clusters_equal_plain_rounds(spark):
    table = spark.createDataFrame(vectors(), "vec_id long, embedding array<double>").selectExpr("*", "0 as cluster").repartition(6)
    rows = [(i, np.array([int(np.floor(min(256 * x, 2.0**27))) for x in v], object)) for i, v in vectors()
            if v and len(v) == 8 and None not in v and np.isfinite(v).all()]
    order = sorted(rows, key=lambda r: (hashlib.sha256(f"2:{'' if r[0] is None else r[0]}".encode()).hexdigest(), list(r[1])))
    centroids = [v for _, v in order[:12]]

    def place(v: np.ndarray) -> tuple[int, int]:
        return min((int(((v - c)**2).sum()), k) for k, c in enumerate(centroids))

    for _ in range(5):
        members: dict[int, list[np.ndarray]] = {}
        for _, v in rows:
            members.setdefault(place(v)[1], []).append(v)
        centroids = [np.array([int(x) // len(members[k]) for x in sum(members[k])], object) if k in members else c
                     for k, c in enumerate(centroids)]
    last = [(i, *place(v)) for i, v in rows]
    total = Counter()
    for _, distance, k in last:
        total[k] += distance
    expected = Counter((i, k, d, total[k], sum(total.values()), hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest())
                       for i, d, k in last)
    assert Counter(tuple(r) for r in cluster_vectors(table, n_clusters=12, size=8).collect()) == expected
    assert cluster_vectors(table.where("vec_id > 1000000"), size=8).count() == 0


def test_hilbert_curve_visits_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    index = hilbert_index(cells, 3)
    path = cells[np.argsort(index)]
    assert sorted(index.tolist()) == list(range(512))
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_jobs_run_on_odd_tables(spark, odd):
    for job in (similar_text_groups, spelling_variants, vector_clusters):
        assert job(spark, odd).count() > 0


def test_set_joins_send_no_table_through_the_driver(documents, monkeypatch):
    plans, write = [], setjoin.cut_lineage

    def noted(table):
        plans.append(table._jdf.queryExecution().executedPlan().toString())
        return write(table)

    for module in (setjoin, components):
        monkeypatch.setattr(module, "cut_lineage", noted)
    plans.append(join_similar(documents, 80)._jdf.queryExecution().executedPlan().toString())
    assert any("SortMergeJoin" in p for p in plans) and not any("Broadcast" in p for p in plans)
