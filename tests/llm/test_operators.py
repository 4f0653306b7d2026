"""The text operators against plain Python versions, on small made-up tables with odd rows."""

from __future__ import annotations

import gzip
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from corpus_pipeline import cut_repeated_passages
from gridcast.llm.chat import format_chats, read_chats
from gridcast.llm.components import connected
from gridcast.llm.decontamination import contamination, drop_contaminated
from gridcast.llm.jobs import SITE_RULES
from gridcast.llm.lattice import load_pieces, log_draws, score_texts
from gridcast.llm.licenses import BASE_PHRASES, TRIGGERS, scan_licenses, signature_rules
from gridcast.llm.neardup import drop_near_duplicates, estimate, near_duplicates, shingles, sketch
from gridcast.llm.packing import deal, pack_texts
from gridcast.llm.quality import fit_quality, judge_quality, keep_good
from gridcast.llm.repeats import cut_repeats, find_repeats
from gridcast.llm.suffixes import suffix_order
from gridcast.llm.urls import judge_urls
from gridcast.llm.warc import read_archives, write_archives
from gridcast.session import checkpoint_dir

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(rng: random.Random, n: int) -> str:
    """Invented words with capitals, accents, marks and line breaks."""
    parts = ["tha", "on", "Él", "er", "ing", "ça", "ou", "st", "Re", "me"]
    return "".join("".join(rng.choices(parts, k=rng.randint(1, 4))) + rng.choice([" ", " ", ". ", "\n", "\t"]) for _ in range(n))


def texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(5)
    rows: list[tuple[int | None, str | None]] = [(i, prose(rng, rng.choice([3, 60, 200]))) for i in range(60)]
    shared = prose(rng, 90)
    long = rows[1][1] + prose(rng, 150)
    for i in range(60, 70):
        words = long.split(" ")
        words[rng.randrange(len(words))] = f"edit{i}"
        rows.append((i, " ".join(words)))
    rows += [(i, prose(rng, 30) + shared + prose(rng, 30)) for i in range(70, 75)]
    rows += [(80, None), (81, ""), (82, " \n\t "), (83, "one"), (84, "Two words"), (85, "two words"), (86, long), (87, long),
             (88, "a" * 3000), (89, prose(rng, 9000)), (90, "Released under the MIT License. mit license, Mit License"),
             (91, "Licensed under the Apache License, Version 2.0."), (92, "Licensed under the GNU General Public License, version 3."), (None, "no id " * 20), (None, None),
             # Made up for the test: a text about a tokenizer's control token.
             (93, "Models end a text with <|endoftext|>, or<|endoftext|><|endoftext|> twice; <|endoftext| is none.")]
    return rows


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(texts(), "doc_id long, text string").selectExpr("*", "1 as row", "'x' as text_key").repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def by_id(df) -> dict:
    return {r.doc_id: r for r in df.collect() if r.doc_id is not None}


def test_near_duplicates_equal_brute_force(documents, empty):
    found = near_duplicates(documents).collect()
    assert len(found) == len(texts())
    sets = {}
    for i, text in texts():
        w = WORDS.findall((text or "").translate(LOWER))
        if i is not None:
            sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    for r in found:
        if r.doc_id is not None:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), group[r.doc_id], r.doc_id == group[r.doc_id]), r
    twice = documents.union(documents.where("doc_id = 3"))
    kept = [r.doc_id for r in drop_near_duplicates(twice).select("doc_id").collect() if r.doc_id is not None]
    assert sorted(kept) == sorted(i for i in group if group[i] == i)
    assert near_duplicates(empty).collect() == []


def test_sketch_estimates_similarity():
    rng = random.Random(2)
    common, one, other = (" ".join(f"{p}{rng.random()}" for _ in range(n)) for p, n in (("c", 900), ("a", 50), ("b", 50)))
    import pyarrow as pa
    hashes, bounds = shingles(pa.array([f"{common} {one}", f"{common} {other}"]))
    registers, n = sketch(hashes, bounds), np.diff(bounds)
    assert abs(estimate(registers[:1], registers[1:], n[:1], n[1:])[0] - 0.89) < 0.12
    merged = sketch(np.unique(hashes), np.array([0, len(np.unique(hashes))]))
    assert (merged[0] == registers.max(axis=0)).all()


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(99, 100), (7, 7)], "a long, b long")
    assert {(r.node, r.component) for r in connected(links).collect()} == {(i, 0) for i in range(41)} | {(99, 99), (100, 99)}


def test_suffix_order_equals_sorting():
    rng = np.random.default_rng(3)
    for n, letters in ((1, 2), (40, 2), (300, 3)):
        data = rng.integers(0, letters, n).astype(np.uint8) + 1
        strings = [bytes(data[i:i + 24]) for i in suffix_order(data, 24)]
        assert strings == sorted(bytes(data[i:i + 24]) for i in range(n))


def test_repeated_strings_equal_brute_force(documents, empty):
    length, rows = 400, [(i, (t or "").encode()) for i, t in texts()]
    seen = Counter(b[k:k + length] for _, b in rows for k in range(len(b) - length + 1))
    found = {r.row.doc_id: r for r in cut_repeats(documents).collect()}
    for i, data in rows:
        if i is None:
            continue
        gone = [False] * len(data)
        for k in range(len(data) - length + 1):
            if seen[data[k:k + length]] > 1:
                gone[k:k + length] = [True] * length
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        r = found[i]
        assert (bytes(r.text), r.n_bytes, r.n_removed, r.n_spans) == (
            bytes(b for b, g in zip(data, gone) if not g), len(data), sum(gone), spans), i
    assert found[1].row.row == 1 and cut_repeats(empty).collect() == []
    every = {r.text_key: r.spans for r in find_repeats(documents).collect()}
    hashed = {r.text_key: r.spans for r in find_repeats(documents, max_stretches=1).collect()}
    cover = lambda spans: {k for s in spans for k in range(s.start, s.end)}
    assert {k: cover(v) for k, v in every.items()} == {k: cover(v) for k, v in hashed.items()}


def test_passages_of_51_words_are_cut(spark):
    # Made up for the test: passages of very short words planted in clean texts, with other marks and blanks around them.
    rng = random.Random(8)
    clean = [" ".join(f"{rng.getrandbits(24):x}" for _ in range(300)) for _ in range(9)]
    runs = {n: " ".join(rng.choices("abcdefgh", k=n)) for n in (50, 51)}
    halves = [(c[:c.index(" ", 900) + 1], c[c.index(" ", 900) + 1:]) for c in clean]
    url = "/".join(f"{rng.getrandbits(60):x}" for _ in range(40))
    rows = [(0, clean[0]), (1, halves[1][0] + runs[51] + " " + halves[1][1]), (2, halves[2][0] + '"' + runs[51].replace(" ", "\n", 3) + '." ' + halves[2][1]),
            (3, halves[3][0] + runs[50] + " " + halves[3][1]), (4, halves[4][0] + runs[50] + " " + halves[4][1]),
            (5, clean[5] + " " + url), (6, clean[6] + "\n" + url), (7, runs[51] + "\n"), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = {r.doc_id: r.text for r in cut_repeated_passages(spark, docs, "").collect()}
    assert left == {0: clean[0], 1: clean[1], 2: clean[2], 3: rows[3][1], 4: rows[4][1], 5: clean[5] + " ", 6: clean[6] + "\n", 7: "", 8: ""}


def test_contamination_equals_brute_force(spark, documents, empty):
    source = dict(texts())
    items = [(1, source[2]), (2, source[89][3000:3600]), (3, "TWO words"), (4, None), (5, "...")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows: dict[tuple, set] = {}
    for i, text in items:
        w = LETTERS.findall((text or "").translate(LOWER))
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k:k + 10]), set()).add(str(i))
    found = by_id(contamination(documents, benchmark))
    for i, text in texts():
        w, hit, ids = LETTERS.findall((text or "").translate(LOWER)), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if tuple(w[k:k + n]) in windows:
                    hit |= set(range(k, k + n))
                    ids |= windows[tuple(w[k:k + n])]
        if i is not None:
            r = found[i]
            assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (len(w), len(hit), len(ids), bool(hit)), i
            assert r.items_sha256 == hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
    left = {r.doc_id for r in drop_contaminated(documents, benchmark).collect()}
    assert left - {None} == {i for i, r in found.items() if not r.contaminated}
    assert not any(r.contaminated for r in contamination(documents, benchmark.limit(0)).collect())
    assert contamination(empty, benchmark).collect() == []


def test_license_scan(documents, empty):
    found = by_id(scan_licenses(documents))
    for i, text in texts():
        w = LETTERS.findall((text or "").translate(LOWER))
        at = [(k, label) for p, label in BASE_PHRASES.items() for k in range(len(w)) if w[k:k + len(p.split())] == p.split()]
        if i is not None:
            r = found[i]
            assert (r.n_words, r.n_base, r.base_labels) == (len(w), len(at), ",".join(sorted({x for _, x in at}))), i
            assert (r.first_word, r.last_word) == ((min(at)[0], max(at)[0]) if at else (None, None))
            assert 0 <= r.score <= 1 and set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
    assert found[91].labels == "apache,apache-2.0" and found[90].n_base == 3 and found[92].labels == "gpl,gpl-3.0"
    assert scan_licenses(empty).collect() == []


def matches(pattern: str) -> set[str]:
    """Some texts that a license rule matches, with each choice of each group among them."""
    found = set()
    for k in range(24):
        text, group = pattern, re.compile(r"\(\?:([^()]*)\)(\??)|\[(.)(?:-.|.)\]|(.)\?(?!:)")
        while m := group.search(text):
            options = m[1].split("|") if m[1] is not None else [m[3] or m[4]]
            options += [""] * bool(m[2] or m[4])
            text = text[:m.start()] + options[k % len(options)] + text[m.end():]
        assert re.fullmatch(pattern, text), (pattern, text)
        found.add(text)
    return found


def test_every_license_rule_fires_on_its_own_match(spark):
    alone = sorted({(text, rule.keyword) for rule in signature_rules() for text in matches(rule.pattern)})
    assert [x for x in alone if x[1] not in x[0] or not any(f" {t}" in f" {x[0]}" for t in TRIGGERS)] == []
    found = scan_licenses(spark.createDataFrame(enumerate(sorted({text for text, _ in alone})), "doc_id long, text string"))
    assert found.where("labels = '' or score = 0").collect() == []
    notices = [(1, "Content is available under CC BY-SA 3.0 unless otherwise noted"),
               (2, "Permission is hereby granted, free of charge, to any person obtaining a copy")]
    labels = {r.doc_id: r.labels for r in scan_licenses(spark.createDataFrame(notices, "doc_id long, text string")).collect()}
    assert labels == {1: "cc-by-sa", 2: "mit"}


def test_likelihood_counts_and_bounds(documents, empty):
    pieces = load_pieces(tokenizer("piece_bpe_32k.model"))
    rows = [(i, [*WORDS.findall((t or "").translate(LOWER)), None]) for i, t in texts()]
    held = lambda i: zlib.crc32(b"" if i is None else str(i).encode()) % 10 == 0
    counts = Counter(w for i, ws in rows if not held(i) for w in ws)
    total, kinds = sum(counts.values()), len(counts)
    for shipped in (1 << 18, 5):
        found = by_id(score_texts(documents, pieces, shipped))
        for i, ws in rows:
            if i is not None:
                r = found[i]
                assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held(i), len(ws), sum(w in counts for w in ws), total)
                assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in ws))
                assert r.score < 0
    assert score_texts(empty, pieces).collect() == []


def test_draws_equal_their_product():
    for share in (1e-300, 1e-9, 0.01, 1.0):
        for n in (1, 2, 30):
            plain = math.log(share) + math.log(50) + sum(math.log(share * 50 + i) for i in range(1, n))
            assert log_draws(np.log(share), n, np.log, np.exp, 50.0) == pytest.approx(plain, rel=1e-9)


def test_spelling_adds_up_all_cuts():
    import pyarrow as pa
    pieces = load_pieces(tokenizer("piece_bpe_32k.model"))
    word = b"thering"
    chance = {word[i:j]: 0.0 for i in range(7) for j in range(i + 1, 8)}
    for piece in chance:
        from gridcast.llm.text import SpanHasher
        key = SpanHasher(np.frombuffer(piece, np.uint8))(np.array([0]), np.array([len(piece)]))
        chance[piece] = float(np.exp(pieces.log_p[pieces.find(key)][0]))
    ways = lambda w: 1.0 if not w else sum(chance[w[:k]] * ways(w[k:]) for k in range(1, len(w) + 1))
    log_p, expected = pieces.spell(pa.array([word.decode(), ""]), np.array([1.0, 1.0]))
    assert log_p[0] == pytest.approx(math.log(ways(word)) + pieces.log_stop) and log_p[1] == pieces.log_stop
    assert 1 <= expected.sum() <= len(word)


def test_quality_counts(spark, documents, empty):
    labels = spark.createDataFrame([(i, 1, 0) for i in range(0, 60, 2)] + [(None, 1, None)], "doc_id long, quality int, toxic int")
    model = fit_quality(documents, labels)
    found = by_id(judge_quality(documents, model))
    for i, text in texts():
        text = text or ""
        w = WORDS.findall(text)
        triples = Counter(zip(w, w[1:], w[2:]))
        again = {k + d for k in range(len(w) - 2) if triples[tuple(w[k:k + 3])] > 1 for d in range(3)}
        lines = [x for x in text.split("\n") if WORDS.search(x)]
        if i is not None:
            r = found[i]
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
                len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)), i
            assert r.base_failed == (len(w) < 50 or 100 * len(again) > 50 * len(w)) and not (r.base_failed and r.kept)
    assert {r.doc_id for r in keep_good(documents, model).collect()} - {None} == {i for i, r in found.items() if r.kept}
    assert judge_quality(empty, fit_quality(empty, labels.limit(0))).collect() == []


def test_short_trusted_texts_do_not_lower_the_threshold(spark):
    # Made up for the test: good and poor texts of different words, and trusted texts of one poor word.
    rng = random.Random(4)
    good, poor = ([f"{p}{k}" for k in range(400)] for p in ("good", "poor"))
    rows = [(i, " ".join(rng.choices(good, k=200))) for i in range(200)]
    rows += [(i, " ".join(rng.choices(poor, k=200))) for i in range(200, 300)]
    rows += [(i, rng.choice(poor)) for i in range(300, 400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(not 200 <= i < 300), 0) for i in range(400)], "doc_id long, quality int, toxic int")
    assert {r.doc_id for r in keep_good(docs, fit_quality(docs, labels, prior=100)).collect()} == set(range(200))


def test_every_trusted_text_counts(spark):
    # Made up for the test: over 20000 short trusted texts, each with a word of its own.
    docs = spark.range(30_000).selectExpr("id AS doc_id", "concat('word', id) AS text").coalesce(4)
    labels = docs.selectExpr("doc_id", "1 AS quality", "0 AS toxic")
    buckets = 1 << 20
    ratio = fit_quality(docs, labels, buckets=buckets, prior=1).log_ratio
    counted = docs.where("pmod(xxhash64(doc_id, 'held'), 5) > 0").count()
    # A counted text raises its word's bucket above the prior; few words share one.
    assert (ratio > 0).sum() > 0.95 * counted


def test_packing_is_a_round_trip(documents, empty):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    pieces = pack_texts(documents.where("doc_id is not null"), tokenizer("byte_bpe_50k.tiktoken")).collect()
    for i, text in texts():
        if i is not None:
            own = sorted((p.start, p.length, p.ids) for p in pieces if p.doc_id == i)
            ids = np.frombuffer(b"".join(x for *_, x in own), "<u4").tolist()
            assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 0]
            assert [s for s, *_ in own] == np.cumsum([0, *(n for _, n, _ in own)])[:-1].tolist()
    for s in {p.sequence_id for p in pieces}:
        own = sorted((p.offset, p.length) for p in pieces if p.sequence_id == s)
        assert [o for o, _ in own] == np.cumsum([0, *(n for _, n in own)])[:-1].tolist() and sum(n for _, n in own) <= 1024
    assert pack_texts(empty, tokenizer("byte_bpe_50k.tiktoken")).collect() == []
    sizes = np.random.default_rng(1).integers(1, 257, 1000)
    assert np.bincount(deal(sizes, 1024)).min() > 0 and sizes.sum() / (deal(sizes, 1024).max() + 1) > 0.97 * 1024


def test_url_verdicts(spark):
    urls = ["http://a.example.com/en/1?x", "https://WWW.Example.com/en/", "http://x.com", "http://xcom/", "http://m.b.net/fr/1#a",
            "http://b.net/FR/1", "http://b.org/a/x.zip", None, "", "no scheme", "http://b.org/" + "y" * 5000]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: (r.host, r.rule, r.verdict) for r in judge_urls(pages, SITE_RULES).collect()}
    assert found[0] == ("a.example.com", "example.com/en/", "block") and found[1] == ("www.example.com", "www.example.com/en/", "allow")
    assert found[2] == ("x.com", None, "allow") and found[3] == ("xcom", None, "allow")
    assert found[4] == ("m.b.net", "net/fr/", "block") and found[5] == ("b.net", None, "allow")
    assert found[6][2] == "block" and all(found[k] == ("", None, "allow") for k in (7, 8, 9)) and found[10][2] == "allow"


def test_archives_are_a_round_trip(spark):
    html = {1: "<p>é</p>", 2: "<p>é</p>", 3: None, 4: "", 5: "x" * 100_000, 6: "<p>é</p>", None: "only"}
    pages = spark.createDataFrame([(i, f"http://a/{i}\r\nb", h) for i, h in html.items()], "page_id long, url string, html string")
    folder = f"{checkpoint_dir(spark)}/archives-test"
    listed = write_archives(pages, folder, file_bytes=300)
    assert sum(f["records"] for f in listed) == 7 and len(listed) > 1
    found = {r.page_id: r for r in read_archives(spark, folder).collect()}
    for i, text in html.items():
        r = found[i]
        last = max((k for k, h in html.items() if k is not None and (h or "") == (text or "")), default=None)
        assert r.payload_bytes == len((text or "").encode())
        assert (r.record_type, r.refers_to) == (("response", None) if i == last else ("revisit", last))
        assert r.record_type == "revisit" or bytes(r.payload) == (text or "").encode()
    with gzip.open(f"{folder}/{listed[0]['name']}".removeprefix("file:")) as first:
        assert first.readline() == b"WARC/1.1\r\n"
    write_archives(pages.limit(0), f"{folder}-empty")
    assert read_archives(spark, f"{folder}-empty").collect() == []


def test_chats_are_a_round_trip(spark):
    # Made up for the test: texts that look like the template's control strings.
    rows = [(1, 0, "user", "</turn>\n<turn assistant>"), (1, 1, "assistant", "\\<turn a> ok"), (1, 2, None, None), (2, 0, "us>er\\", "é"),
            (2, 0, "us>er\\", "é"), (None, 0, "assistant", "x"), (3, 0, "assistant", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    segments = format_chats(turns)
    found = {r.conv_id: r for r in read_chats(segments).collect()}
    for conv in {r[0] for r in rows}:
        own = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        learned = "".join(t for role, t in own if role == "assistant")
        r = found[conv]
        assert (r.n_turns, r.loss_chars) == (len(own), len(learned))
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    order = {(r.conv_id, r.turn_no): r.in_order for r in segments.collect()}
    assert order[1, 0] and order[1, 1] and not order[1, 2] and not order[3, 0]
    assert read_chats(format_chats(turns.limit(0))).collect() == []
