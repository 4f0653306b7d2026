"""Find license notices with ordered signature rules.

Rules are regular expressions over a text's words, joined by single blanks.  A
rule is tried only on texts that hold its keyword, and no rule on texts without
a word about licenses.  Of the places found, one that lies within another gives
way to it; of two rules at the same place the one with the higher priority
stays.  Base phrases are reported wherever they stand.

All steps are built-in functions; only places found are shuffled.  Null texts
have no words, and a row of documents gets its own result, also where ids repeat
or are null.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.words import word_list


@dataclass(frozen=True)
class Signature:
    """``pattern`` matches whole words; ``keyword`` occurs in everything it matches."""

    label: str
    pattern: str
    keyword: str
    priority: int
    confidence: float
    base: bool = False


#: Phrases that always count, with their labels.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Words that a text with any license notice has one of.
TRIGGERS = ("license", "licence", "licensed", "licenced", "copyright", "spdx", "rights reserved", "public domain",
            "released under", "distributed under", "available under", "published under", "terms of",
            "hereby granted", "permission to use", "redistribution and use")

#: Label, keyword, and how notices write the license's name.
LICENSE_NAMES = (
    ("mit", "mit", "mit(?: x11)?"),
    ("mit-0", "mit", "mit (?:0|no attribution)"),
    ("x11", "x11", "x11"),
    ("isc", "isc", "isc"),
    ("apache-1.1", "apache", "apache(?: software)?(?: license)?(?: version)? 1 1"),
    ("apache-2.0", "apache", "apache(?: software)?(?: license)?(?: version)? 2(?: 0)?"),
    ("apache", "apache", "apache(?: software)?"),
    ("bsd-2-clause", "bsd", "(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)"),
    ("bsd-3-clause", "bsd", "(?:bsd 3 clause|3 clause bsd|new bsd|revised bsd|modified bsd)"),
    ("bsd-4-clause", "bsd", "(?:bsd 4 clause|4 clause bsd|original bsd)"),
    ("bsd", "bsd", "bsd(?: style)?"),
    ("gpl-2.0", "2", "(?:gnu )?(?:general public license|gpl)(?: version| v)? ?v?2(?: 0)?"),
    ("gpl-3.0", "3", "(?:gnu )?(?:general public license|gpl)(?: version| v)? ?v?3(?: 0)?"),
    ("gpl", "g", "(?:gnu general public|gnu gpl|gpl)"),
    ("lgpl-2.1", "2 1", "(?:gnu )?(?:lesser general public license|lgpl)(?: version| v)? ?v?2 1"),
    ("lgpl-3.0", "3", "(?:gnu )?(?:lesser general public license|lgpl)(?: version| v)? ?v?3(?: 0)?"),
    ("lgpl", "l", "(?:gnu )?(?:lesser general public|library general public|lgpl)"),
    ("agpl-3.0", "3", "(?:gnu )?(?:affero general public license|agpl)(?: version| v)? ?v?3(?: 0)?"),
    ("agpl", "a", "(?:gnu )?(?:affero general public|agpl)"),
    ("gfdl", "gnu", "gnu free documentation"),
    ("mpl-1.1", "1 1", "(?:mozilla public license|mpl)(?: version)? 1 1"),
    ("mpl-2.0", "2 0", "(?:mozilla public license|mpl)(?: version)? 2 0"),
    ("mpl", "m", "(?:mozilla public|mpl)"),
    ("epl-1.0", "1 0", "(?:eclipse public license|epl)(?: version)? 1 0"),
    ("epl-2.0", "2 0", "(?:eclipse public license|epl)(?: version)? 2 0"),
    ("eupl", "eu", "(?:european union public|eupl)"),
    ("cddl", "d", "(?:common development and distribution|cddl)"),
    ("cc0-1.0", "c", "(?:cc0|creative commons zero)(?: 1 0)?"),
    ("cc-by-nc-nd", "c", "(?:cc|creative commons) (?:by nc nd|attribution non ?commercial no ?deriv(?:ative)?s)(?: [1-4] 0)?"),
    ("cc-by-nc-sa", "c", "(?:cc|creative commons) (?:by nc sa|attribution non ?commercial share ?alike)(?: [1-4] 0)?"),
    ("cc-by-nc", "c", "(?:cc|creative commons) (?:by nc|attribution non ?commercial)(?: [1-4] 0)?"),
    ("cc-by-nd", "c", "(?:cc|creative commons) (?:by nd|attribution no ?deriv(?:ative)?s)(?: [1-4] 0)?"),
    ("cc-by-sa", "c", "(?:cc|creative commons) (?:by sa|attribution share ?alike)(?: [1-4] 0)?"),
    ("cc-by", "c", "(?:cc|creative commons) (?:by|attribution)(?: [1-4] 0)?"),
    ("artistic-2.0", "artistic", "artistic(?: license)? 2 0"),
    ("artistic", "artistic", "(?:perl )?artistic"),
    ("bsl-1.0", "boost", "boost software"),
    ("zlib", "zlib", "zlib(?: libpng)?"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "w", "(?:wtfpl|do what the fuck you want to public)"),
    ("ofl-1.1", "o", "(?:sil open font|ofl)(?: 1 1)?"),
    ("postgresql", "postgresql", "postgresql"),
    ("python-2.0", "p", "(?:python software foundation|psf)(?: license)?(?: version 2)?"),
    ("openssl", "openssl", "openssl"),
    ("php-3.01", "php", "php(?: license)?(?: version)? 3 01"),
    ("odbl", "o", "(?:open database|odbl)"),
)

#: How a notice names its license; ``{}`` is the name.  Priority and confidence come first.
NOTICES = (
    (90, 1.0, "spdx license identifier {}"),
    (80, 0.95, "licen[sc]ed under (?:the )?(?:terms of )?(?:the )?{}(?: licen[sc]e)?"),
    (80, 0.95, "(?:released|distributed|available|published) under (?:the )?(?:terms of )?(?:the )?{}(?: licen[sc]e)?"),
    (70, 0.9, "terms of (?:the )?{}(?: licen[sc]e)?"),
    (60, 0.8, "{} licen[sc]e"),
    (50, 0.7, "licen[sc]e {}"),
)

#: Notices that name no license.
OTHER_NOTICES = (
    Signature("proprietary", "all rights reserved", "rights reserved", 40, 0.5),
    Signature("public-domain", "(?:placed|released|dedicated) (?:in|into|to) the public domain", "public domain", 60, 0.8),
    Signature("mit", "permission is hereby granted free of charge to any person obtaining a copy", "hereby granted", 85, 0.95),
    Signature("isc", "permission to use copy modify and or distribute this software for any purpose", "permission to use", 85, 0.95),
    Signature("bsd", "redistribution and use in source and binary forms with or without modification", "redistribution", 85, 0.95),
    Signature("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered", 85, 0.95),
)


def signature_rules() -> list[Signature]:
    """All rules: each notice with each name, notices without a name, and the base phrases."""
    named = [Signature(label, notice.format(name), keyword, priority, confidence)
             for label, keyword, name in LICENSE_NAMES for priority, confidence, notice in NOTICES]
    base = [Signature(label, phrase, phrase, 10, 0.9, True) for phrase, label in BASE_PHRASES.items()]
    return [*named, *OTHER_NOTICES, *base]


def _blanks(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def scan_licenses(documents: DataFrame, rules: Sequence[Signature] | None = None,
                  triggers: Sequence[str] = TRIGGERS) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text).

    Columns: doc_id, n_words, n_base (places of base phrases), first_word and
    last_word (where the first and last of them start), base_labels, labels and
    score, the highest confidence of a rule that stays, or 0.
    """
    rules = signature_rules() if rules is None else rules
    schema = "array<struct<label string, pattern string, keyword string, priority int, confidence double, base boolean>>"
    every = F.from_json(F.lit(json.dumps([asdict(r) | {"pattern": f"(?<= )(?:{r.pattern})(?= )"} for r in rules])), schema)
    text = F.col("joined")
    tried = F.when(text.rlike(" (?:" + "|".join(triggers) + ")"), F.filter(every, lambda r: F.contains(text, r["keyword"])))
    placed = (documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", word_list(F.col("text")).alias("words"))
              .select("row", "doc_id", F.size("words").cast("long").alias("n_words"),
                      F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" ")).alias("joined"))
              .select("row", "doc_id", "n_words", "joined", F.explode_outer(tried).alias("rule"))
              # What lies before each match, and the match: their blanks count the words.
              .withColumn("found", F.regexp_extract_all(text, F.col("rule.pattern"), F.lit(0)))
              .where(F.col("rule").isNull() | (F.size("found") > 0) | F.col("rule.base"))
              .withColumn("between", F.when(F.size("found") > 0, F.split(text, F.col("rule.pattern"))))
              .select("row", "doc_id", "n_words", "rule.*", F.posexplode_outer(F.transform(
                  F.col("found"), lambda m, i: F.struct(_blanks(F.get("between", i)).alias("gap"), _blanks(m).alias("width"))))
                  .alias("nth", "match"))
              .select("row", "doc_id", "n_words", "label", "pattern", "priority", "confidence", "base", "nth", "match.*"))
    in_rule = Window.partitionBy("row", "pattern").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    start = F.sum(F.col("gap") + F.col("width")).over(in_rule) - F.col("width") - 1
    places = placed.withColumn("start", start).withColumn("end", F.col("start") + F.col("width"))
    before = (Window.partitionBy("row").orderBy("start", F.desc("end"), F.desc("priority"), "label", "pattern")
              .rowsBetween(Window.unboundedPreceding, -1))
    judged = places.withColumn("inside", F.coalesce(F.max("end").over(before) >= F.col("end"), F.lit(False)))
    hit = F.col("start").isNotNull()
    base, stays = hit & F.col("base"), hit & (F.col("base") | ~F.col("inside"))

    def names(chosen: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(chosen, F.col("label")))), ",")

    return (judged.groupBy("row").agg(
                F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), F.count_if(base).alias("n_base"),
                F.min(F.when(base, F.col("start"))).alias("first_word"), F.max(F.when(base, F.col("start"))).alias("last_word"),
                names(base).alias("base_labels"), names(stays).alias("labels"),
                F.coalesce(F.max(F.when(stays, F.col("confidence"))), F.lit(0.0)).alias("score"))
            .drop("row"))
