"""Judge URLs by glob rules, all of them at once, with a bit-parallel automaton.

Every glob takes one bit per character and one for its start in a row of 64-bit
words.  Reading a character shifts all bits by one and keeps those whose glob
expects it; wildcards keep their bit where it is.  After the last character the
set bits at the globs' ends tell which ones fit.  A task runs the automaton over
all URLs of a batch together, so the cost does not depend on the number of globs
until they need another word.

``*`` stands for any characters but a slash, ``**`` for any.  Null URLs and
those without ``://`` have an empty host and path, which only ``**`` fits.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.text import blocks, text_bytes

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class SiteRule:
    """A verdict for a host with all its subdomains, and paths that start with the rule's."""

    rule: str
    verdict: str

    def globs(self) -> list[str]:
        return [f"{self.rule}**", f"*.{self.rule}**"]


#: Files and pages without prose; they count only where no site rule fits.
DULL_PAGES = (
    "*/**.zip", "*/**.gz", "*/**.exe", "*/**.jpg", "*/**.png", "*/**.gif", "*/**.css", "*/**.js",
    "*/login**", "*/**/login**", "*/cart**", "*/**/cart**", "*/wp-admin/**", "ads.*/**", "*.ads.*/**",
)


class GlobAutomaton:
    """All globs as masks over a row of 64-bit words."""

    def __init__(self, globs: Sequence[str]):
        cells: list[tuple[int | None, str | None]] = []
        self.ends = []
        first = []
        for glob in globs:
            first.append(len(cells))
            cells.append((None, None))
            at = 0
            data = glob.encode()
            while at < len(data):
                if data[at:at + 1] == b"*":
                    wide = data[at:at + 2] == b"**"
                    cells[-1] = (cells[-1][0], "any" if wide or cells[-1][1] == "any" else "name")
                    at += 1 + wide
                else:
                    cells.append((data[at], None))
                    at += 1
            self.ends.append(len(cells) - 1)
        self.width = max(1, -(-len(cells) // 64))
        self.start = np.zeros(self.width, np.uint64)
        self.expect = np.zeros((256, self.width), np.uint64)
        self.stay = np.zeros((256, self.width), np.uint64)
        for i in first:
            self.start[i // 64] |= np.uint64(1 << i % 64)
        for i, (char, loop) in enumerate(cells):
            bit = np.uint64(1 << i % 64)
            if char is not None:
                self.expect[char, i // 64] |= bit
            if loop:
                self.stay[:, i // 64] |= bit
            if loop == "name":
                self.stay[ord("/"), i // 64] &= ~bit

    def __call__(self, column: pa.Array) -> np.ndarray:
        """Which globs (columns) fit each text (rows) as a whole."""
        data, starts = text_bytes(column)
        lengths = np.diff(starts)
        order = np.argsort(-lengths, kind="stable")
        begins, lengths = starts[:-1][order], lengths[order]
        state = np.tile(self.start, (len(order), 1))
        for at in range(int(lengths[0]) if len(lengths) else 0):
            live = np.searchsorted(-lengths, -at, "left")
            chars = data[begins[:live] + at]
            now = state[:live]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:live] = (moved & self.expect[chars]) | (now & self.stay[chars])
        found = np.empty((len(order), len(self.ends)), bool)
        for k, i in enumerate(self.ends):
            found[order, k] = (state[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1) == 1
        return found


def url_host(url: Column) -> Column:
    """The host after the first ``://``, A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to a query or fragment."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: Sequence[SiteRule], blocked: Sequence[str] = DULL_PAGES) -> DataFrame:
    """One row per row of ``pages`` (page_id, url): page_id, host, path, rule and verdict.

    Of the site rules that fit, the longest decides; ties go to the earlier one.
    Without one, ``rule`` is null and the URL is blocked if a glob of
    ``blocked`` fits, else allowed.
    """
    ranked = sorted(rules, key=lambda r: -len(r.rule))
    globs = [g for r in ranked for g in r.globs()]
    automaton = GlobAutomaton([*globs, *blocked])
    names = np.array([*(r.rule for r in ranked), None], object)
    verdicts = np.array([*(r.verdict for r in ranked), None], object)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "url"):
            found = automaton(block.column(3))
            sites = np.ones((len(found), len(ranked) + 1), bool)
            sites[:, :-1] = found[:, :len(globs):2] | found[:, 1:len(globs):2]
            best = sites.argmax(axis=1)
            rest = np.where(found[:, len(globs):].any(axis=1), "block", "allow")
            verdict = np.where(best < len(ranked), verdicts[best], rest)
            yield pa.record_batch([*block.columns[:3], pa.array(names[best], pa.string()), pa.array(verdict, pa.string())],
                                  ["page_id", "host", "path", "rule", "verdict"])

    kind = pages.schema["page_id"].dataType.simpleString()
    url = F.col("url")
    parts = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"))
    return (parts.withColumn("url", F.concat("host", "path"))
            .mapInArrow(judge, f"page_id {kind}, host string, path string, rule string, verdict string"))
