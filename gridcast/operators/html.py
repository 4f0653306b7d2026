"""Regex-based extraction from stored dispatch-board HTML, as JVM-side column expressions.

The pages are flat tables and id-tagged spans, so ``regexp_extract`` and
``regexp_extract_all`` read them inside whole-stage code generation; no
Python parser runs per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_tags(c: Column) -> Column:
    """Text content: tags removed, common entities decoded, trimmed."""
    t = F.regexp_replace(c, r"<[^>]*>", "")
    t = F.regexp_replace(F.regexp_replace(t, "&nbsp;", " "), "&amp;", "&")
    return F.trim(t)


def span_pattern(span_id: str) -> str:
    return r"(?is)<span[^>]*\bid\s*=\s*[\"']?" + re.escape(span_id) + r"[\"']?[^>]*>(.*?)</span>"


def span_text(html: Column, span_id: str) -> Column:
    """Text of the span with ``id``; NULL when the page has no such span."""
    pat = span_pattern(span_id)
    return F.when(html.rlike(pat), strip_tags(F.regexp_extract(html, pat, 1)))


def table_rows(html: Column) -> Column:
    """Inner HTML of every ``<tr>`` in page order."""
    return F.regexp_extract_all(html, F.lit(r"(?is)<tr[^>]*>(.*?)</tr>"), 1)


def row_cells(row_html: Column) -> Column:
    """Cell texts (``td`` or ``th``) of one table row, tags removed and trimmed."""
    cells = F.regexp_extract_all(row_html, F.lit(r"(?is)<t[dh][^>]*>(.*?)</t[dh]>"), 1)
    return F.transform(cells, strip_tags)


def number_in(text: Column) -> Column:
    """First decimal number in a text, NULL when there is none."""
    m = F.regexp_extract(text, r"(-?\d+(?:\.\d+)?)", 1)
    return F.when(m != "", m).try_cast("double")
