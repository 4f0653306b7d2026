"""Dispatch-page extraction against an independent reading of the same pages with ``html.parser``."""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
import pyarrow.parquet as pq
import pytest

from gridcast.plans import grid
from tests.compare import assert_same_rows

ZONES = ["NORVANA", "DAKSHIRA", "PURVALI", "PASCHIMA", "MADHYAR", "TIRUKAL"]


class Page(HTMLParser):
    """Collects span texts by id and table rows as lists of cell texts."""

    def __init__(self):
        super().__init__()
        self.spans: dict[str, str] = {}
        self.rows: list[list[str]] = []
        self._span = None
        self._cell = None
        self._row = None
        self.text: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag == "span":
            self._span = (dict(attrs).get("id"), [])
        elif tag == "tr":
            self._row = []
        elif tag in ("td", "th") and self._row is not None:
            self._cell = []

    def handle_endtag(self, tag):
        if tag == "span" and self._span:
            sid, parts = self._span
            if sid and sid not in self.spans:
                self.spans[sid] = "".join(parts).strip()
            self._span = None
        elif tag in ("td", "th") and self._cell is not None:
            self._row.append("".join(self._cell).strip())
            self._cell = None
        elif tag == "tr" and self._row is not None:
            self.rows.append(self._row)
            self._row = None

    def handle_data(self, data):
        self.text.append(data)
        if self._span:
            self._span[1].append(data)
        if self._cell is not None:
            self._cell.append(data)


def number(text: str | None) -> float:
    t = text or ""
    if "+" in t:
        parts = [re.sub(r"[^0-9.]", "", p) for p in t.split("+")]
        parts = [p for p in parts if p]
        try:
            return float(sum(float(p) for p in parts))
        except ValueError:
            pass
    kept = re.sub(r"[^0-9.]", "", t)
    try:
        return float(kept) if kept else 0.0
    except ValueError:
        return 0.0


def pages(folder: str, kind: str) -> pd.DataFrame:
    p = pq.read_table(f"{folder}/grid_pages.parquet").to_pandas()
    return p[(p["kind"] == kind) & (p["http_status"] == 200) & p["html"].notna()]


def parse(html: str) -> Page:
    pg = Page()
    pg.feed(html)
    return pg


@pytest.mark.parametrize("folder_name", ["medium", "odd"])
def test_state_pages(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    rows = []
    for _, r in pages(folder, "state").iterrows():
        pg = parse(r["html"])
        text = "".join(pg.text)
        ts = pg.spans.get("upd_time") or None
        if ts is None:
            m = re.search(r"Data as on (.*?) hrs", r["html"])
            ts = m.group(1).strip() if m else None
        rows.append({"page_id": r["page_id"], "sldc_ts": ts,
                     **{name: number(pg.spans.get(sid)) for name, sid in grid.STATE_FIELDS}})
    expected = pd.DataFrame(rows)
    actual = grid.grid_state_extract(spark, folder).toPandas()
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("folder_name", ["medium", "odd"])
def test_zone_pages(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    rows = []
    for _, r in pages(folder, "zones").iterrows():
        pg = parse(r["html"])
        for i, cells in enumerate(pg.rows, start=1):
            label = cells[0].strip().upper() if cells else ""
            if len(cells) >= 6 and (any(label.startswith(z) for z in ZONES) or "TOTAL" in label):
                vals = [number(cells[k]) if k < len(cells) else 0.0 for k in range(1, 7)]
                rows.append({"page_id": r["page_id"], "row_no": i, "escom": label, "biomass_mw": vals[0],
                             "cogen_mw": vals[1], "minihydro_mw": vals[2], "wind_mw": vals[3], "solar_mw": vals[4],
                             "grid_drawal_mw": vals[5], "total_mw": sum(vals[:5]), "is_total": "TOTAL" in label})
    actual = grid.grid_zone_extract(spark, folder).toPandas()
    assert_same_rows(actual, pd.DataFrame(rows))


@pytest.mark.parametrize("folder_name", ["medium", "odd"])
def test_station_pages(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    rows = []
    for _, r in pages(folder, "stations").iterrows():
        pg = parse(r["html"])
        sections = {}
        for i, cells in enumerate(pg.rows):
            if len(cells) == 1 and cells[0].strip().upper() in ("STATE THERMAL", "MAJOR HYDRO"):
                nxt = pg.rows[i + 1] if i + 1 < len(pg.rows) else []
                sections[cells[0].strip().upper()] = number(nxt[2]) if len(nxt) >= 3 else 0.0
        for i, cells in enumerate(pg.rows, start=1):
            name = cells[0].strip() if cells else ""
            if len(cells) == 3 and name.lower() != "station" and not name.lower().startswith("sub total"):
                rows.append({"page_id": r["page_id"], "row_no": i, "plant": name, "capacity_mw": number(cells[1]),
                             "generation_mw": number(cells[2]),
                             "total_gen_mw": number(pg.spans.get("st_total")),
                             "state_thermal_mw": sections.get("STATE THERMAL", 0.0),
                             "major_hydro_mw": sections.get("MAJOR HYDRO", 0.0)})
    actual = grid.grid_station_extract(spark, folder).toPandas()
    assert_same_rows(actual, pd.DataFrame(rows))
