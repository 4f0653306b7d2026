"""Grid dispatch-board jobs: extract readings from stored pages, keep latest revisions, status and assets.

Pages land in ``grid_pages`` (one row per fetch of kind ``state``, ``zones``
or ``stations``).  Extraction is row-local; the "latest" queries are grouped
aggregates or global top-k over the extracted readings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions.temporal import wall_clock
from gridcast.functions.text import clean_number
from gridcast.operators import html as H
from gridcast.sources.tables import read_table

DEFAULT_AS_OF = "2025-10-01 00:00:00"
PARK_CAPACITY_MW = 2050.0
STALE_AFTER_S = 1800

# State page: output column and the span id holding it.
STATE_FIELDS = [
    ("state_ui_mw", "ui_mw"), ("state_demand_mw", "demand_mw"), ("thermal_mw", "thermal_mw"),
    ("thermal_ipp_mw", "ipp_thermal_mw"), ("hydro_mw", "hydro_mw"), ("wind_mw", "wind_mw"),
    ("solar_mw", "solar_mw"), ("other_mw", "other_mw"), ("total_generation_mw", "total_gen_mw"),
    ("park_solar_mw", "park_solar_mw"), ("central_gen_mw", "central_mw"),
]
ZONE_NAMES = ["NORVANA", "DAKSHIRA", "PURVALI", "PASCHIMA", "MADHYAR", "TIRUKAL"]
ZONE_CELLS = ["biomass_mw", "cogen_mw", "minihydro_mw", "wind_mw", "solar_mw", "grid_drawal_mw"]
STATION_TOTALS = [("total_gen_mw", "st_total"), ("ncep_mw", "st_ncep"), ("cgs_mw", "st_cgs"),
                  ("ipp_thermal_mw", "st_ipp"), ("other_hydro_mw", "st_ohydro")]
SECTION_HEADERS = [("state_thermal_mw", "STATE THERMAL"), ("major_hydro_mw", "MAJOR HYDRO")]


def ok_pages(spark: SparkSession, root: str, kind: str) -> DataFrame:
    p = read_table(spark, root, "grid_pages")
    return p.where((F.col("kind") == kind) & (F.col("http_status") == 200) & F.col("html").isNotNull())


def _value(text: Column) -> Column:
    return clean_number(text)


# ----------------------------------------------------------------------------- extraction

def grid_number_clean(spark: SparkSession, root: str) -> DataFrame:
    """Every MW span on the state pages with its raw text, unsigned and signed value."""
    pages = ok_pages(spark, root, "state")
    fields = F.array(*[F.struct(F.lit(sid).alias("field"), H.span_text(F.col("html"), sid).alias("raw"))
                       for _, sid in STATE_FIELDS])
    rows = pages.select("page_id", F.inline(fields)).where(F.col("raw").isNotNull())
    return rows.select("page_id", "field", "raw", clean_number(F.col("raw")).alias("value"),
                       clean_number(F.col("raw"), signed=True).alias("signed_value"))


def state_readings(pages: DataFrame) -> DataFrame:
    html = F.col("html")
    ts = F.coalesce(F.when(H.span_text(html, "upd_time") != "", H.span_text(html, "upd_time")),
                    F.when(html.rlike(r"Data as on (.*?) hrs"),
                           F.trim(F.regexp_extract(html, r"Data as on (.*?) hrs", 1))))
    freq = F.coalesce(H.number_in(H.span_text(html, "freq_hz")),
                      H.number_in(F.regexp_extract(html, r"Grid Frequency\s*:\s*([^<]*?)\s*Hz", 1)))
    mw = [F.coalesce(_value(H.span_text(html, sid)), F.lit(0.0)).alias(name) for name, sid in STATE_FIELDS]
    return pages.select("page_id", "scraped_at", ts.alias("sldc_ts"), freq.alias("frequency"), *mw)


def grid_state_extract(spark: SparkSession, root: str) -> DataFrame:
    """One state-level generation snapshot per stored state page."""
    return state_readings(ok_pages(spark, root, "state"))


def zone_readings(pages: DataFrame) -> DataFrame:
    rows = pages.select("page_id", "scraped_at", "html", F.posexplode(H.table_rows(F.col("html"))).alias("_pos", "_tr"))
    rows = rows.withColumn("_cells", H.row_cells(F.col("_tr")))
    label = F.upper(F.trim(F.col("_cells")[0]))
    starts = F.lit(False)
    for z in ZONE_NAMES:
        starts = starts | label.startswith(z)
    qualifies = (F.size("_cells") >= 6) & (starts | label.contains("TOTAL"))
    sldc = F.when(F.col("html").rlike("As on "), F.trim(F.regexp_extract(F.col("html"), r"As on ([^<]*)", 1)))
    cells = {name: F.coalesce(_value(F.try_element_at("_cells", F.lit(i + 2))), F.lit(0.0))
             for i, name in enumerate(ZONE_CELLS)}
    out = rows.where(qualifies).select(
        "page_id", (F.col("_pos") + 1).cast("int").alias("row_no"), "scraped_at", sldc.alias("sldc_ts"),
        label.alias("escom"), *[v.alias(k) for k, v in cells.items()])
    total = F.col("biomass_mw") + F.col("cogen_mw") + F.col("minihydro_mw") + F.col("wind_mw") + F.col("solar_mw")
    return out.withColumns({"total_mw": total, "is_total": F.col("escom").contains("TOTAL")})


def grid_zone_extract(spark: SparkSession, root: str) -> DataFrame:
    """Per-zone non-conventional generation rows (total row included) from each zone page."""
    return zone_readings(ok_pages(spark, root, "zones"))


def station_readings(pages: DataFrame) -> DataFrame:
    html = F.col("html")
    page_cols = pages.select(
        "page_id", "scraped_at", H.span_text(html, "st_time").alias("sldc_ts"),
        *[F.coalesce(_value(H.span_text(html, sid)), F.lit(0.0)).alias(name) for name, sid in STATION_TOTALS])
    rows = pages.select("page_id", F.posexplode(H.table_rows(html)).alias("_pos", "_tr")) \
        .withColumn("_cells", H.row_cells(F.col("_tr"))).drop("_tr")
    w = Window.partitionBy("page_id").orderBy("_pos")
    rows = rows.withColumn("_next3", F.lead(F.try_element_at("_cells", F.lit(3)), 1).over(w))
    one = F.size("_cells") == 1
    first = F.upper(F.trim(F.col("_cells")[0]))
    sections = rows.groupBy("page_id").agg(*[
        F.max_by(F.col("_next3"), F.when(one & (first == hdr), F.col("_pos"))).alias(name)
        for name, hdr in SECTION_HEADERS])
    sections = sections.select("page_id", *[F.coalesce(_value(F.col(n)), F.lit(0.0)).alias(n)
                                            for n, _ in SECTION_HEADERS])
    name = F.trim(F.col("_cells")[0])
    keep = (F.size("_cells") == 3) & (F.lower(name) != "station") & ~F.lower(name).startswith("sub total")
    stations = rows.where(keep).select(
        "page_id", (F.col("_pos") + 1).cast("int").alias("row_no"), name.alias("plant"),
        F.coalesce(_value(F.col("_cells")[1]), F.lit(0.0)).alias("capacity_mw"),
        F.coalesce(_value(F.col("_cells")[2]), F.lit(0.0)).alias("generation_mw"))
    out = stations.join(page_cols, "page_id").join(sections, "page_id", "left")
    return out.select("page_id", "row_no", "scraped_at", "sldc_ts", "plant", "capacity_mw", "generation_mw",
                      "total_gen_mw", "ncep_mw", "cgs_mw",
                      F.coalesce("state_thermal_mw", F.lit(0.0)).alias("state_thermal_mw"),
                      F.coalesce("major_hydro_mw", F.lit(0.0)).alias("major_hydro_mw"),
                      "ipp_thermal_mw", "other_hydro_mw")


def grid_station_extract(spark: SparkSession, root: str) -> DataFrame:
    """Station rows and page-level totals from each stored station page."""
    return station_readings(ok_pages(spark, root, "stations"))


def scrape_log(pages: DataFrame, state: DataFrame, zones: DataFrame, stations: DataFrame) -> DataFrame:
    counts = (state.groupBy("page_id").count()
              .unionByName(zones.groupBy("page_id").count())
              .unionByName(stations.groupBy("page_id").count()))
    j = pages.join(counts, "page_id", "left")
    n = F.coalesce("count", F.lit(0)).cast("int")
    ok = F.col("http_status") == 200
    status = F.when(ok & (n > 0), "success").when(ok, "empty").otherwise("error")
    err = F.when(~ok, F.concat(F.lit("HTTP "), F.col("http_status").cast("string")))
    return j.select("page_id", "scraped_at", "url", status.alias("status"), n.alias("rows_saved"),
                    err.alias("error"))


def grid_scrape_log(spark: SparkSession, root: str) -> DataFrame:
    """One audit row per page fetch: success, empty or error, and the readings it produced."""
    pages = read_table(spark, root, "grid_pages")
    return scrape_log(pages, grid_state_extract(spark, root), grid_zone_extract(spark, root),
                      grid_station_extract(spark, root))


# ----------------------------------------------------------------------------- latest revisions

def latest_per_site_time(state: DataFrame) -> DataFrame:
    """For each non-blank site time, the state reading from the greatest page id."""
    valid = state.where(F.col("sldc_ts").isNotNull() & (F.trim("sldc_ts") != ""))
    cols = [c for c in state.columns if c != "sldc_ts"]
    agg = valid.groupBy("sldc_ts").agg(F.max_by(F.struct(*cols), "page_id").alias("_r"))
    return agg.select("sldc_ts", *[F.col("_r")[c].alias(c) for c in cols])


def grid_generation_latest(spark: SparkSession, root: str, limit: int = 48) -> DataFrame:
    """Latest revision per site time; the newest ``limit`` returned oldest first."""
    latest = latest_per_site_time(grid_state_extract(spark, root))
    top = latest.orderBy(F.col("scraped_at").desc(), F.col("page_id").desc()).limit(limit)
    return top.orderBy("scraped_at", "page_id").select(
        "page_id", "scraped_at", "sldc_ts", "frequency", "state_demand_mw", "wind_mw", "solar_mw",
        "total_generation_mw")


def latest_batch(rows: DataFrame) -> DataFrame:
    """Rows whose ``scraped_at`` equals the table maximum (a one-row aggregate joined back)."""
    top = rows.agg(F.max("scraped_at").alias("_m"))
    return rows.join(F.broadcast(top), rows["scraped_at"] == top["_m"], "left_semi")


def grid_zone_latest_batch(spark: SparkSession, root: str) -> DataFrame:
    z = latest_batch(grid_zone_extract(spark, root))
    return z.select("page_id", "row_no", "scraped_at", "escom", "wind_mw", "solar_mw", "total_mw", "is_total") \
        .orderBy("escom", "page_id", "row_no")


def grid_station_latest_batch(spark: SparkSession, root: str) -> DataFrame:
    s = latest_batch(grid_station_extract(spark, root))
    return s.select("page_id", "row_no", "scraped_at", "plant", "capacity_mw", "generation_mw") \
        .orderBy("plant", "page_id", "row_no")


def _latest_row(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("scraped_at").desc(), F.col("page_id").desc()).limit(1)


def _ts(value: str | dt.datetime) -> Column:
    v = dt.datetime.fromisoformat(value) if isinstance(value, str) else value
    return wall_clock(v)


def grid_status(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Current status from the latest state and station snapshots, with staleness."""
    state = _latest_row(grid_state_extract(spark, root))
    st = _latest_row(grid_station_extract(spark, root).select("page_id", "scraped_at", "total_gen_mw")) \
        .select(F.col("total_gen_mw").alias("_st_total"))
    # Both sides hold at most one row; join them on a constant key.
    j = state.withColumn("_one", F.lit(1)).join(st.withColumn("_one", F.lit(1)), "_one", "left")
    total = F.when(F.col("total_generation_mw") == 0, F.coalesce("_st_total", F.lit(0.0))) \
        .otherwise(F.col("total_generation_mw"))
    age = F.timestamp_diff("SECOND", F.col("scraped_at"), _ts(as_of))
    return j.select("scraped_at", "sldc_ts", "frequency", "state_demand_mw", total.alias("total_generation_mw"),
                    "solar_mw", "wind_mw", (F.col("solar_mw") + F.col("wind_mw")).alias("ncep_mw"),
                    age.cast("long").alias("age_s"), (age > STALE_AFTER_S).alias("is_stale"))


FUEL_FIELDS = [("THERMAL", "thermal_mw"), ("IPP_THERMAL", "thermal_ipp_mw"), ("HYDRO", "hydro_mw"),
               ("WIND", "wind_mw"), ("SOLAR", "solar_mw"), ("OTHER", "other_mw")]


def _band(mw: Column, green_above: float) -> Column:
    return F.when(mw > green_above, "green").when(mw > 0, "yellow").otherwise("red")


def grid_assets(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                park_capacity_mw: float = PARK_CAPACITY_MW) -> DataFrame:
    """One asset list: fuels, zone solar and wind, stations and the solar park, with status colours."""
    now = dt.datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    daytime = 6 <= now.hour <= 18
    state = _latest_row(grid_state_extract(spark, root))
    fuels = state.select(F.inline(F.array(*[
        F.struct(F.lit(f"FUEL_{name}").alias("asset_id"), F.lit("fuel").alias("kind"), F.col(c).alias("mw"),
                 F.lit(None).cast("double").alias("capacity_mw"), F.lit(None).cast("string").alias("status"))
        for name, c in FUEL_FIELDS])))
    zones = latest_batch(grid_zone_extract(spark, root)).where(~F.col("is_total"))
    first_word = F.split(F.trim("escom"), r"\s+")[0]
    solar_status = _band(F.col("solar_mw"), 50.0)
    if not daytime:
        solar_status = F.when(F.col("solar_mw") == 0, "green").otherwise(solar_status)
    zone_rows = zones.select(F.inline(F.array(
        F.struct(F.concat(F.lit("ZONE_S_"), first_word).alias("asset_id"), F.lit("zone_solar").alias("kind"),
                 F.col("solar_mw").alias("mw"), F.lit(None).cast("double").alias("capacity_mw"),
                 solar_status.alias("status")),
        F.struct(F.concat(F.lit("ZONE_W_"), first_word).alias("asset_id"), F.lit("zone_wind").alias("kind"),
                 F.col("wind_mw").alias("mw"), F.lit(None).cast("double").alias("capacity_mw"),
                 _band(F.col("wind_mw"), 50.0).alias("status")))))
    stations = latest_batch(grid_station_extract(spark, root))
    load = F.when(F.col("capacity_mw") > 0, F.col("generation_mw") / F.col("capacity_mw"))
    st_status = F.when(load.isNull(), "green").when(load < 0.05, "red").when(load < 0.2, "yellow") \
        .otherwise("green")
    station_rows = stations.select(
        F.concat(F.lit("PLANT_"), F.regexp_replace(F.upper("plant"), " ", "_")).alias("asset_id"),
        F.lit("station").alias("kind"), F.col("generation_mw").alias("mw"), "capacity_mw",
        st_status.alias("status"))
    park = state.select(F.lit("PARK_SOLAR").alias("asset_id"), F.lit("park").alias("kind"),
                        F.col("park_solar_mw").alias("mw"), F.lit(park_capacity_mw).alias("capacity_mw"),
                        _band(F.col("park_solar_mw"), 100.0).alias("status"))
    return fuels.unionByName(zone_rows).unionByName(station_rows).unionByName(park)
