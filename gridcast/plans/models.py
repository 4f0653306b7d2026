"""Forecast models: time-ordered folds, baselines, quantile training, scoring, schedules and explanations.

Training fits each quantile of each plant type on its own, with all trees of a
type growing in the same passes over its rows; folds, baselines and scores are DataFrame aggregates.  Models are saved under a folder derived from
the shared checkpoint folder (or an explicit ``model_dir``) and reused by the
scoring and explanation jobs, so every job's rows are reproducible from the
saved models.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions import text as TX
from gridcast.models import quantile as QM
from gridcast.models import treeshap as TS
from gridcast.operators import features as FE
from gridcast.operators import schedule as SC
from gridcast.plans import telemetry as TEL
from gridcast.plans.store import pinball
from gridcast.session import checkpoint_dir, cut_lineage
from gridcast.sources.registry import load_registry
from gridcast.sources.tables import input_version

N_FOLDS = 3
VAL_MONTHS = 1
DEFAULT_DATE = "2025-09-30"
METRICS_SCHEMA = ("plant_type string, quantile double, cv_rmse double, last_fold_pinball double, "
                  "persistence_rmse double, climatology_rmse double, coverage double, n_folds int")


MODEL_TABLES = ["scada", "nwp", "plant_registry"]


def default_model_dir(spark: SparkSession, root: str, kind: str = "quantile", tables: list[str] | None = None) -> str:
    """Folder of the models for the tables as they are now; changed files get a new one."""
    return f"{checkpoint_dir(spark)}/models/{kind}-{input_version(spark, root, tables or MODEL_TABLES)}"


def _one(df: DataFrame) -> DataFrame:
    return df.withColumn("_one", F.lit(1))


# ----------------------------------------------------------------------------- folds and baselines

def model_rows(spark: SparkSession, root: str) -> DataFrame:
    return usable_rows(TEL.features(spark, root))


def usable_rows(features: DataFrame) -> DataFrame:
    """Feature rows usable for training: not outage or anomaly, with a load factor."""
    return cut_lineage(features.where(F.col("in_training") & F.col("plf").isNotNull()))


def load_rows(spark: SparkSession, root: str, *columns: str, lags: list[int] | None = None) -> DataFrame:
    """The rows of :func:`model_rows` with the given columns only, so that no others are computed or stored."""
    return usable_rows(TEL.load_factors(spark, root, lags).select("timestamp", "plf", "in_training", *columns))


def fold_table(rows: DataFrame, n: int = N_FOLDS, months: int = VAL_MONTHS, days: int | None = None) -> DataFrame:
    """(fold, val_start, val_end) from the rows' time span; one fold when the span is short.

    With M the last time and v the window (``months`` calendar months, or
    ``days`` days when given), fold i validates [M − (n − i + 1)v, M − (n − i − 1)v).
    Subtracting months keeps the clock time and clamps to the month's end.  A
    history is short when it reaches over fewer than n + v calendar months, or days; it has one fold, [M − 2v, M).
    """
    def back(k: Column) -> Column:
        if days is None:
            return F.make_ym_interval(F.lit(0), k.cast("int"))
        return F.make_dt_interval((k * days).cast("int"), F.lit(0), F.lit(0), F.lit(0))

    span = rows.agg(F.max("timestamp").alias("_max_ts"), F.min("timestamp").alias("_min_ts"))
    first, last = F.col("_min_ts"), F.col("_max_ts")
    reach = 12 * (F.year(last) - F.year(first)) + F.month(last) - F.month(first)
    short = first + F.make_dt_interval(F.lit(n + days)) > last if days else reach < n + months
    folds = span.withColumn("fold", F.explode(F.when(short, F.array(F.lit(0)))
                                              .otherwise(F.sequence(F.lit(0), F.lit(n - 1)))))
    start_k = F.when(short, F.lit(2)).otherwise(F.lit(n) - F.col("fold") + 1) * (1 if days else months)
    end_k = F.when(short, F.lit(0)).otherwise(F.lit(n) - F.col("fold") - 1) * (1 if days else months)
    return folds.select("fold", (F.col("_max_ts") - back(start_k)).alias("val_start"),
                        (F.col("_max_ts") - back(end_k)).alias("val_end"))


def assign_folds(rows: DataFrame, folds: DataFrame) -> DataFrame:
    """Rows tagged ``fold`` and ``role`` ('train' before the window, 'val' inside it).

    The fold table has at most n rows; it is packed into one array row and
    attached with a constant-key join, and each row expands to its folds.
    """
    packed = folds.agg(F.collect_list(F.struct("fold", "val_start", "val_end")).alias("_folds"))
    j = _one(rows).join(F.broadcast(_one(packed)), "_one").drop("_one")
    mine = F.filter("_folds", lambda f: F.col("timestamp") < f["val_end"])
    x = j.withColumn("_f", F.explode(mine)).drop("_folds")
    role = F.when(F.col("timestamp") < F.col("_f.val_start"), "train").otherwise("val")
    return x.withColumns({"fold": F.col("_f.fold"), "val_start": F.col("_f.val_start"),
                          "val_end": F.col("_f.val_end"), "role": role}).drop("_f")


def usable_folds(tagged: DataFrame) -> DataFrame:
    counts = tagged.groupBy("fold", "val_start", "val_end").agg(
        F.count_if(F.col("role") == "train").alias("train_rows"),
        F.count_if(F.col("role") == "val").alias("val_rows"))
    return counts.where((F.col("train_rows") > 0) & (F.col("val_rows") > 0))


def folded(spark: SparkSession, root: str, n: int = N_FOLDS, months: int = VAL_MONTHS,
           days: int | None = None, lags: list[int] | None = None) -> DataFrame:
    """Rows of the baselines by fold; ``lags`` as in :func:`load_rows`."""
    rows = load_rows(spark, root, "plant_id", "plant_type", "month", "hour", *[f"plf_lag_{n}" for n in lags or []], lags=lags)
    tagged = assign_folds(rows, fold_table(rows, n, months, days))
    ok = usable_folds(tagged).select("fold")
    return tagged.join(F.broadcast(ok), "fold", "left_semi")


def time_folds(spark: SparkSession, root: str, n: int = N_FOLDS, months: int = VAL_MONTHS) -> DataFrame:
    rows = load_rows(spark, root)
    tagged = assign_folds(rows, fold_table(rows, n, months))
    return usable_folds(tagged).select("fold", "val_start", "val_end", "train_rows", "val_rows")


def persistence_rows(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col("role") == "val").select(
        "fold", "plant_id", "timestamp", "plant_type", "plf",
        F.coalesce("plf_lag_1", F.lit(0.0)).alias("persist_plf"))


def persistence_forecast(spark: SparkSession, root: str) -> DataFrame:
    return persistence_rows(folded(spark, root, lags=[1])).drop("plant_type")


def climatology_rows(tagged: DataFrame) -> DataFrame:
    train = tagged.where(F.col("role") == "train")
    clim = train.groupBy("fold", "plant_type", "month", "hour").agg(F.avg("plf").alias("_clim"))
    overall = train.groupBy("fold").agg(F.avg("plf").alias("_all"))
    val = tagged.where(F.col("role") == "val")
    j = val.join(clim, ["fold", "plant_type", "month", "hour"], "left").join(overall, "fold", "left")
    return j.select("fold", "plant_id", "timestamp", "plant_type", "plf",
                    F.coalesce("_clim", "_all").alias("clim_plf"))


def climatology_forecast(spark: SparkSession, root: str) -> DataFrame:
    return climatology_rows(folded(spark, root)).drop("plant_type")


def score(df: DataFrame, keys: list[str], y: str, yhat: str) -> DataFrame:
    r = F.col(y) - F.col(yhat)
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg(r * r).alias("_mse"), F.avg(F.abs(r)).alias("mae"),
        F.avg(F.when(F.col(y) > 0.001, F.abs(r) / F.col(y))).alias("_mape"), F.sum(r * r).alias("_sse"),
        F.var_pop(y).alias("_var"), F.avg(pinball(F.col(y), F.col(yhat), 0.5)).alias("pinball_50"))
    return agg.select(*keys, "n", F.sqrt("_mse").alias("rmse"), "mae", (100 * F.col("_mape")).alias("mape"),
                      F.when(F.col("_var") > 0, 1 - F.col("_sse") / (F.col("_var") * F.col("n"))).alias("r2"),
                      "pinball_50")


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    tagged = folded(spark, root, lags=[1])
    p = persistence_rows(tagged).withColumn("method", F.lit("persistence")).withColumnRenamed("persist_plf", "yhat")
    c = climatology_rows(tagged).withColumn("method", F.lit("climatology")).withColumnRenamed("clim_plf", "yhat")
    return score(p.unionByName(c), ["fold", "plant_type", "method"], "plf", "yhat")


def plf_climatology_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate P10/P50/P90 load factor per plant, month and hour (rank error well under 1 %)."""
    rows = load_rows(spark, root, "plant_id", "month", "hour")
    q = F.percentile_approx("plf", [0.1, 0.5, 0.9], 100000)
    agg = rows.groupBy("plant_id", "month", "hour").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("plant_id", "month", "hour", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                      F.col("_q")[2].alias("p90"))


# ----------------------------------------------------------------------------- quantile training

def train_quantile_models(spark: SparkSession, root: str, model_dir: str | None = None, rounds: int = 8,
                          n: int = N_FOLDS, months: int = VAL_MONTHS, days: int | None = None) -> DataFrame:
    """Fit P10, P50 and P90 per plant type and fold, save the last fold's models, return the errors.

    ``days`` sets day-long windows instead of months.  Histories too short for
    any fold save an empty set of models and return no rows.
    """
    path = model_dir or default_model_dir(spark, root)
    rows = model_rows(spark, root)
    tagged = assign_folds(rows, fold_table(rows, n, months, days))
    folds = usable_folds(tagged).orderBy("fold").collect()          # at most n rows
    types = [r[0] for r in rows.select("plant_type").where(F.col("plant_type").isin("solar", "wind")).distinct().collect()]

    def fit(plant_type: str) -> list[dict[float, QM.Boosted]]:
        # A fold trains on the rows before its window, so a row serves all folds that start after it.
        since = sum(((F.col("timestamp") >= F.lit(fold["val_start"])).cast("int") for fold in folds), F.lit(0))
        return QM.fit(rows.where(F.col("plant_type") == plant_type), "plf", FE.feature_list(plant_type), base="plf_lag_1",
                      since=since, sets=len(folds), rounds=rounds)

    # Plant types are independent of each other, so they run as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=2) as pool:
        fitted = dict(zip(types, pool.map(fit, types))) if folds else {}

    errors: dict[tuple[str, int], dict] = {}
    models: dict[str, QM.Boosted] = {}
    for i, fold in enumerate(folds):
        models = {f"{t}-{q}": fitted[t][i][q] for t in types for q in QM.QUANTILES}
        val = rows.where((F.col("timestamp") >= F.lit(fold["val_start"])) & (F.col("timestamp") < F.lit(fold["val_end"])))
        inside = F.col("plf").between(F.col("plf_p10"), F.col("plf_p90")).cast("double")
        measures = [F.avg(inside).alias("coverage")]
        for q in QM.QUANTILES:
            yhat = F.col(f"plf_p{int(q * 100)}")
            measures += [F.sqrt(F.avg(F.pow(F.col("plf") - yhat, 2))).alias(f"rmse-{q}"),
                         F.avg(pinball(F.col("plf"), yhat, q)).alias(f"pinball-{q}")]
        for r in QM.predict_types(val, models).groupBy("plant_type").agg(*measures).collect():
            errors[r["plant_type"], fold["fold"]] = r.asDict()
    metrics = []
    if folds:
        last = folds[-1]["fold"]
        newest = tagged.where(F.col("fold") == last)
        plain = {kind: {r["plant_type"]: r["rmse"] for r in score(found, ["plant_type"], "plf", yhat).collect()}
                 for kind, found, yhat in (("persistence", persistence_rows(newest), "persist_plf"),
                                           ("climatology", climatology_rows(newest), "clim_plf"))}
        for t in sorted(types):
            scored = [e for (kind, _), e in errors.items() if kind == t]
            if (t, last) not in errors:
                continue
            for q in QM.QUANTILES:
                metrics.append((t, q, sum(e[f"rmse-{q}"] for e in scored) / len(scored), errors[t, last][f"pinball-{q}"],
                                plain["persistence"][t], plain["climatology"][t], errors[t, last]["coverage"], len(scored)))
    QM.save(spark, models, path)
    found = spark.createDataFrame(metrics, METRICS_SCHEMA)
    found.coalesce(1).write.mode("overwrite").parquet(f"{path}-metrics")
    return found


def quantile_model_train(spark: SparkSession, root: str, model_dir: str | None = None, days: int | None = None) -> DataFrame:
    return train_quantile_models(spark, root, model_dir, days=days)


def models_for(spark: SparkSession, root: str, model_dir: str | None = None) -> dict[str, QM.Boosted]:
    """Saved models for this input folder; trained and saved first when none exist yet."""
    path = model_dir or default_model_dir(spark, root)
    try:
        return QM.load(spark, path)
    except FileNotFoundError:
        train_quantile_models(spark, root, path)
        return QM.load(spark, path)


# ----------------------------------------------------------------------------- scoring and schedules

def registry_features(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows of registry plants with the capacity in MW."""
    reg = load_registry(spark, root).select("plant_id", (F.col("capacity_kw") / 1000.0).alias("cap_mw"))
    return TEL.features(spark, root).join(reg, "plant_id")


def scored_rows(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    models = models_for(spark, root, model_dir)
    return QM.predict_types(registry_features(spark, root), models)


def portfolio_quantile_forecast(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """P10/P50/P90 MW per registry plant and time, clipped, ordered, night-masked and flagged."""
    cap = F.col("cap_mw")
    s = scored_rows(spark, root, model_dir).withColumns({f"p{q}_mw": F.col(f"plf_p{q}") * cap for q in (10, 50, 90)})
    s = s.withColumn("uncertainty_band_mw", F.col("p90_mw") - F.col("p10_mw"))
    flag = SC.confidence_flag(F.col("uncertainty_band_mw"), F.when(cap > 0, cap))
    return s.select("plant_id", "timestamp", "p10_mw", "p50_mw", "p90_mw", "uncertainty_band_mw",
                    F.coalesce(flag, F.lit("LOW_CONFIDENCE")).alias("confidence_flag"))


def quantile_block_schedule(spark: SparkSession, root: str, date: str = DEFAULT_DATE,
                            model_dir: str | None = None) -> DataFrame:
    return SC.block_schedule(portfolio_quantile_forecast(spark, root, model_dir), date).select(*SC.SCHEDULE_COLUMNS)


# ----------------------------------------------------------------------------- explanations

def _medians(models: dict[str, QM.Boosted]) -> dict[str, tuple[list[str], list[TS.Tree], str | None, float, float]]:
    """Per plant type: inputs, tabulated trees, base column, its mean, and the expected prediction."""
    found = {}
    for name, m in models.items():
        plant_type, quantile = name.rsplit("-", 1)
        if float(quantile) == 0.5:
            trees = [TS.build_tree(tree) for tree in m.trees]
            found[plant_type] = (m.features, trees, m.base, m.base_mean, TS.expected_value(trees) + m.start + m.base_mean)
    return found


def _attributions(pdf: pd.DataFrame, features: list[str], trees: list[TS.Tree], base: str | None, base_mean: float) -> np.ndarray:
    """SHAP values in load-factor units.

    The base is an additive term of its column: what it deviates from its mean
    in training goes to that feature, so base value + sum equals the prediction.
    """
    phi = TS.shap_matrix(pdf[[f"_in_{f}" for f in features]].to_numpy(dtype=float), trees)
    if base in features:
        value = pdf[f"_in_{base}"].to_numpy(dtype=float)
        phi[:, features.index(base)] += np.where(value == QM.MISSING, 0.0, value) - base_mean
    return phi


def _staged(rows: DataFrame, models: dict[str, QM.Boosted]) -> DataFrame:
    features = QM.all_features(models)
    return QM.with_inputs(rows, features).select("plant_id", "timestamp", "plant_type", "cap_mw", *[f"_in_{f}" for f in features])


def explained_rows(spark: SparkSession, root: str, model_dir: str | None = None,
                   where: Column | None = None) -> DataFrame:
    """One row per plant, time and feature: exact SHAP value of the median forecast, ranked by size."""
    models = models_for(spark, root, model_dir)
    medians = _medians(models)
    rows = registry_features(spark, root)
    rows = rows if where is None else rows.where(where)

    def explain(batches):
        for pdf in batches:
            for plant_type, part in pdf.groupby("plant_type"):
                if plant_type not in medians:
                    continue
                features, trees, base, base_mean, expected = medians[plant_type]
                scale = part["cap_mw"].to_numpy(dtype=float)
                phi = _attributions(part, features, trees, base, base_mean) * scale[:, None]
                n, p = phi.shape
                names = np.array(features)
                name_rank = np.argsort(np.argsort(names))
                order = np.lexsort((np.broadcast_to(name_rank, (n, p)), -np.abs(phi)))
                rank = np.empty((n, p), dtype=np.int32)
                rank[np.arange(n)[:, None], order] = np.arange(1, p + 1)[None, :]
                yield pd.DataFrame({
                    "plant_id": np.repeat(part["plant_id"].to_numpy(), p),
                    "timestamp": np.repeat(part["timestamp"].to_numpy(), p),
                    "feature": np.tile(names, n), "shap_mw": phi.reshape(-1),
                    "base_mw": np.repeat(expected * scale, p), "rank": rank.reshape(-1)})

    out = _staged(rows, models).mapInPandas(
        explain, "plant_id string, timestamp timestamp_ntz, feature string, shap_mw double, base_mw double, rank int")
    return out.withColumn("direction", F.when(F.col("shap_mw") >= 0, "increase").otherwise("decrease"))


def local_shap(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    return explained_rows(spark, root, model_dir).select("plant_id", "timestamp", "feature", "shap_mw", "base_mw",
                                                         "direction", "rank")


def global_importance(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Mean absolute SHAP value per plant type and feature; each batch of rows sends on only its sums."""
    models = models_for(spark, root, model_dir)
    medians = _medians(models)

    def add_up(batches):
        for pdf in batches:
            for plant_type, part in pdf.groupby("plant_type"):
                if plant_type in medians:
                    features, trees, base, base_mean, _ = medians[plant_type]
                    total = np.abs(_attributions(part, features, trees, base, base_mean)).sum(axis=0)
                    yield pd.DataFrame({"plant_type": plant_type, "feature": features, "total": total, "n": len(part)})

    sums = _staged(registry_features(spark, root), models).mapInPandas(
        add_up, "plant_type string, feature string, total double, n long")
    imp = sums.groupBy("plant_type", "feature").agg((F.sum("total") / F.sum("n")).alias("importance"))
    w = Window.partitionBy("plant_type").orderBy(F.col("importance").desc(), F.col("feature"))
    return imp.withColumn("rank", F.row_number().over(w).cast("int"))


def block_explanation(spark: SparkSession, root: str, plant_id: str = "PV-PARK-01",
                      timestamp: str = "2025-09-30 12:00:00", model_dir: str | None = None) -> DataFrame:
    """Base value, unclipped prediction, top five drivers and a sentence for one plant and time."""
    from gridcast.plans.store import ts_lit
    e = explained_rows(spark, root, model_dir,
                       where=(F.col("plant_id") == plant_id) & (F.col("timestamp") == ts_lit(timestamp)))
    agg = e.groupBy("plant_id", "timestamp").agg(
        F.first("base_mw").alias("_base"), F.sum("shap_mw").alias("_sum"),
        F.array_sort(F.collect_list(F.when(F.col("rank") <= 5, F.struct(
            F.col("rank").alias("rank"), F.col("feature").alias("feature"),
            TX.round_half_away(F.col("shap_mw"), 4).alias("value_mw"), F.col("direction").alias("direction")))))
        .alias("_top"))
    drivers = F.transform("_top", lambda d: F.struct(d["feature"].alias("feature"), d["value_mw"].alias("value_mw"),
                                                     d["direction"].alias("direction")))
    top = F.col("_top")[0]
    summary = F.concat(F.lit("The forecast is driven mainly by "), top["feature"], F.lit(", which "),
                       F.when(top["direction"] == "increase", F.lit("raises")).otherwise(F.lit("lowers")),
                       F.lit(" it by "), F.format_number(F.abs(top["value_mw"]), 2), F.lit(" MW."))
    return agg.select("plant_id", "timestamp", TX.round_half_away(F.col("_base"), 4).alias("base_mw"),
                      TX.round_half_away(F.col("_base") + F.col("_sum"), 4).alias("prediction_mw"),
                      drivers.alias("drivers"), summary.alias("summary"))


def gain_importance(spark: SparkSession, root: str, k: int = 20, model_dir: str | None = None) -> DataFrame:
    """Top ``k`` features per type and quantile by total split gain, normalized to the total."""
    gains = [(*name.rsplit("-", 1), m.features[node.feature], node.gain * node.cover)
             for name, m in models_for(spark, root, model_dir).items() for tree in m.trees for node in tree if node.left >= 0]
    splits = spark.createDataFrame(gains, "plant_type string, quantile string, feature string, gain double")
    found = splits.groupBy("plant_type", F.col("quantile").cast("double").alias("quantile"), "feature").agg(F.sum("gain").alias("_g"))
    group = Window.partitionBy("plant_type", "quantile")
    imp = found.withColumn("importance", F.coalesce(F.try_divide(F.col("_g"), F.sum("_g").over(group)), F.lit(0.0)))
    ranked = imp.withColumn("rank", F.row_number().over(group.orderBy(F.col("importance").desc(), F.col("feature"))).cast("int"))
    return ranked.where(F.col("rank") <= k).select("plant_type", "quantile", "feature", "importance", "rank")
