"""Forecasting and classification runs: model selection, refits, scoring, waves."""

from __future__ import annotations

import json
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.ml.functions import vector_to_array

from cabwise.functions.numeric import round_even
from cabwise.functions.text import NIGHT_WAVES
from cabwise.operators import learning as ml
from cabwise.operators import metrics as mt
from cabwise.operators import series
from cabwise.operators.demand import CALENDAR_COLUMNS, LAG_COLUMNS, next_day_features
from cabwise.operators.employees import security_escort
from cabwise.operators.features import EVENT_FLAGS
from cabwise.operators.fleet import transport_plan
from cabwise.operators.trips import trip_cost
from cabwise.plans import demand as dplans
from cabwise.plans import inputs
from cabwise.plans import roster as rplans
from cabwise.sources.sinks import materialized, output_dir, write_json_row, write_table

DEMAND_NUMERIC = [*LAG_COLUMNS, *CALENDAR_COLUMNS, *EVENT_FLAGS.keys(), "hub_operational_weight"]
OVERTIME_FEATURES = ["Y_lag_1", "Y_lag_3", "Y_lag_7", "Y_3d_mean", "Y_7d_mean", "Y_7d_max", "Y_7d_min", "Y_7d_std",
                     "day_of_week", "day_of_month", "month", "week_of_year", "week_of_month", "is_weekend", "is_month_end",
                     "dow_sin", "dow_cos", "month_sin", "month_cos"]


# --- demand models ---------------------------------------------------------------------


def _demand_design(lagged: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str], dict]:
    vocab = ml.vocabulary(lagged, keys)
    df, ind = ml.one_hot(lagged, vocab, drop_first=False)
    feats = [*DEMAND_NUMERIC, *ind]
    return ml.cast_features(df, feats), feats, vocab


def _training_rows(lagged: DataFrame, target: str, keys: list[str]) -> tuple[DataFrame, list[str]]:
    """The demand rows with their label, stored, and the names of their features.

    Boosting runs thousands of small jobs, and each would carry the whole plan behind rows
    that aren't stored.  A demand table is mostly small enough for one partition.
    """
    data, feats, _ = _demand_design(lagged, keys)
    data = data.withColumn("label", F.col(target).cast("double"))
    return materialized(data.hint("rebalance").sortWithinPartitions("date", *keys)), feats


def _benchmark(lagged: DataFrame, target: str, keys: list[str], models=ml.REGRESSORS, n_splits: int = 5, trees: int = 200, rounds: int = 200):
    """Pooled out-of-fold predictions of every candidate over expanding date folds."""
    data, feats = _training_rows(lagged, target, keys)
    folds = materialized(series.expanding_folds(data, n_splits))
    frames = ml.parallel_map(lambda fold: [materialized(df) for df in ml.fold_frames(data, folds, fold)], range(n_splits))

    def run(job):
        kind, fold = job
        train, test = frames[fold]
        model = ml.fit_pipeline(train, feats, ml.regressor(kind, "label", trees, rounds))
        return model.transform(test).select(F.lit(kind).alias("model"), F.lit(fold).alias("fold"), "date", *keys, F.col("label").alias("actual"), F.col("prediction").alias("predicted"), F.col("lag_1").alias("naive"))

    # a boosted fit mostly waits for its next small job, so all fits run side by side
    jobs = [(k, f) for k in models for f in range(n_splits)]
    parts = ml.parallel_map(run, jobs, workers=len(jobs))
    oof = parts[0]
    for p in parts[1:]:
        oof = oof.unionByName(p)
    return oof


def _score_table(oof: DataFrame, models) -> DataFrame:
    m = mt.regression_metrics(oof, ["model"])
    order = F.array_position(F.array(*[F.lit(x) for x in models]), F.col("model"))
    best = m.orderBy(F.col("rmse").asc(), order.asc()).limit(1).select(F.col("model").alias("_best"))
    out = m.join(F.broadcast(best), F.lit(True), "left")
    return out.select(
        "model", round_even(F.col("mae"), 4).alias("mae"), round_even(F.col("rmse"), 4).alias("rmse"), round_even(F.col("r2"), 4).alias("r2"),
        (F.col("model") == F.col("_best")).alias("is_best"), F.col("rmse").alias("_rmse_raw"), order.alias("_order"),
    )


def data_version(df: DataFrame) -> str:
    """A name for the rows of ``df``: the same for the same rows in any order, another one after any change."""
    n, total = df.agg(F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()
    return f"{n}_{total or 0}"


def _cv_scores(spark, root, direction, n_splits, trees, rounds, lagged, target, keys):
    """Cross-validation scores per candidate and the folder of the search, which
    is kept per demand data and settings: the benchmark and the forecast job
    share one model search, and changed data starts a new one."""
    from cabwise.sources.sinks import path_exists

    path = output_dir(spark, root, f"{direction}_demand_cv/splits={n_splits}_trees={trees}_rounds={rounds}/data={data_version(lagged)}")
    if path_exists(spark, f"{path}/scores/_SUCCESS"):
        return spark.read.parquet(f"{path}/scores"), path
    write_table(_benchmark(lagged, target, keys, ml.REGRESSORS, n_splits, trees, rounds), f"{path}/oof")
    oof = spark.read.parquet(f"{path}/oof")
    write_table(_score_table(oof, ml.REGRESSORS), f"{path}/scores")
    return spark.read.parquet(f"{path}/scores"), path


def demand_model_benchmark(spark: SparkSession, root: str, direction: str = "logout", n_splits: int = 5, trees: int = 200, rounds: int = 200):
    """Compare linear, forest and two boosted models on hub-wave demand with
    expanding date folds; metrics pooled over all test rows; lowest RMSE wins."""
    lagged, target, keys = _direction(spark, root, direction)
    lagged = materialized(lagged)
    scores, _ = _cv_scores(spark, root, direction, n_splits, trees, rounds, lagged, target, keys)
    return scores.orderBy("_order").select("model", "mae", "rmse", "r2", "is_best")


def _direction(spark, root, direction):
    if direction == "logout":
        return dplans.lagged_logout_demand(spark, root), "daily_logout_demand", dplans.LOGOUT_KEYS
    if direction == "login":
        return dplans.lagged_login_demand(spark, root), "daily_login_demand", dplans.LOGIN_KEYS
    raise ValueError(direction)


def _next_day(model, features: list[str], lagged: DataFrame, keys: list[str]) -> DataFrame:
    """Tomorrow's demand of every series under a fitted model, as whole riders."""
    rows = ml.as_features(next_day_features(lagged, keys), features, keys)
    riders = F.rint(F.greatest(F.col("prediction"), F.lit(0.0))).cast("long")
    return model.transform(rows).select("forecast_date", *keys, riders.alias("predicted_demand"))


def demand_forecast_job(spark: SparkSession, root: str, direction: str = "logout", out_dir: str | None = None, n_splits: int = 5, trees: int = 200, rounds: int = 200):
    """Select the demand model by CV, refit it on all history, save it with its
    feature list and metrics, write out-of-fold residuals, and forecast
    tomorrow per series (Parquet and CSV)."""
    lagged, target, keys = _direction(spark, root, direction)
    return _forecast_job(spark, root, direction, materialized(lagged), target, keys, out_dir, n_splits, trees, rounds)


def _forecast_job(spark, root, direction, lagged, target, keys, out_dir=None, n_splits=5, trees=200, rounds=200):
    scores, search = _cv_scores(spark, root, direction, n_splits, trees, rounds, lagged, target, keys)
    kind = scores.filter("is_best").first()["model"]
    data, feats = _training_rows(lagged, target, keys)
    out = out_dir or output_dir(spark, root, f"{direction}_demand_forecast")
    model = ml.fit_pipeline(data, feats, ml.regressor(kind, "label", trees, rounds))
    metrics = {r["model"]: {"mae": r["mae"], "rmse": r["rmse"], "r2": r["r2"]} for r in scores.collect()}
    ml.save_model(model, f"{out}/model", feats, {"selected": kind, "cv": metrics}, spark)
    oof = spark.read.parquet(f"{search}/oof")
    write_table(oof.filter(F.col("model") == kind).withColumn("error", F.col("actual") - F.col("predicted")), f"{out}/residuals")
    write_table(_next_day(model, feats, lagged, keys), f"{out}/forecast", formats=("parquet", "csv"))
    return spark.read.parquet(f"{out}/forecast/parquet").select("forecast_date", *keys, "predicted_demand")


def logout_demand_forecast_job(spark, root, out_dir=None, n_splits=5, trees=200, rounds=200):
    return demand_forecast_job(spark, root, "logout", out_dir, n_splits, trees, rounds)


def login_demand_forecast_job(spark, root, out_dir=None, n_splits=5, trees=200, rounds=200):
    return demand_forecast_job(spark, root, "login", out_dir, n_splits, trees, rounds)


def saved_model_forecast(spark: SparkSession, root: str, model_dirs: dict[str, str] | None = None, out_dir: str | None = None) -> DataFrame:
    """Tomorrow's logins and logouts per hub and shift from the models that the forecast jobs saved.

    Nothing is fitted, whatever the data look like by now; only a direction without a saved
    model runs its job first.  ``model_dirs`` names the jobs' output folders by direction.
    """

    def forecast(direction: str) -> DataFrame:
        folder = (model_dirs or {}).get(direction) or output_dir(spark, root, f"{direction}_demand_forecast")
        lagged, target, keys = _direction(spark, root, direction)
        lagged = materialized(lagged)
        if not ml.has_model(f"{folder}/model", spark):
            _forecast_job(spark, root, direction, lagged, target, keys, folder)
        model, features = ml.load_model(f"{folder}/model", spark)
        found = _next_day(model, features, lagged, keys)
        return found.select(F.lit(direction).alias("direction"), "hub", F.col(keys[1]).alias("shift"), "forecast_date", "predicted_demand")

    parts = ml.parallel_map(forecast, ("login", "logout"))
    out = out_dir or output_dir(spark, root, "saved_model_forecast")
    write_table(parts[0].unionByName(parts[1]), out, formats=("parquet", "csv"))
    return spark.read.parquet(f"{out}/parquet")


def next_day_transport_plan(spark: SparkSession, root: str, model_dirs: dict[str, str] | None = None, out_dir: str | None = None) -> DataFrame:
    """Tomorrow's night waves per hub: riders by the saved model, their vehicles, likely cost and overfull hubs."""
    forecast = saved_model_forecast(spark, root, model_dirs).where((F.col("direction") == "logout") & F.col("shift").isin(*NIGHT_WAVES))
    trips = inputs.trips(spark, root)
    costs = trip_cost(trips, inputs.vendors(spark, root), inputs.hubs(spark, root))
    out = out_dir or output_dir(spark, root, "next_day_transport_plan")
    write_table(transport_plan(forecast.withColumnRenamed("shift", "transport_shift"), trips, costs, inputs.hubs(spark, root)), out)
    return spark.read.parquet(out)


# --- overtime forecaster -----------------------------------------------------------------


def overtime_forecaster(spark: SparkSession, root: str, out_dir: str | None = None, rounds: int = 500, n_splits: int = 5):
    """Boosted trees on the daily overtime training set (19 features), early
    stopping on the last training dates; writes CV summary, model, test
    predictions and metrics; returns (date, actual, predicted) on test dates."""
    ts = series.overtime_training_set(rplans.daily_overtime(spark, root))
    # one row for each date: a single partition keeps the many small boosting jobs cheap
    ts = ml.cast_features(ts, OVERTIME_FEATURES).withColumn("label", F.col("Y").cast("double")).coalesce(1).cache()
    train, test = ts.filter(F.col("split") == "train"), ts.filter(F.col("split") == "test")

    def fit(df):
        return ml.fit_with_patience(ml.validation_split(df), OVERTIME_FEATURES, ml.boosted_regressor("label", rounds=rounds))

    folds = series.expanding_folds(train, n_splits).cache()

    def cv(fold):
        tr, te = ml.fold_frames(train, folds, fold)
        p = fit(tr).transform(te).select(F.col("label").alias("actual"), F.col("prediction").alias("predicted"))
        return mt.regression_metrics(p).first()["r2"]

    model, *r2s = ml.side_by_side(lambda: fit(train), *[partial(cv, fold) for fold in range(n_splits)])
    r2s = [x for x in r2s if x is not None]
    pred = model.transform(test).select("date", F.col("Y").cast("long").alias("actual"), F.col("prediction").alias("predicted"))
    out = out_dir or output_dir(spark, root, "overtime_forecaster")
    write_table(pred, f"{out}/predictions")
    stored = spark.read.parquet(f"{out}/predictions")
    m = mt.regression_metrics(stored).first()
    import statistics

    metrics = {
        "mae": round(m["mae"], 6), "rmse": round(m["rmse"], 6), "r2": None if m["r2"] is None else round(m["r2"], 6),
        "cv_r2_mean": statistics.fmean(r2s) if r2s else None, "cv_r2_std": statistics.pstdev(r2s) if r2s else None,
    }
    ml.save_model(model, f"{out}/model", OVERTIME_FEATURES, metrics, spark)
    write_json_row(spark.createDataFrame([(json.dumps(metrics),)], "metrics string"), f"{out}/metrics")
    ts.unpersist()
    return stored.select("date", "actual", "predicted")


# --- extension classifier ------------------------------------------------------------------


def _extension_design(spark, root):
    ts = materialized(rplans.extension_training_frame(spark, root))
    vocab = ml.vocabulary(ts, rplans.EXTENSION_CATEGORICAL)
    df, ind = ml.one_hot(ts, vocab, drop_first=True)
    feats = [*rplans.EXTENSION_NUMERIC, *ind]
    return ml.cast_features(df, feats).withColumn("label", F.col("extended").cast("double")), feats


def _weighted(df: DataFrame, pos_weight: float) -> DataFrame:
    return df.withColumn("weight", F.when(F.col("label") == 1.0, F.lit(pos_weight)).otherwise(F.lit(1.0)))


def _pos_weight(train: DataFrame) -> float:
    r = train.agg(F.count_if(F.col("label") == 1.0).alias("p"), F.count_if(F.col("label") == 0.0).alias("n")).first()
    return r["n"] / r["p"] if r["p"] else 1.0


def extension_classifier(spark: SparkSession, root: str, out_dir: str | None = None, rounds: int = 500, n_splits: int = 5):
    """Weighted boosted-tree classifier of late extension; CV (AUC mean and
    population std, mean recall), final fit with early stopping on the last
    training dates, predictions keyed by (date, employee_id), importances."""
    data, feats = _extension_design(spark, root)
    data = data.cache()
    train, test = data.filter(F.col("split") == "train"), data.filter(F.col("split") == "test")

    def fit(df):
        w = _pos_weight(df)
        return ml.fit_with_patience(ml.validation_split(_weighted(df, w)), feats, ml.boosted_classifier("label", "weight", rounds=rounds))

    def score(model, df):
        p = model.transform(df).withColumn("prediction_probability", vector_to_array("probability")[1])
        return p.withColumn("predicted_extension", (F.col("prediction_probability") >= 0.5).cast("int"))

    folds = series.expanding_folds(train, n_splits).cache()

    def cv(fold):
        tr, te = ml.fold_frames(train, folds, fold)
        s = score(fit(tr), te).select(F.col("prediction_probability").alias("score"), "label")
        auc = mt.roc_curve_auc(s).first()
        rec = mt.classification_metrics(s).first()["recall"]
        return (auc["auc"] if auc else None, rec)

    model, *cvs = ml.side_by_side(lambda: fit(train), *[partial(cv, fold) for fold in range(n_splits)])
    out = out_dir or output_dir(spark, root, "extension_classifier")
    pred = score(model, test).select("date", "employee_id", "prediction_probability", "predicted_extension")
    write_table(pred, f"{out}/predictions")
    import statistics

    aucs = [a for a, _ in cvs if a is not None]
    metrics = {"cv_auc_mean": statistics.fmean(aucs) if aucs else None, "cv_auc_std": statistics.pstdev(aucs) if aucs else None,
               "cv_recall_mean": statistics.fmean([r for _, r in cvs]) if cvs else None}
    ml.save_model(model, f"{out}/model", feats, metrics, spark)
    write_table(ml.feature_importance(model, feats, spark), f"{out}/feature_importance")
    data.unpersist()
    return spark.read.parquet(f"{out}/predictions")


def feature_importance(spark: SparkSession, root: str, out_dir: str | None = None, rounds: int = 500):
    """Ranked importances of the extension classifier (trained here if no model is saved)."""
    from cabwise.sources.sinks import path_exists

    out = out_dir or output_dir(spark, root, "extension_classifier")
    if not path_exists(spark, f"{out}/feature_importance/_SUCCESS"):
        extension_classifier(spark, root, out, rounds)
    return spark.read.parquet(f"{out}/feature_importance")


# --- stand-in scores, metrics and dispatch ------------------------------------------------------


def _test_scores(spark, root) -> DataFrame:
    t = rplans.extension_training_frame(spark, root).filter(F.col("split") == "test")
    return t.select(F.col("employee_last_7d_extension_rate").alias("score"), F.col("extended").alias("label"))


def classification_metrics(spark, root):
    return mt.classification_metrics(_test_scores(spark, root))


def roc_curve_auc(spark, root):
    return mt.roc_curve_auc(_test_scores(spark, root))


def encoding_vocabulary(spark, root):
    return ml.vocabulary_table(rplans.extension_training_frame(spark, root), rplans.EXTENSION_CATEGORICAL)


def dispatch_wave_job(spark: SparkSession, root: str, out_dir: str | None = None, female_threshold: float = 0.35, other_threshold: float = 0.50):
    """Riders of the latest roster date get wave 04:30 when their extension
    probability reaches the threshold for their gender, else 03:30.  Writes
    the per-rider waves and the JSON summary; returns the summary."""
    r = inputs.roster(spark, root)
    latest = r.agg(F.max("date").alias("date"))
    day = r.join(F.broadcast(latest), "date", "left_semi")
    prob = series.employee_history_features(r).select("date", "employee_id", F.col("employee_last_7d_extension_rate").alias("prediction_probability"))
    staff = inputs.current(spark, root).select("employee_id", "gender", security_escort().alias("requires_security_escort"))
    rows = day.select("date", "employee_id", "hub").join(prob, ["date", "employee_id"], "left").join(staff, "employee_id", "left")
    rows = rows.withColumn("prediction_missing", F.col("prediction_probability").isNull() | F.isnan("prediction_probability"))
    rows = rows.withColumn("prediction_probability", F.when(F.col("prediction_missing"), F.lit(0.0)).otherwise(F.col("prediction_probability")))
    thr = F.when(F.col("gender").eqNullSafe(F.lit("Female")), F.lit(female_threshold)).otherwise(F.lit(other_threshold))
    rows = rows.withColumn("wave", F.when(F.col("prediction_probability") >= thr, "04:30").otherwise("03:30"))
    out = out_dir or output_dir(spark, root, "dispatch_waves")
    write_table(rows, f"{out}/assignments")
    a = spark.read.parquet(f"{out}/assignments")
    agg = a.groupBy("wave").agg(
        F.count(F.lit(1)).alias("head_count"), F.count_if(F.col("gender") == "Female").alias("_f"),
        F.count_if(F.coalesce("requires_security_escort", F.lit(False))).alias("escorts"), F.count_if("prediction_missing").alias("missing_predictions"),
    )
    waves = spark.createDataFrame([("03:30",), ("04:30",)], "wave string")
    s = waves.join(agg, "wave", "left").na.fill(0, subset=["head_count", "_f", "escorts", "missing_predictions"])
    s = s.select(
        "wave", F.col("head_count").cast("long"), F.when(F.col("head_count") > 0, round_even(F.col("_f") / F.col("head_count"), 4)).alias("female_ratio"),
        F.col("escorts").cast("long"), F.col("missing_predictions").cast("long"), (F.floor(F.col("head_count") / 4) + 1).cast("long").alias("cabs"),
    )
    write_json_row(s, f"{out}/summary")
    return spark.read.schema(s.schema).json(f"{out}/summary")
