"""Model jobs: model frame, split, saved dataset, OLS, ridge, forest and diagnostics.

``ModelContext`` saves the dataset once per catalogue (a written table under the
shared folder cuts the lineage back to the raw exports) and caches the moments
and fits that several jobs share. Only model-sized values (moments,
coefficients, level lists, bucket counts) are collected; every per-row result
is a DataFrame computed by Spark.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.distributions import (
    chi2_2df_upper_tail, f_upper_tail, kurtosistest_z, normal_quantile_col, skewtest_z,
    t_quantile, t_two_sided_p,
)
from marquee.jobs.reporting import build_feature_table
from marquee.operators import forest, linear
from marquee.operators.ordering import HEAVY_VALUE_SALT, global_positions
from marquee.plans import modelling as mp
from marquee.plans.catalogue import catalogue, export_state
from marquee.session import ensure_checkpoint_dir, scratch_path

RIDGE_ALPHA = 10.0
RIDGE_GRID = (0.1, 1.0, 10.0, 50.0, 100.0)
CV_FOLDS = 5
FOREST_TREES = 200
FOREST_MIN_LEAF = 1
FOREST_MAX_DEPTH = 30
FOREST_SEED = 42


class ModelContext:
    def __init__(self, spark: SparkSession, raw_dir: str):
        self.spark = spark
        self.raw_dir = raw_dir
        self._forests: dict[tuple, forest.Forest] = {}

    # ------------------------------------------------------------ data
    @cached_property
    def model_frame(self) -> mp.ModelFrame:
        return mp.model_frame(build_feature_table(self.spark, self.raw_dir))

    @cached_property
    def dataset_path(self) -> str:
        ensure_checkpoint_dir(self.spark)
        mf = self.model_frame
        path = scratch_path(self.spark, "model-dataset")
        return mp.write_dataset(self.spark, mp.dataset(mf), mf.feature_names, path)

    @cached_property
    def _saved(self) -> tuple[DataFrame, list[str]]:
        return mp.read_dataset(self.spark, self.dataset_path)

    @property
    def data(self) -> DataFrame:
        return self._saved[0]

    @property
    def names(self) -> list[str]:
        return self._saved[1]

    @property
    def k(self) -> int:
        return len(self.names)

    def split(self, name: str) -> DataFrame:
        return self.data.where(F.col("split") == name)

    @cached_property
    def n_test(self) -> int:
        return self.split("test").count()

    # ------------------------------------------------------------ moments and fits
    @cached_property
    def train_moments(self) -> linear.Moments:
        return linear.moments(self.split("train"), "features", "log_members", self.k)

    @cached_property
    def all_moments(self) -> linear.Moments:
        return linear.moments(self.data, "features", "log_members", self.k)

    @cached_property
    def ols(self) -> linear.LinearFit:
        return linear.ols(self.train_moments)

    @cached_property
    def ridge(self) -> tuple[float, np.ndarray]:
        return linear.ridge(self.train_moments, RIDGE_ALPHA)

    @cached_property
    def train_std(self) -> np.ndarray:
        return self.train_moments.population_std()

    @cached_property
    def folds(self) -> DataFrame:
        return mp.assign_folds(self.split("train"), self.n_test, CV_FOLDS)

    @cached_property
    def ridge_search(self) -> list[tuple[float, float, bool]]:
        per_fold = linear.grouped_moments(self.folds, "features", "log_members", self.k, "fold")
        total = None
        for m in per_fold.values():
            total = m if total is None else total + m
        scores = []
        for alpha in RIDGE_GRID:
            r2s = []
            for fold in sorted(per_fold):
                held = per_fold[fold]
                fit_on = total - held
                std = fit_on.population_std()
                scale = np.where(std > 0, std, 1.0)
                b0, w = linear.ridge(fit_on, alpha, scale)
                sst = linear.sst_of(held)
                r2s.append(1.0 - linear.sse_of(held, b0, w) / sst if sst > 0 else float("nan"))
            scores.append((alpha, float(np.mean(r2s))))
        best = max(scores, key=lambda t: (t[1], -t[0]))[0]
        return [(a, s, a == best) for a, s in scores]

    @cached_property
    def ridge_refit(self) -> tuple[float, np.ndarray]:
        best = next(a for a, _, b in self.ridge_search if b)
        scale = np.where(self.train_std > 0, self.train_std, 1.0)
        return linear.ridge(self.train_moments, best, scale)

    def forest(self, trees: int = FOREST_TREES, min_leaf: int = FOREST_MIN_LEAF,
               depths: Sequence[int] = (FOREST_MAX_DEPTH,), scored: Sequence[str] = ("test",)) -> forest.Forest:
        """The fitted forest of these settings, with predictions for the splits ``scored``
        at each maximum depth."""
        settings = (trees, min_leaf, tuple(depths), tuple(scored))
        if settings not in self._forests:
            rows = self.data.select(F.col("anime_id").alias("id"), F.col("log_members").alias("label"), "features",
                                    (F.col("split") == "train").alias("trains"), F.col("split").isin(*scored).alias("scored"))
            self._forests[settings] = forest.fit(rows, trees, depths, min_leaf, FOREST_SEED)
        return self._forests[settings]

    def forest_predictions(self, split: str = "test", max_depth: int = FOREST_MAX_DEPTH, **settings) -> DataFrame:
        settings = {"depths": (max_depth,), **settings}
        found = self.forest(**settings).predictions
        return self.split(split).select("anime_id", "log_members").join(
            found.select(F.col("id").alias("anime_id"), F.col("predictions")[settings["depths"].index(max_depth)].alias("prediction")), "anime_id")

    def linear_predictions(self, split: str, intercept: float, coef: np.ndarray) -> DataFrame:
        rows = self.split(split).select("anime_id", "log_members", "features", "split_pos")
        return linear.predict(rows, "features", intercept, coef)

    @cached_property
    def residuals(self) -> DataFrame:
        fit = self.ols
        scored = self.linear_predictions("train", fit.intercept, fit.coef)
        return scored.select("anime_id", "split_pos", F.col("prediction").alias("fitted"),
                             (F.col("log_members") - F.col("prediction")).alias("residual"))


_CONTEXTS: dict[tuple, ModelContext] = {}


def context(spark: SparkSession, raw_dir: str) -> ModelContext:
    key = export_state(spark, raw_dir)
    if key not in _CONTEXTS:
        _CONTEXTS[key] = ModelContext(spark, raw_dir)
    return _CONTEXTS[key]


def _score(pred: DataFrame, label: str = "log_members", prediction: str = "prediction") -> tuple[int, float, float]:
    """n, R^2 around the rows' own mean, RMSE (one aggregate over the scored rows)."""
    err = F.col(label) - F.col(prediction)
    row = pred.agg(F.count(F.lit(1)).alias("n"), F.sum(err * err).alias("sse"),
                   F.var_pop(label).alias("v")).first()
    n, sse, v = row["n"], row["sse"] or 0.0, row["v"] or 0.0
    sst = v * n
    r2 = 1.0 - sse / sst if sst > 0 else None
    return n, r2, math.sqrt(sse / n) if n else None


def _nan_to_none(x):
    return None if x is None or (isinstance(x, float) and (math.isnan(x) or math.isinf(x))) else float(x)


# ------------------------------------------------------------------ data jobs
def model_frame(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Numeric model frame: anime_id, log_members and the ordered feature array, whose
    names are written below the shared folder."""
    mf = context(spark, raw_dir).model_frame
    mp.write_feature_names(spark, mf.feature_names, scratch_path(spark, "model-frame"))
    return mf.frame


def train_test_split(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Deterministic 80/20 split by the MD5 of "42:<anime_id>"."""
    return mp.split_assignment(context(spark, raw_dir).model_frame.frame).select("anime_id", "split")


def make_dataset(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Saved splits, reread: anime_id, split, log_members, features."""
    return context(spark, raw_dir).data.select("anime_id", "split", "log_members", "features")


def standardize_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Training mean, population std and scale of each feature position."""
    ctx = context(spark, raw_dir)
    rows = mp.standardization(ctx.train_moments.mean_x, ctx.train_std)
    return spark.createDataFrame(rows, "position int, mean double, std double, scale double")


def cv_folds(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Five contiguous folds of the training rows in split order."""
    return context(spark, raw_dir).folds.select("anime_id", "fold")


# ------------------------------------------------------------------ OLS
def ols_coefficients(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimate, standard error, t, p and 95% interval of each OLS term."""
    ctx = context(spark, raw_dir)
    return spark.createDataFrame(_coefficient_rows(ctx.ols, ["const", *ctx.names]),
                                 "term string, coef double, std_err double, t_value double, p_value double, "
                                 "ci_low double, ci_high double")


def _coefficient_rows(fit: linear.LinearFit, terms: list[str]) -> list[tuple]:
    params = fit.params()
    df_resid = fit.n - fit.k_terms
    rows = []
    if not fit.full_rank or df_resid <= 0:
        return [(t, float(p), None, None, None, None, None) for t, p in zip(terms, params)]
    sigma2 = fit.sse / df_resid
    tq = t_quantile(0.975, df_resid)
    for term, coef, d in zip(terms, params, fit.xtx_inv_diag):
        se = math.sqrt(sigma2 * d) if d > 0 else float("nan")
        t = coef / se if se > 0 else float("nan")
        rows.append((term, float(coef), _nan_to_none(se), _nan_to_none(t),
                     _nan_to_none(t_two_sided_p(t, df_resid)),
                     _nan_to_none(coef - tq * se), _nan_to_none(coef + tq * se)))
    return rows


def ols_fit_statistics(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sizes, R^2, adjusted R^2, F test, log-likelihood, AIC, BIC, condition number."""
    fit = context(spark, raw_dir).ols
    n, k = fit.n, fit.k_terms
    df_model, df_resid = k - 1, n - k
    r2 = 1.0 - fit.sse / fit.sst if fit.sst > 0 else float("nan")
    adj = 1.0 - (1.0 - r2) * (n - 1) / df_resid if df_resid > 0 else float("nan")
    f = (r2 / df_model) / ((1.0 - r2) / df_resid) if df_model > 0 and df_resid > 0 and r2 < 1 else float("nan")
    ll = -n / 2.0 * (math.log(2 * math.pi * fit.sse / n) + 1) if fit.sse > 0 else float("inf")
    eig = fit.xtx_eigen
    cond = math.sqrt(eig.max() / eig.min()) if eig is not None and eig.min() > 0 else float("inf")
    row = (int(n), int(df_model), int(df_resid), _nan_to_none(r2), _nan_to_none(adj), _nan_to_none(f),
           _nan_to_none(f_upper_tail(f, df_model, df_resid)), _nan_to_none(ll),
           _nan_to_none(2 * k - 2 * ll), _nan_to_none(k * math.log(n) - 2 * ll), _nan_to_none(cond))
    return spark.createDataFrame([row], "n bigint, df_model int, df_resid bigint, r2 double, adj_r2 double, "
                                        "f_stat double, f_pvalue double, log_likelihood double, aic double, "
                                        "bic double, cond_number double")


def ols_residuals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fitted value and residual of every training row."""
    return context(spark, raw_dir).residuals.select("anime_id", "fitted", "residual")


def ols_residual_tests(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Skew, kurtosis, Jarque-Bera, omnibus and Durbin-Watson of the training residuals."""
    res = context(spark, raw_dir).residuals
    row = res.agg(F.count(F.lit(1)).alias("n"), F.skewness("residual").alias("skew"),
                  F.kurtosis("residual").alias("exkurt"), F.sum(F.col("residual") ** 2).alias("ss")).first()
    n, skew, kurt = row["n"], row["skew"], row["exkurt"] + 3.0
    jb = n / 6.0 * (skew ** 2 + (kurt - 3.0) ** 2 / 4.0)
    omni = skewtest_z(skew, n) ** 2 + kurtosistest_z(kurt, n) ** 2
    # Successive differences in split order: pair each row with the next position.
    nxt = res.select((F.col("split_pos") - 1).alias("split_pos"), F.col("residual").alias("_next"))
    diff = res.join(nxt, "split_pos").agg(F.sum((F.col("_next") - F.col("residual")) ** 2)).first()[0] or 0.0
    dw = diff / row["ss"] if row["ss"] else None
    out = (float(skew), float(kurt), float(jb), chi2_2df_upper_tail(jb), _nan_to_none(omni),
           _nan_to_none(chi2_2df_upper_tail(omni)), dw)
    return spark.createDataFrame([out], "skew double, kurtosis double, jarque_bera double, jb_pvalue double, "
                                        "omnibus double, omnibus_pvalue double, durbin_watson double")


def feature_vif(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Variance inflation factor of every term on all model-frame rows."""
    ctx = context(spark, raw_dir)
    values = linear.vif(ctx.all_moments)
    return spark.createDataFrame(list(zip(["const", *ctx.names], values)), "term string, vif double")


def ols_refined_fit(spark: SparkSession, raw_dir: str, threshold: float = 0.05) -> DataFrame:
    """Drop terms with p above ``threshold`` (never the intercept) and refit on the same rows."""
    ctx = context(spark, raw_dir)
    terms = ["const", *ctx.names]
    first = _coefficient_rows(ctx.ols, terms)
    # A term is dropped only when its p-value is known and above the threshold.
    keep = [i for i in range(ctx.k) if not (first[i + 1][4] is not None and first[i + 1][4] > threshold)]
    m = ctx.train_moments
    sub = linear.Moments(m.n, m.sx[keep], m.sy, m.sxx[np.ix_(keep, keep)], m.sxy[keep], m.syy,
                         m.shift_x[keep], m.shift_y)
    refit_rows = _coefficient_rows(linear.ols(sub), ["const", *[ctx.names[i] for i in keep]])
    by_term = {r[0]: r for r in refit_rows}
    rows = []
    for term in terms:
        r = by_term.get(term)
        rows.append((term, r is not None, r[1] if r else None, r[2] if r else None, r[4] if r else None))
    return spark.createDataFrame(rows, "term string, kept boolean, coef double, std_err double, p_value double")


def residual_qq_points(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sorted training residuals against standard normal quantiles at i / (n + 1)."""
    res = context(spark, raw_dir).residuals.select("anime_id", "residual")
    n = res.count()
    ranked = global_positions(res, ["residual", "anime_id"], F.col("residual"), pos_col="i",
                              tiebreak=["anime_id"], salt=HEAVY_VALUE_SALT)
    return ranked.select("i", normal_quantile_col(F.col("i") / F.lit(float(n + 1))).alias("theoretical"),
                         F.col("residual").alias("sample"))


# ------------------------------------------------------------------ ridge
def ridge_fit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ridge with alpha 10 on unscaled features, intercept free."""
    ctx = context(spark, raw_dir)
    b0, w = ctx.ridge
    return spark.createDataFrame(list(zip(["const", *ctx.names], [b0, *map(float, w)])), "term string, coef double")


def ridge_alpha_search(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean five-fold validation R^2 of each ridge penalty on standardised features. The
    best penalty is refitted on all training rows; its scores on the test rows are
    written as a header CSV (below the shared folder unless ``out_dir`` is given)."""
    ctx = context(spark, raw_dir)
    best = next(a for a, _, b in ctx.ridge_search if b)
    _write_scores(spark, f"ridge alpha {best:g}", ctx.linear_predictions("test", *ctx.ridge_refit), "log_members",
                  out_dir or scratch_path(spark, "ridge-refit"))
    return spark.createDataFrame(ctx.ridge_search, "alpha double, mean_cv_r2 double, best boolean")


def _write_scores(spark: SparkSession, model: str, scored: DataFrame, label: str, path: str) -> None:
    spark.createDataFrame([(model, *_score(scored, label))], "model string, n bigint, test_r2 double, test_rmse double") \
        .coalesce(1).write.mode("overwrite").option("header", True).csv(path)


# ------------------------------------------------------------------ uses of the linear model
def popularity_backtest(spark: SparkSession, raw_dir: str, min_train: int = 50) -> DataFrame:
    """For each start year, how well least squares fitted on all earlier years predicts
    that year's titles. One aggregate gives the moments of every year; the fits and
    their errors follow from those."""
    mf = context(spark, raw_dir).model_frame
    rows = mf.frame.withColumn("year", F.col("features")[mf.feature_names.index("year")].cast("int"))
    per_year = linear.grouped_moments(rows, "features", "log_members", len(mf.feature_names), "year")
    earlier, out = None, []
    for year in sorted(per_year):
        held = per_year[year]
        if earlier is not None and earlier.n >= min_train:
            fit = linear.ols(earlier)
            sse, sst = linear.sse_of(held, fit.intercept, fit.coef), linear.sst_of(held)
            varies = sst > 1e-12 * held.n * max(held.mean_y ** 2, 1.0)
            out.append((year, int(earlier.n), int(held.n), 1.0 - sse / sst if varies else None,
                        math.sqrt(sse / held.n), float(held.mean_y), float(fit.intercept + fit.coef @ held.mean_x)))
        earlier = held if earlier is None else earlier + held
    return spark.createDataFrame(out, "year int, n_train bigint, n_test bigint, r2 double, rmse double, "
                                      "mean_actual double, mean_predicted double")


def score_prediction(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predict the score of every dated title, scored or not, from its popularity and
    production features. R^2 and RMSE on the test titles are written as a header CSV
    (below the shared folder unless ``out_dir`` is given)."""
    ctx = context(spark, raw_dir)
    rows = mp.score_frame(build_feature_table(spark, raw_dir), ctx.names).join(
        ctx.data.select("anime_id", "split"), "anime_id", "left")
    fit = linear.ols(linear.moments(rows.where(F.col("split") == "train"), "features", "score", ctx.k))
    scored = linear.predict(rows, "features", fit.intercept, fit.coef)
    _write_scores(spark, "score", scored.where(F.col("split") == "test"), "score",
                  out_dir or scratch_path(spark, "score-prediction"))
    return scored.select("anime_id", F.coalesce("split", F.lit("unscored")).alias("split"), "score",
                         F.col("prediction").alias("predicted"))


# Products of two features each, in the order in which they are appended to the features.
INTERACTIONS = {"score_squared": ("score", "score"), "score_producers": ("score", "producer_count"),
                "score_year": ("score", "year"), "producers_year": ("producer_count", "year")}


def popularity_interactions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """What products of features add to the linear model: R^2 of each extended model and
    an F test against the model without them. All models are solved from one set of
    moments per split, which hold every product."""
    ctx = context(spark, raw_dir)
    place = ctx.names.index
    products = F.array(*[F.col("features")[place(a)] * F.col("features")[place(b)] for a, b in INTERACTIONS.values()])
    wide = {split: linear.moments(ctx.split(split).withColumn("features", F.concat("features", products)), "features", "log_members",
                                  ctx.k + len(INTERACTIONS)) for split in ("train", "test")}
    models = {name: [ctx.k + i] for i, name in enumerate(INTERACTIONS)} | {"all": list(range(ctx.k, ctx.k + len(INTERACTIONS)))}
    own = list(range(ctx.k))
    base = linear.of_columns(wide["train"], own)
    base_sse, base_rank = linear.ols(base).sse, linear.rank(base)
    rows = []
    for name, extra in models.items():
        train, test = (linear.of_columns(wide[split], own + extra) for split in ("train", "test"))
        fit, terms = linear.ols(train), linear.rank(train)
        added, free = terms - base_rank, int(train.n) - terms
        f = p = None
        if added and free and fit.sse > 0:
            f = max(base_sse - fit.sse, 0.0) / added / (fit.sse / free)
            p = f_upper_tail(f, added, free)
            p = 0.0 if p < 1e-12 else p
        r2 = [1.0 - linear.sse_of(m, fit.intercept, fit.coef) / linear.sst_of(m) if linear.sst_of(m) > 0 else None for m in (train, test)]
        rows.append((name, added, *r2, f, p))
    return spark.createDataFrame(rows, "model string, added int, train_r2 double, test_r2 double, f_value double, p_value double")


def prerelease_forecast(spark: SparkSession, raw_dir: str, cutoff: str = "2020-01-01", out_dir: str | None = None) -> DataFrame:
    """Predict the popularity of titles from what is known before their release, their
    studios' earlier titles included; fitted on titles that start before ``cutoff``.
    R^2 and RMSE over the later ones are written as a header CSV (below the shared
    folder unless ``out_dir`` is given)."""
    ctx, cat = context(spark, raw_dir), catalogue(spark, raw_dir)
    frame = mp.dated(build_feature_table(spark, raw_dir))
    frame = frame.join(mp.earlier_record(frame, cat.company_links), "anime_id", "left").withColumn("has_record", F.col("earlier_titles") > 0)
    names = ["genre_count", "producer_count", "studio_count", "voice_actor_count", "year",
             *[n for n in ctx.names if n.startswith("type_")], "studio_record", "has_record"]
    rows = frame.select("anime_id", (F.col("start_date") >= F.lit(cutoff).cast("date")).alias("is_new"),
                        F.coalesce("earlier_titles", F.lit(0)).cast("long").alias("earlier_titles"), "studio_record", "log_members", mp.feature_array(names))
    fit = linear.ols(linear.moments(rows.where("NOT is_new"), "features", "log_members", len(names)))
    scored = linear.predict(rows, "features", fit.intercept, fit.coef)
    _write_scores(spark, "prerelease", scored.where("is_new"), "log_members", out_dir or scratch_path(spark, "prerelease-forecast"))
    return scored.select("anime_id", "is_new", "earlier_titles", "studio_record", "log_members", F.col("prediction").alias("predicted"))


def studio_popularity_lift(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Studios by how much more popular their titles are than the features of those titles predict."""
    ctx, cat = context(spark, raw_dir), catalogue(spark, raw_dir)
    fitted = linear.predict(ctx.data, "features", ctx.ols.intercept, ctx.ols.coef)
    credits = cat.company_links.where(F.lower("role") == "studio").select("anime_id", "company_id").distinct()
    per_studio = credits.join(fitted, "anime_id").groupBy("company_id").agg(
        F.count(F.lit(1)).alias("titles"), F.avg("log_members").alias("mean_actual"),
        F.avg("prediction").alias("mean_predicted"))
    return (per_studio.join(cat.company.select("company_id", "name"), "company_id", "left")
            .select("company_id", "name", "titles", "mean_actual", "mean_predicted")
            .orderBy((F.col("mean_actual") - F.col("mean_predicted")).desc(), "company_id"))


# ------------------------------------------------------------------ forest
def forest_fit(spark: SparkSession, raw_dir: str, trees: int = FOREST_TREES, min_leaf: int = FOREST_MIN_LEAF,
               max_depth: int = FOREST_MAX_DEPTH) -> DataFrame:
    """Random forest predictions for the test rows. Fewer levels (``max_depth``) or larger
    leaves bound the size of the trees on large catalogues."""
    scored = context(spark, raw_dir).forest_predictions("test", trees=trees, min_leaf=min_leaf, max_depth=max_depth)
    return scored.select("anime_id", "prediction")


def forest_depth_sweep(spark: SparkSession, raw_dir: str, depths: Sequence[int] = (2, 4, 8, 16, 30),
                       tolerance: float = 0.01) -> DataFrame:
    """Size and R^2 of the forest per maximum depth; ``chosen`` is the smallest depth whose
    test R^2 is within ``tolerance`` of the best, to bound training cost. The trees are
    grown once: cut off at a depth, they are those grown to that depth."""
    ctx = context(spark, raw_dir)
    settings = {"depths": tuple(sorted(depths)), "scored": ("train", "test")}
    rows = []
    for depth in settings["depths"]:
        scores = [_score(ctx.forest_predictions(split, depth, **settings))[1] for split in ("train", "test")]
        rows.append((depth, ctx.forest(**settings).nodes[depth], *scores))
    best = max((r[3] for r in rows if r[3] is not None), default=None)
    chosen = next(r[0] for r in rows if best is None or (r[3] is not None and r[3] >= best - tolerance))
    return spark.createDataFrame([(*r, r[0] == chosen) for r in rows],
                                 "max_depth int, nodes bigint, train_r2 double, test_r2 double, chosen boolean")


def forest_importance_rows(ctx: ModelContext) -> list[tuple[str, float]]:
    return sorted(zip(ctx.names, map(float, ctx.forest().importances)), key=lambda t: (-t[1], t[0]))


def forest_importances(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Impurity importances of the forest, highest first, also written as a
    header CSV (below the shared folder unless ``out_dir`` is given)."""
    rows = forest_importance_rows(context(spark, raw_dir))
    table = spark.createDataFrame(rows, "feature string, importance double").orderBy(
        F.col("importance").desc(), F.col("feature"))
    table.coalesce(1).write.mode("overwrite").option("header", True).csv(
        out_dir or scratch_path(spark, "feature-importances"))
    return table


# ------------------------------------------------------------------ evaluation
def model_evaluation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Train and test R^2 and RMSE of OLS and unscaled ridge."""
    ctx = context(spark, raw_dir)
    rows = []
    for model, (b0, w) in (("OLS", (ctx.ols.intercept, ctx.ols.coef)), ("Ridge", ctx.ridge)):
        for split in ("train", "test"):
            n, r2, rmse = _score(ctx.linear_predictions(split, b0, w))
            rows.append((model, split, n, r2, rmse))
    return spark.createDataFrame(rows, "model string, split string, n bigint, r2 double, rmse double")


def _test_scores(ctx: ModelContext, ridge: tuple[float, np.ndarray]) -> list[tuple[str, float, float]]:
    out = []
    for model, (b0, w) in (("OLS", (ctx.ols.intercept, ctx.ols.coef)), ("Ridge", ridge)):
        _, r2, rmse = _score(ctx.linear_predictions("test", b0, w))
        out.append((model, r2, rmse))
    _, r2, rmse = _score(ctx.forest_predictions("test"))
    out.append(("RandomForest", r2, rmse))
    return out


def _round_half_up(x: float, places: int = 4) -> float:
    from decimal import ROUND_HALF_UP, Decimal
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def model_comparison(spark: SparkSession, raw_dir: str) -> DataFrame:
    """OLS, best-alpha ridge and forest on the test rows, best R^2 first, rounded."""
    ctx = context(spark, raw_dir)
    rows = [(m, _round_half_up(r2), _round_half_up(rmse)) for m, r2, rmse in _test_scores(ctx, ctx.ridge_refit)]
    return spark.createDataFrame(rows, "Model string, Test_R2 double, Test_RMSE double").orderBy(
        F.col("Test_R2").desc(), F.col("Model"))


def actual_vs_predicted(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Actual and predicted log members of every test row for each model."""
    ctx = context(spark, raw_dir)
    parts = []
    for model, (b0, w) in (("OLS", (ctx.ols.intercept, ctx.ols.coef)), ("Ridge", ctx.ridge_refit)):
        p = ctx.linear_predictions("test", b0, w)
        parts.append(p.select(F.lit(model).alias("model"), "anime_id", F.col("log_members").alias("actual"),
                              F.col("prediction").alias("predicted")))
    f = ctx.forest_predictions("test")
    parts.append(f.select(F.lit("RandomForest").alias("model"), "anime_id", F.col("log_members").alias("actual"),
                          F.col("prediction").alias("predicted")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def train_models(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit OLS, unscaled ridge (alpha 10) and the forest on the saved training
    split; write the OLS summary and the forest importances (header CSV); return
    test R^2 and RMSE per model."""
    ctx = context(spark, raw_dir)
    out_dir = out_dir or scratch_path(spark, "train-models")
    ols_coefficients(spark, raw_dir).coalesce(1).write.mode("overwrite").option("header", True).csv(
        f"{out_dir}/ols_summary/coefficients")
    ols_fit_statistics(spark, raw_dir).coalesce(1).write.mode("overwrite").option("header", True).csv(
        f"{out_dir}/ols_summary/fit_statistics")
    forest_importances(spark, raw_dir, f"{out_dir}/feature_importances")
    rows = _test_scores(ctx, ctx.ridge)
    return spark.createDataFrame(rows, "model string, test_r2 double, test_rmse double")
