"""Model, diagnostic and graph jobs against NumPy closed forms and brute force."""

from __future__ import annotations

import hashlib
import math
from statistics import NormalDist

import numpy as np
import pytest

from marquee.functions.distributions import t_quantile, t_two_sided_p
from marquee.jobs import  modelling
from marquee.plans.modelling import model_frame as plan_model_frame


@pytest.fixture(scope="module")
def data(spark, sf_medium):
    pdf = modelling.make_dataset(spark, sf_medium).toPandas()
    train = pdf[pdf.split == "train"]
    test = pdf[pdf.split == "test"]
    x_tr = np.vstack(train.features.values)
    x_te = np.vstack(test.features.values)
    return {"all": pdf, "train": train, "test": test, "x_tr": x_tr, "y_tr": train.log_members.to_numpy(),
            "x_te": x_te, "y_te": test.log_members.to_numpy(),
            "names": modelling.context(spark, sf_medium).names}


def _design(x):
    return np.column_stack([np.ones(len(x)), x])


def _ridge(x, y, alpha):
    mx, my = x.mean(0), y.mean()
    xc, yc = x - mx, y - my
    w = np.linalg.solve(xc.T @ xc + alpha * np.eye(x.shape[1]), xc.T @ yc)
    return my - mx @ w, w


def _r2_rmse(y, pred):
    sse = float(((y - pred) ** 2).sum())
    return 1 - sse / float(((y - y.mean()) ** 2).sum()), math.sqrt(sse / len(y))


def test_split_is_md5_order(data):
    pdf = data["all"]
    keys = sorted(pdf.anime_id, key=lambda k: hashlib.md5(f"42:{k}".encode()).hexdigest())
    n_test = math.ceil(0.2 * len(keys))
    assert set(pdf[pdf.split == "test"].anime_id) == set(keys[:n_test])


def test_ols_matches_minimum_norm_least_squares(spark, sf_medium, data):
    got = modelling.ols_coefficients(spark, sf_medium).toPandas()
    beta = np.linalg.pinv(_design(data["x_tr"])) @ data["y_tr"]
    assert list(got.term) == ["const", *data["names"]]
    np.testing.assert_allclose(got.coef.to_numpy(), beta, rtol=1e-6, atol=1e-7)


def test_ols_statistics_on_full_rank_design(spark, sf_medium, data):
    x, y = data["x_tr"], data["y_tr"]
    keep = [j for j in range(x.shape[1]) if x[:, j].std() > 0]
    x = x[:, keep]
    if np.linalg.matrix_rank(_design(x)) < x.shape[1] + 1:
        pytest.skip("design still rank-deficient")
    from marquee.operators import linear
    pdf = spark.createDataFrame([(float(v), [float(a) for a in row]) for v, row in zip(y, x)],
                                "y double, f array<double>")
    fit = linear.ols(linear.moments(pdf, "f", "y", x.shape[1]))
    xd = _design(x)
    beta = np.linalg.solve(xd.T @ xd, xd.T @ y)
    resid = y - xd @ beta
    sigma2 = resid @ resid / (len(y) - xd.shape[1])
    se = np.sqrt(sigma2 * np.diag(np.linalg.inv(xd.T @ xd)))
    np.testing.assert_allclose(fit.params(), beta, rtol=1e-6, atol=1e-8)
    np.testing.assert_allclose(np.sqrt(fit.sse / (len(y) - xd.shape[1]) * fit.xtx_inv_diag), se, rtol=1e-6)


def test_distribution_functions():
    assert t_quantile(0.975, 1e6) == pytest.approx(NormalDist().inv_cdf(0.975), rel=1e-5)
    assert t_quantile(0.975, 10) == pytest.approx(2.2281388519649385, rel=1e-9)
    assert t_two_sided_p(2.2281388519649385, 10) == pytest.approx(0.05, rel=1e-9)


def test_ridge_matches_closed_form(spark, sf_medium, data):
    got = modelling.ridge_fit(spark, sf_medium).toPandas()
    b0, w = _ridge(data["x_tr"], data["y_tr"], 10.0)
    np.testing.assert_allclose(got.coef.to_numpy(), np.concatenate([[b0], w]), rtol=1e-6, atol=1e-8)


def test_model_evaluation(spark, sf_medium, data):
    got = {(r.model, r.split): r for r in modelling.model_evaluation(spark, sf_medium).collect()}
    beta = np.linalg.pinv(_design(data["x_tr"])) @ data["y_tr"]
    b0, w = _ridge(data["x_tr"], data["y_tr"], 10.0)
    for model, predict in (("OLS", lambda x: _design(x) @ beta), ("Ridge", lambda x: b0 + x @ w)):
        for split, x, y in (("train", data["x_tr"], data["y_tr"]), ("test", data["x_te"], data["y_te"])):
            r2, rmse = _r2_rmse(y, predict(x))
            assert got[(model, split)].n == len(y)
            assert got[(model, split)].r2 == pytest.approx(r2, rel=1e-6)
            assert got[(model, split)].rmse == pytest.approx(rmse, rel=1e-6)


def test_ridge_alpha_search_matches_brute_force(spark, sf_medium, data):
    folds = modelling.cv_folds(spark, sf_medium).toPandas().set_index("anime_id").fold
    train = data["train"].set_index("anime_id")
    fold = folds.loc[train.index].to_numpy()
    x, y = data["x_tr"], data["y_tr"]
    got = {r.alpha: r for r in modelling.ridge_alpha_search(spark, sf_medium).collect()}
    means = {}
    for alpha in (0.1, 1.0, 10.0, 50.0, 100.0):
        scores = []
        for k in range(5):
            fit, held = fold != k, fold == k
            mu, sd = x[fit].mean(0), x[fit].std(0)
            sd = np.where(sd > 0, sd, 1.0)
            b0, w = _ridge((x[fit] - mu) / sd, y[fit], alpha)
            scores.append(_r2_rmse(y[held], b0 + ((x[held] - mu) / sd) @ w)[0])
        means[alpha] = float(np.mean(scores))
        assert got[alpha].mean_cv_r2 == pytest.approx(means[alpha], rel=1e-6)
    best = max(means, key=lambda a: (means[a], -a))
    assert [a for a, r in got.items() if r.best] == [best]


def test_fold_sizes(spark, sf_medium, data):
    folds = modelling.cv_folds(spark, sf_medium).toPandas()
    n = len(folds)
    sizes = folds.fold.value_counts().sort_index().tolist()
    assert sizes == [n // 5 + (1 if i < n % 5 else 0) for i in range(5)]


def test_vif_matches_regressions(spark, sf_medium, data):
    x = np.vstack(data["all"].features.values)
    got = modelling.feature_vif(spark, sf_medium).toPandas().vif.tolist()
    for j in range(x.shape[1]):
        col = x[:, j]
        if col.std() == 0:
            assert got[j + 1] is None or math.isnan(got[j + 1])
            continue
        others = _design(np.delete(x, j, axis=1))
        fitted = others @ (np.linalg.pinv(others) @ col)
        r2 = 1 - ((col - fitted) ** 2).sum() / ((col - col.mean()) ** 2).sum()
        if r2 < 1 - 1e-9:
            assert got[j + 1] == pytest.approx(1 / (1 - r2), rel=1e-5)


def test_standardization(spark, sf_medium, data):
    got = modelling.standardize_features(spark, sf_medium).toPandas().sort_values("position")
    np.testing.assert_allclose(got["mean"].to_numpy(), data["x_tr"].mean(0), rtol=1e-9, atol=1e-12)
    np.testing.assert_allclose(got["std"].to_numpy(), data["x_tr"].std(0), rtol=1e-7, atol=1e-12)


def test_forest_laws(spark, sf_medium, data):
    pred = modelling.forest_fit(spark, sf_medium).toPandas()
    assert len(pred) == len(data["test"])
    assert pred.prediction.between(data["y_tr"].min(), data["y_tr"].max()).all()
    imp = modelling.forest_importances(spark, sf_medium).toPandas()
    assert imp.importance.sum() == pytest.approx(1.0, abs=1e-9)
    assert (imp.importance >= 0).all()
    assert imp.feature.iloc[0] == "score"


def _min_norm(x, y):
    return np.linalg.lstsq(_design(x), y, rcond=None)[0]


def test_backtest_fits_only_earlier_years(spark, sf_medium, data):
    x, y = np.vstack(data["all"].features.values), data["all"].log_members.to_numpy()
    years = x[:, data["names"].index("year")]
    got = {r.year: r for r in modelling.popularity_backtest(spark, sf_medium).collect()}
    assert set(got) == {int(v) for v in set(years) if (years < v).sum() >= 50}
    for year, r in got.items():
        old, new = years < year, years == year
        pred = _design(x[new]) @ _min_norm(x[old], y[old])
        assert (r.n_train, r.n_test) == (old.sum(), new.sum())
        assert r.rmse == pytest.approx(math.sqrt(np.mean((y[new] - pred) ** 2)), rel=1e-6)
        assert r.mean_predicted == pytest.approx(pred.mean(), rel=1e-6)
        assert (r.r2 is None) == (len(set(y[new])) == 1)


def test_score_prediction_matches_least_squares(spark, sf_medium, data):
    got = modelling.score_prediction(spark, sf_medium).toPandas().set_index("anime_id")
    train = data["train"]
    x = np.vstack(train.features.values)
    score = x[:, 0].copy()
    x[:, 0] = train.log_members
    want = _design(x) @ _min_norm(x, score)
    assert got.loc[train.anime_id].predicted.to_numpy() == pytest.approx(want, rel=1e-6)
    assert (got.split == "unscored").equals(got.score.isna()) and (got.split == "unscored").any()


def test_depth_sweep_chooses_one_depth(spark, sf_medium):
    rows = modelling.forest_depth_sweep(spark, sf_medium, depths=(2, 4)).collect()
    assert [r.max_depth for r in rows] == [2, 4] and sum(r.chosen for r in rows) == 1
    assert 200 <= rows[0].nodes <= rows[1].nodes and rows[0].nodes <= 200 * 7


def test_depth_sweep_scores_the_forest_of_forest_fit(spark, sf_medium, data):
    row = modelling.forest_depth_sweep(spark, sf_medium, depths=(4, 30)).collect()[1]
    pred = modelling.forest_fit(spark, sf_medium).toPandas().set_index("anime_id").prediction
    assert row.test_r2 == pytest.approx(_r2_rmse(data["y_te"], pred.loc[data["test"].anime_id].to_numpy())[0], abs=1e-9)


def _terms(x, y):
    """Estimates, standard errors and p-values by the normal equations; None if they have no single solution."""
    xd = _design(x)
    if np.linalg.matrix_rank(xd) < xd.shape[1]:
        return None
    inverse = np.linalg.inv(xd.T @ xd)
    beta = inverse @ xd.T @ y
    df = len(y) - xd.shape[1]
    se = np.sqrt(((y - xd @ beta) ** 2).sum() / df * np.diag(inverse))
    return beta, se, np.array([t_two_sided_p(t, df) for t in beta / se])


def test_refined_fit_drops_weak_terms(spark, sf_medium, data):
    got = modelling.ols_refined_fit(spark, sf_medium).toPandas().set_index("term")
    x, y, names = data["x_tr"], data["y_tr"], data["names"]
    first = _terms(x, y)
    keep = [j for j in range(len(names)) if first is None or first[2][j + 1] <= 0.05]
    assert list(got.index[got.kept]) == ["const", *[names[j] for j in keep]]
    assert got[~got.kept][["coef", "std_err", "p_value"]].isna().all(axis=None)
    refit = _terms(x[:, keep], y)
    if refit is None:
        np.testing.assert_allclose(got.coef[got.kept], _min_norm(x[:, keep], y), rtol=1e-5, atol=1e-7)
    else:
        for column, want in zip(("coef", "std_err", "p_value"), refit):
            np.testing.assert_allclose(got[column][got.kept].astype(float), want, rtol=1e-5, atol=1e-9)


def test_compared_models_are_scored_on_their_predictions(spark, sf_medium, data):
    """The three tables of model scores agree with least squares, ridge and the forest's own predictions."""
    x, y, xt, yt = (data[k] for k in ("x_tr", "y_tr", "x_te", "y_te"))
    order = data["test"].anime_id.to_list()
    alpha = modelling.ridge_alpha_search(spark, sf_medium).where("best").first().alpha
    mean, scale = x.mean(0), np.where(x.std(0) > 0, x.std(0), 1.0)
    b0, w = _ridge((x - mean) / scale, y, alpha)
    plain0, plain = _ridge(x, y, 10.0)
    forest = modelling.forest_fit(spark, sf_medium).toPandas().set_index("anime_id").prediction.loc[order].to_numpy()
    want = {"OLS": _design(xt) @ _min_norm(x, y), "Ridge": b0 + (xt - mean) / scale @ w, "RandomForest": forest}

    points = modelling.actual_vs_predicted(spark, sf_medium).toPandas()
    assert len(points) == 3 * len(order)
    for model, rows in points.groupby("model"):
        rows = rows.set_index("anime_id").loc[order]
        np.testing.assert_allclose(rows.actual, yt)
        np.testing.assert_allclose(rows.predicted, want[model], rtol=1e-6)

    compared = modelling.model_comparison(spark, sf_medium).collect()
    assert [r.Test_R2 for r in compared] == sorted((r.Test_R2 for r in compared), reverse=True)
    assert {r.Model for r in compared} == set(want)
    for r in compared:
        np.testing.assert_allclose((r.Test_R2, r.Test_RMSE), _r2_rmse(yt, want[r.Model]), atol=5.1e-5)

    trained = {r.model: (r.test_r2, r.test_rmse) for r in modelling.train_models(spark, sf_medium).collect()}
    want["Ridge"] = plain0 + xt @ plain
    assert set(trained) == set(want)
    for model, scores in trained.items():
        np.testing.assert_allclose(scores, _r2_rmse(yt, want[model]), rtol=1e-6)


def test_a_type_column_without_levels_is_refused(spark):
    rows = spark.range(1, 1200).selectExpr("id AS anime_id", "concat('t', id) AS type", "DATE'2001-01-01' AS start_date",
                                           "5L AS members", "7.0D AS score")
    with pytest.raises(ValueError, match="title types"):
        plan_model_frame(rows)
