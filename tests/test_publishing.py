"""Nested title documents, CSV profiles, interactions and forecasts against plain computations."""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict

import numpy as np

from marquee.jobs import modelling
from marquee.jobs.reporting import build_feature_table, title_documents
from marquee.plans.catalogue import catalogue


def test_documents_hold_every_link_in_order(spark, odd_dir):
    cat = catalogue(spark, odd_dir)
    rows = lambda df: [r.asDict() for r in df.collect()]
    name_of = [{r[k]: r["name"] for r in rows(df)} for df, k in
               ((cat.company, "company_id"), (cat.character_entity, "character_id"), (cat.voice_actor, "person_id"))]
    genres, companies, cast, voices = (defaultdict(list) for _ in range(4))
    for r in rows(cat.genre_links):
        genres[r["anime_id"]].append(r["genre_name"])
    for r in rows(cat.company_links):
        companies[r["anime_id"]].append((r["company_id"], r["role"], name_of[0].get(r["company_id"])))
    for r in rows(cat.voice_links):
        voices[r["anime_id"], r["character_id"]].append((r["person_id"], r["language"], name_of[2].get(r["person_id"])))
    for r in rows(cat.character_links):
        cast[r["anime_id"]].append((r["character_id"], name_of[1].get(r["character_id"]), r["role"]))
    docs = title_documents(spark, odd_dir).collect()
    titles = {r.anime_id: r for r in cat.titles.collect()}
    assert len(docs) == len(titles)
    for d in docs:
        assert tuple(d[:len(cat.titles.columns)]) == tuple(titles[d.anime_id])
        assert d.genres == sorted(genres[d.anime_id])
        assert [(c.company_id, c.role, c.name) for c in d.companies] == sorted(companies[d.anime_id], key=lambda c: c[:2])
        assert [(c.character_id, c.name, c.role) for c in d.characters] == sorted(cast[d.anime_id], key=lambda c: c[0])
        for c in d.characters:
            assert [(v.person_id, v.language, v.name) for v in c.voices] == sorted(voices[d.anime_id, c.character_id], key=lambda v: v[:2])


def lstsq(x, y):
    design = np.column_stack([np.ones(len(x)), x])
    scale = np.linalg.norm(design, axis=0)
    scale[scale == 0] = 1
    coef, _, rank, _ = np.linalg.lstsq(design / scale, y, rcond=1e-9)
    return lambda z: np.column_stack([np.ones(len(z)), z]) @ (coef / scale), rank


def test_interactions_match_plain_least_squares(spark, sf_medium):
    ctx = modelling.context(spark, sf_medium)
    data = ctx.data.toPandas()
    x, y = {}, {}
    for split, rows in data.groupby("split"):
        x[split], y[split] = np.array(rows["features"].tolist()), rows["log_members"].to_numpy()
    at = ctx.names.index
    # The origin of years changes no fitted value, so count them from 2000 here.
    value = lambda split, name: x[split][:, at(name)] - (2000 if name == "year" else 0)
    products = {s: [value(s, a) * value(s, b) for a, b in modelling.INTERACTIONS.values()] for s in x}
    base, base_rank = lstsq(x["train"], y["train"])
    base_sse = ((y["train"] - base(x["train"])) ** 2).sum()
    for i, r in enumerate(modelling.popularity_interactions(spark, sf_medium).collect()):
        extra = range(4) if r.model == "all" else [i]
        wide = {s: np.column_stack([x[s], *[products[s][k] for k in extra]]) for s in x}
        fit, rank = lstsq(wide["train"], y["train"])
        error = {s: ((y[s] - fit(wide[s])) ** 2).sum() for s in x}
        for split, got in (("train", r.train_r2), ("test", r.test_r2)):
            assert np.isclose(got, 1 - error[split] / ((y[split] - y[split].mean()) ** 2).sum(), rtol=1e-6)
        assert r.added == rank - base_rank
        assert np.isclose(r.f_value, (base_sse - error["train"]) / r.added / (error["train"] / (len(y["train"]) - rank)), rtol=1e-5)


def test_forecast_records_match_all_pairs(spark, sf_small):
    out = tempfile.mkdtemp(prefix="forecast-")
    got = modelling.prerelease_forecast(spark, sf_small, out_dir=os.path.join(out, "scores")).toPandas().set_index("anime_id")
    titles = {r.anime_id: r for r in build_feature_table(spark, sf_small).collect() if r.members is not None and r.start_date and r.type}
    links = {(r.company_id, r.anime_id) for r in catalogue(spark, sf_small).company_links.collect() if r.role.lower() == "studio"}
    assert set(got.index) == set(titles)
    for i, t in titles.items():
        own = {c for c, a in links if a == i}
        earlier = [np.log1p(titles[a].members) for c, a in links if c in own and a in titles and titles[a].start_date < t.start_date]
        assert got.loc[i, "earlier_titles"] == len(earlier)
        assert np.isclose(got.loc[i, "studio_record"], np.mean(earlier)) if earlier else np.isnan(got.loc[i, "studio_record"])
    old = got[~got["is_new"]]
    # Residuals of a fit with an intercept add up to zero.
    assert len(old) < len(got) and abs((old["log_members"] - old["predicted"]).sum()) < 1e-6
    assert spark.read.option("header", True).csv(f"{out}/scores").columns == ["model", "n", "test_r2", "test_rmse"]


def test_fit_statistics_match_a_plain_fit(spark, sf_medium):
    ctx = modelling.context(spark, sf_medium)
    rows = ctx.split("train").toPandas()
    x = np.column_stack([np.ones(len(rows)), np.array(rows["features"].tolist())])
    y = rows["log_members"].to_numpy()
    (n, k), fitted = x.shape, x @ np.linalg.lstsq(x, y, rcond=None)[0]
    r2 = 1 - ((y - fitted) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    # The likelihood of normal errors, summed over the rows.
    variance = ((y - fitted) ** 2).mean()
    likelihood = (-((y - fitted) ** 2) / (2 * variance) - 0.5 * np.log(2 * np.pi * variance)).sum()
    got = modelling.ols_fit_statistics(spark, sf_medium).first()
    assert (got.n, got.df_model, got.df_resid) == (n, k - 1, n - k)
    want = [r2, 1 - (1 - r2) * (n - 1) / (n - k), r2 / (k - 1) / ((1 - r2) / (n - k)), likelihood, 2 * k - 2 * likelihood,
            k * np.log(n) - 2 * likelihood]
    assert np.allclose([got.r2, got.adj_r2, got.f_stat, got.log_likelihood, got.aic, got.bic], want, rtol=1e-8)
    assert got.f_pvalue < 1e-12
    # Title types without a training row leave columns of zeros, so the number has no finite value.
    condition = np.linalg.cond(x)
    assert got.cond_number is None if np.isinf(condition) else np.isclose(got.cond_number, condition, rtol=1e-4)
