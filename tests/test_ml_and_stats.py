"""Statistics and model jobs against NumPy recomputation, brute force and the laws they promise."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions.scalar import haversine_miles
from tessera.ml.features import assemble, band_of, equal_width_edges, equal_width_labels
from tessera.ml.linear import fit_from_moments, moments_by
from tessera.ml.metrics import silhouette_squared
from tessera.operators.ordering import top_k_per_group
from tessera.operators.profile import exact_quantiles, histogram
from tessera.plans import census, embeddings, marketplace_features, payments, weather


def _pandas_quantile(vals, p):
    vals = sorted(vals)
    pos = (len(vals) - 1) * p
    lo = math.floor(pos)
    hi = min(lo + 1, len(vals) - 1)
    return vals[lo] + (pos - lo) * (vals[hi] - vals[lo])


def test_exact_quantiles_match_interpolation(spark):
    rng = np.random.default_rng(3)
    rows = [("big", float(v)) for v in np.round(rng.lognormal(3, 1, 3000), 2)]
    rows += [("big", 5.0)] * 1500  # one value holding a third of the group
    rows += [("one", 7.0), ("const", 2.0), ("const", 2.0), ("ties", 1.0), ("ties", 1.0), ("ties", 9.0)]
    rows += [("big", None), ("big", float("nan"))]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = {(r.g, r.p): r.q for r in exact_quantiles(df, "v", probs, by=["g"]).collect()}
    groups = {}
    for g, v in rows:
        if v is not None and not math.isnan(v):
            groups.setdefault(g, []).append(v)
    for g, vals in groups.items():
        for p in probs:
            assert got[(g, p)] == pytest.approx(_pandas_quantile(vals, p), rel=1e-12, abs=1e-12)


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0,), (10.0,), (5.0,), (None,), (9.999,)], "v double")
    got = {r.bin: r["count"] for r in histogram(df, "v", 10).collect()}
    assert len(got) == 10 and got[0] == 1 and got[5] == 1 and got[9] == 2 and sum(got.values()) == 4
    const = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    rows = histogram(const, "v", 4).collect()
    assert sum(r["count"] for r in rows) == 2 and rows[0].bin_lo == 2.5


def test_right_closed_bands():
    edges = equal_width_edges(0.0, 10.0, 5)
    assert edges == [2.0, 4.0, 6.0, 8.0]


def test_bands_put_edge_values_in_lower_band(spark):
    df = spark.createDataFrame([(float(x),) for x in (0, 2, 4, 6, 8, 10)], "x double")
    got = [r.band for r in equal_width_labels(df, "x", 5).orderBy("x").collect()]
    assert got == [0, 0, 1, 2, 3, 4]
    assert [r[0] for r in df.select(band_of(F.col("x") * 2, edges=[2.0, 4.0, 6.0, 8.0])).collect()] == [0, 1, 3, 4, 4, 4]


def test_haversine_fixed_points(spark):
    df = spark.createDataFrame([(10.0, 20.0, 10.0, 20.0), (0.0, 0.0, 0.0, 180.0), (None, 1.0, 2.0, 3.0)],
                               "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_miles("a", "b", "c", "d")).collect()]
    assert got[0] == 0.0 and got[1] == pytest.approx(3956 * math.pi) and got[2] is None


def test_silhouette_matches_pairwise(spark):
    rng = np.random.default_rng(5)
    pts = np.vstack([rng.normal(0, 1, (40, 3)), rng.normal(4, 1, (30, 3)), [[9.0, 9.0, 9.0]]])
    labels = [0] * 40 + [1] * 30 + [2]
    df = spark.createDataFrame([(int(c), *map(float, p)) for c, p in zip(labels, pts)], "cluster int, x double, y double, z double")
    got = silhouette_squared(df, ["x", "y", "z"], "cluster").first()
    d = ((pts[:, None, :] - pts[None, :, :]) ** 2).sum(-1)
    lab = np.array(labels)
    s = []
    for i in range(len(pts)):
        own = lab == lab[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(labels) if c != lab[i])
        s.append((b - a) / max(a, b))
    assert got.n == len(pts) and got.clusters == 3
    assert got.silhouette == pytest.approx(np.mean(s), rel=1e-9)


def test_salted_top_k_equals_plain(spark):
    rows = [("hot", f"w{i}", i % 97) for i in range(5000)] + [("cold", f"w{i}", i) for i in range(5)]
    df = spark.createDataFrame(rows, "g string, word string, n long")
    order = [F.col("n").desc(), F.col("word")]
    salted = sorted(tuple(r) for r in top_k_per_group(df, ["g"], order, 20, salt_on="word").collect())
    plain = sorted(tuple(r) for r in top_k_per_group(df, ["g"], order, 20).collect())
    assert salted == plain and len(salted) == 25


def test_payment_ols_matches_numpy(spark, sf01):
    got = dict(payments.payment_ols(spark, sf01).collect())
    rows = payments.imputed_split(spark, sf01).collect()
    known = {r.order_id: r.survey_score for r in marketplace_features.payment_features(spark, sf01).collect()}
    train = [r for r in rows if r.split == "train"]
    mean = np.mean([known[r.order_id] for r in train if r.order_id in known])
    missing = [r for r in rows if r.order_id not in known]
    texts = marketplace_features.payment_candidates(spark, sf01).where("survey_score is null").count()
    assert len(missing) > texts > 0 and all(r.survey_score == pytest.approx(mean) for r in missing)
    x = np.array([[1.0, r.price, r.freight_value, r.survey_score, r.quarter] for r in train])
    y = np.array([r.payment_value for r in train])
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    for name, b in zip(["intercept", "price", "freight_value", "survey_score", "quarter"], beta):
        assert got[name] == pytest.approx(b, rel=1e-6, abs=1e-6)
    resid = y - x @ beta
    assert got["train_rmse"] == pytest.approx(math.sqrt((resid ** 2).mean()), rel=1e-6)


def test_regularization_sweep_laws(spark, sf01):
    rows = payments.payment_regularization_sweep(spark, sf01).collect()
    assert len({(r.strength, r.mix) for r in rows}) == 11
    ridge = sorted((r.strength, r.train_rmse) for r in rows if r.mix == 0.0)
    assert all(b[1] >= a[1] - 1e-9 for a, b in zip(ridge, ridge[1:]))
    ols = dict(payments.payment_ols(spark, sf01).collect())
    assert ridge[0][1] == pytest.approx(ols["train_rmse"], rel=1e-6)


def test_wage_model_reload_and_scoring(spark, sf01):
    rows = census.reload_wage_model(spark, sf01).collect()
    assert rows and all(r.before == r.after for r in rows)
    scored = census.score_wage_bands(spark, sf01)
    prepared = census.prepared_people(spark, sf01).where("split = 'test'")
    assert sorted(r.person_id for r in scored.collect()) == sorted(r.person_id for r in prepared.collect())


def test_wage_random_search_shape(spark, sf001):
    rows = census.wage_band_random_search(spark, sf001).collect()
    assert [r.trial for r in rows] == [1, 2, 3, 4, 5]
    assert sum(r.best for r in rows) == 1
    assert all(1 <= r.max_depth <= 10 and 1 <= r.min_child_weight <= 10 for r in rows)
    assert all(0.0 <= r.validation_error <= 1.0 for r in rows)


def test_sensor_clustering_rows_and_error(spark, sf01):
    got = {r.split: r for r in weather.sensor_clustering(spark, sf01).collect()}
    rule = {r.split: r["count"] for r in weather.split_readings(spark, sf01).groupBy("split").count().collect()}
    assert {k: v.rows for k, v in got.items()} == rule
    assert all(v.wsse >= 0 for v in got.values())


def test_dense_classifier_resumes(spark, sf001, tmp_path):
    out = str(tmp_path / "mlp")
    first = {r.split: r for r in embeddings.extracted_feature_classifier(spark, sf001, epochs=5, out_dir=out).collect()}
    again = {r.split: r for r in embeddings.extracted_feature_classifier(
        spark, sf001, epochs=20, out_dir=str(tmp_path / "mlp2"), resume_from=out + "/model").collect()}
    assert first.keys() == {"train", "validation", "test"}
    assert again["train"].log_loss <= first["train"].log_loss + 1e-9
    boost = {r.split: r for r in embeddings.embedding_class_boosting(spark, sf001).collect()}
    assert boost["train"].accuracy > 0.5


def test_linear_moments_solver(spark):
    from tessera.ml.linear import cross_validate_from_moments, fit_from_moments, moments_by, sse_from_moments
    rng = np.random.default_rng(11)
    x = rng.normal(0, 1, (400, 3))
    y = 2.0 + x @ np.array([1.5, 0.0, -0.7]) + rng.normal(0, 0.3, 400)
    fold = np.arange(400) % 4
    df = spark.createDataFrame([(int(f), *map(float, r), float(t)) for f, r, t in zip(fold, x, y)],
                               "fold int, a double, b double, c double, label double")
    per = moments_by(df, ["a", "b", "c"], "label", "fold")
    total = per[0] + per[1] + per[2] + per[3]
    # No penalty: ordinary least squares.
    b0, beta0 = fit_from_moments(total, 0.0, 0.0, 1)
    ref = np.linalg.lstsq(np.column_stack([np.ones(400), x]), y, rcond=None)[0]
    assert np.allclose([b0, *beta0], ref, atol=1e-9)
    # L1: the optimality conditions of the penalised objective hold.
    reg = 0.1
    b1, beta1 = fit_from_moments(total, reg, 1.0, 500)
    grad = -(x.T @ (y - b1 - x @ beta1)) / 400
    for g, w in zip(grad, beta1):
        if w != 0:
            assert abs(g + reg * np.sign(w)) < 1e-6
        else:
            assert abs(g) <= reg + 1e-6
    # Held-out error from moments equals the direct computation.
    keep = fold != 2
    bb, bw = fit_from_moments(total - per[2], 0.01, 0.5, 200)
    direct = ((y[~keep] - bb - x[~keep] @ bw) ** 2).sum()
    assert sse_from_moments(per[2], bb, bw) == pytest.approx(direct, rel=1e-9)
    scores = cross_validate_from_moments(per, [(0.0, 0.0, 1), (1.0, 0.0, 1)])
    assert scores[0] < scores[1]


def test_pair_density_matrix_and_ungrouped_box(spark):
    from tessera.operators.profile import box_stats, pair_density, pair_density_matrix
    rng = np.random.default_rng(2)
    rows = [(float(a), float(b), float(c)) for a, b, c in rng.normal(0, 1, (300, 3))] + [(None, 1.0, 2.0)]
    df = spark.createDataFrame(rows, "x double, y double, z double")
    m = pair_density_matrix(df, ["x", "y", "z"], 5)
    assert {(r.a, r.b) for r in m.select("a", "b").distinct().collect()} == {("x", "y"), ("x", "z"), ("y", "z")}
    xy = {(r.a_bin, r.b_bin): r["count"] for r in m.where("a = 'x' AND b = 'y'").collect()}
    two = {(r.p, r.q): r["count"] for r in pair_density(df.dropna(subset=["x"]), "x", "y", 5, "p", "q").collect()}
    assert xy == two and sum(xy.values()) == 300
    box = box_stats(df, "z").first()
    vals = sorted(r[2] for r in rows)
    assert box.n == 301 and box.median == pytest.approx(_pandas_quantile(vals, 0.5))


def test_exact_quantiles_split_crowded_buckets(spark):
    # One far outlier squeezes every other value into the first bucket, so that
    # only the second level of buckets parts them.
    vals = [float(i) / 7 for i in range(2000)] + [1e9]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    probs = [0.0, 0.3, 0.5, 0.77, 1.0]
    got = {r.p: r.q for r in exact_quantiles(df, "v", probs, buckets=8).collect()}
    for p in probs:
        assert got[p] == pytest.approx(_pandas_quantile(vals, p), rel=1e-12)


def test_penalised_fit_matches_mllib(spark, sf01):
    from pyspark.ml.regression import LinearRegression
    from tessera.ml.features import assemble

    # Made-up points with features of unit variance.
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 3))
    x /= x.std(axis=0)
    y = 40 * x[:, 0] - 15 * x[:, 1] + rng.normal(size=300) * 20 + 7
    df = spark.createDataFrame([(*map(float, r), float(t), 0) for r, t in zip(x, y)], "a double, b double, c double, label double, part int").cache()
    moments = moments_by(df, ["a", "b", "c"], "label", "part")[0]
    for reg, mix in [(0.0, 0.0), (2.0, 0.0), (0.3, 0.0), (0.3, 0.5), (2.0, 0.8), (0.3, 1.0)]:
        want = LinearRegression(regParam=reg, elasticNetParam=mix, maxIter=500, tol=1e-12).fit(assemble(df, ["a", "b", "c"]))
        b, beta = fit_from_moments(moments, reg, mix, 500)
        assert np.allclose(beta, want.coefficients.toArray(), rtol=5e-3, atol=5e-2), (reg, mix)
        assert abs(b - want.intercept) < 0.05


def test_tree_tuning_and_wage_bands(spark, sf001):
    best = weather.rain_tomorrow_tree_tuning(spark, sf001).first()
    assert 1 <= best.best_depth <= 9 and 2 <= best.best_min_split <= 9 and 0.5 < best.cv_accuracy <= 1 and 0 <= best.test_accuracy <= 1
    report = {r.label: r for r in census.wage_band_classification(spark, sf001).collect()}
    prepared = census.prepared_people(spark, sf001).where("split = 'test'")
    support = {str(r.band): r["count"] for r in prepared.groupBy("band").count().collect()}
    assert {k: r.support for k, r in report.items() if r.support and k.isdigit()} == support and len(report) == 7


def test_boosting_many_settings_needs_few_jobs(spark):
    """The models of all settings and classes grow in the same jobs, and split where the classes part."""
    from tessera.ml.boosting import fit_boosted_settings
    rows = [(float(i % 50), float(i * 7 % 11), (i % 50) // 17, i % 5 == 0) for i in range(600)]
    data = spark.createDataFrame(rows, "a double, b double, band int, held_out boolean").coalesce(1).cache()
    spark.sparkContext.setJobGroup("boosting", "boosting")
    fitted = fit_boosted_settings(data, ["a", "b"], "band", (0, 1, 2), [(2, 1), (3, 5), (2, 400)], "held_out", rounds=4)
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("boosting"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs < 40  # 9 models of 4 trees each
    got = fitted.transform(data, "band").collect()
    assert len(got) == 600 and all(r.prediction_0 == r.label == r.prediction_1 for r in got)
    assert len({r.prediction_2 for r in got}) == 1  # no node may have fewer than 400 rows, so nothing is split
