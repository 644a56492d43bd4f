"""K-means, silhouettes and sketches against direct computations on the small tables."""

import numpy as np
import pytest

from tablework.operators import segment
from tablework.plans import retail, shoppers


def complete(spark, folder):
    return shoppers.complete_z(shoppers.load(spark, folder))


def lloyd(points, k, seed):
    """Inertia of plain k-means from random members."""
    draw = np.random.default_rng(seed)
    centres = points[draw.choice(len(points), k, replace=False)]
    for _ in range(300):
        near = ((points[:, None] - centres[None]) ** 2).sum(axis=2).argmin(axis=1)
        moved = np.array([points[near == c].mean(axis=0) if (near == c).any() else centres[c]
                          for c in range(k)])
        if np.allclose(moved, centres):
            break
        centres = moved
    return ((points - centres[near]) ** 2).sum()


def test_shoppers_belong_to_the_nearest_of_good_centres(spark, sf_small):
    data = complete(spark, sf_small).toPandas().set_index("customer_id")
    got = shoppers.kmeans_segments(spark, sf_small).toPandas().set_index("customer_id")
    data = data.loc[got.index]
    raw = data[["annual_income_k", "spending_score"]].to_numpy(float)
    for c in range(5):
        own = (got["cluster"] == c).to_numpy()
        assert got.loc[own, ["centroid_income", "centroid_score"]].to_numpy() == pytest.approx(
            np.tile(raw[own].mean(axis=0), (own.sum(), 1)))
    z = data[shoppers.ZXY].to_numpy(float)
    centres = np.array([z[(got["cluster"] == c).to_numpy()].mean(axis=0) for c in range(5)])
    distance = ((z[:, None] - centres[None]) ** 2).sum(axis=2)
    own = distance[np.arange(len(z)), got["cluster"]]
    assert (own <= distance.min(axis=1) + 1e-9).all()
    assert own.sum() <= 1.01 * min(lloyd(z, 5, seed) for seed in range(20))


def test_cluster_count_has_the_highest_silhouette_of_all_rows(spark, sf_small):
    rows, labels = shoppers.k_sweep(complete(spark, sf_small), range(4, 7))
    for k, inertia, score, chosen in rows:
        pdf = labels[k].toPandas()
        z, c = pdf[shoppers.ZXY].to_numpy(float), pdf["cluster"].to_numpy()
        d = np.sqrt(((z[:, None] - z[None]) ** 2).sum(axis=2))
        mean = np.array([d[:, c == j].mean(axis=1) for j in range(k)]).T
        size = np.bincount(c)[c]
        a = mean[np.arange(len(z)), c] * size / np.maximum(size - 1, 1)
        mean[np.arange(len(z)), c] = np.inf
        b = mean.min(axis=1)
        assert score == pytest.approx(np.where(size > 1, (b - a) / np.maximum(a, b), 0).mean())
        assert chosen == (score == max(r[2] for r in rows))
    assert rows[0][1] > rows[1][1] > rows[2][1]


def test_sampled_silhouette_is_near_the_exact_one(spark, sf_small):
    exact = shoppers.silhouette_score(spark, sf_small).first()
    near = shoppers.approx_silhouette(spark, sf_small, anchors=300).first()
    assert near["anchors"] == 300 < exact["anchors"]
    assert near["silhouette"] == pytest.approx(exact["silhouette"], abs=0.05)
    whole = shoppers.approx_silhouette(spark, sf_small).first()
    assert whole["silhouette"] == pytest.approx(exact["silhouette"], abs=0.02)
    none = complete(spark, sf_small).limit(0).selectExpr("*", "0 AS cluster")
    assert segment.silhouette(none, shoppers.ZXY, "customer_id") == (None, 0)


def test_sketches_stay_within_their_errors(spark, sf_small):
    lines = retail.load(spark, sf_small).toPandas()
    for r in retail.approx_quantile_profile(spark, sf_small).collect():
        values = lines[r["measure"]].dropna().to_numpy(float)
        low, high = (values < r["value"]).mean(), (values <= r["value"]).mean()
        assert low - 0.01 <= r["q"] <= high + 0.01
    lines["month"] = lines["order_date"].map(lambda d: d.replace(day=1))
    exact = lines.groupby("month")[["customer_id", "product_id", "order_id"]].nunique()
    got = retail.approx_distinct_counts(spark, sf_small).toPandas().set_index("month")
    assert len(got) == len(exact)
    want = exact.loc[got.index].to_numpy()
    assert (np.abs(got[["customers", "products", "orders"]].to_numpy() - want) <= 0.05 * want).all()
