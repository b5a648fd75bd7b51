import numpy as np

from tractkit.plans import diamond, spatial


def test_segments_are_deterministic_and_compact(spark, sf001):
    first = {r["cd_setor"]: r["segment"] for r in diamond.tract_segments(spark, sf001).collect()}
    second = {r["cd_setor"]: r["segment"] for r in diamond.tract_segments(spark, sf001).collect()}
    assert first == second
    assert set(first.values()) <= set(range(6)) and len(set(first.values())) > 1

    tracts = spatial.spatial_tracts(spark, sf001).toPandas().set_index("cd_setor")
    feats = tracts[diamond.SEGMENT_FEATURES].fillna(0.0)
    z = ((feats - feats.mean()) / feats.std(ddof=0).replace(0.0, 1.0)).loc[list(first)].to_numpy()
    labels = np.array([first[k] for k in first])

    def within(lab):
        return sum(((z[lab == g] - z[lab == g].mean(axis=0)) ** 2).sum() for g in np.unique(lab))

    rng = np.random.default_rng(0)
    shuffled = [within(rng.permutation(labels)) for _ in range(20)]
    assert within(labels) < 0.9 * min(shuffled)
