"""Neighbourhood statistics over edge tables: lag, spread, local Moran, permutation tests, gravity.

Values arrive long, ``(cd_setor, target, v)``, so one join on ``dst`` and one
grouping by ``(src, target)`` serve every target and every neighbourhood size:
the search runs once at the largest k and smaller k are conditional aggregates
over ranks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tractkit.operators.grouping import dealt_by_key
from tractkit.operators.joins import sorted_join
from tractkit.session import cut_lineage

EPS = 1e-6


def long_values(df: DataFrame, targets: dict[str, str], fill_zero: bool = True) -> DataFrame:
    """``(cd_setor, target, v)`` from named SQL expressions over a tract frame; NULL becomes 0 when asked."""
    cells = ", ".join(
        f"named_struct('target', '{name}', 'v', {'coalesce(' + expr + ', 0D)' if fill_zero else expr})"
        for name, expr in targets.items()
    )
    return df.selectExpr("cd_setor", f"inline(array({cells}))")


def constant_targets(values: DataFrame) -> DataFrame:
    """Targets whose value has no spread across the tracts."""
    return values.groupBy("target").agg(F.min("v").alias("min_v"), F.max("v").alias("max_v")).select(
        "target", (F.col("min_v") == F.col("max_v")).alias("is_constant"), "min_v", "max_v"
    )


def drop_constant(values: DataFrame) -> DataFrame:
    """Leaves out constant targets (the target list is tiny, so the filter is a broadcast semi join)."""
    varying = constant_targets(values).where(~F.col("is_constant")).select("target")
    return values.join(F.broadcast(varying), "target", "left_semi")


MOMENTS = "array<struct<k: int, avg_dist: double, lag: array<double>, hetero: array<double>>>"


def neighbour_moments(ranks: pa.Array, dists: pa.Array, others: pa.Array, targets: int, ks: tuple[int, ...]) -> pa.Array:
    """Per tract and k: mean distance of the neighbours, and mean and deviation of their values for each target.

    ``others`` has the values of a tract's neighbours one after the other, in the order of ``ranks``. NULL values are left out.
    """
    tracts, size = len(ranks), ranks.value_lengths().to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(tracts), size)
    column = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)

    def spread(values: pa.Array, empty: float, *width: int) -> np.ndarray:
        out = np.full((size.max(initial=0), tracts, *width), empty)
        out[column, row] = values.to_numpy(zero_copy_only=False).reshape(-1, *width)
        return out

    rank, dist = spread(ranks.flatten(), np.inf), spread(dists.flatten(), 0.0)
    value, there = spread(others.flatten(), 0.0, targets), spread(others.flatten().is_valid(), 0.0, targets) > 0
    found = []
    for k in ks:
        near, far = np.zeros(tracts), np.zeros(tracts)
        n, total, first, off_total, squares = np.zeros((5, tracts, targets))
        for i in range(len(rank)):
            within = rank[i] <= k
            near, far = near + within, far + np.where(within, dist[i], 0.0)
            counted = there[i] & within[:, None]
            # Deviations from one of the values lose no digits to a mean far from zero, and equal values have none.
            first = np.where(counted & (n == 0), value[i], first)
            off = np.where(counted, value[i] - first, 0.0)
            n, total, off_total, squares = n + counted, total + np.where(counted, value[i], 0.0), off_total + off, squares + off * off
        with np.errstate(all="ignore"):
            hetero = np.sqrt(np.maximum((squares - off_total * off_total / n) / n, 0.0))
            found.append((far / near, near == 0, total / n, hetero, n == 0))
    # One entry for each tract and k, those of a tract together.
    avg_dist, alone, lag, hetero, none = (np.stack(part, axis=1) for part in zip(*found))
    lists = lambda numbers: pa.ListArray.from_arrays(np.arange(0, numbers.size + 1, targets, dtype=np.int32) if targets else np.zeros(tracts * len(ks) + 1, np.int32),
                                                     pa.array(numbers.ravel(), mask=none.ravel()))
    entries = pa.StructArray.from_arrays(
        [pa.array(np.tile(np.array(ks, np.int32), tracts)), pa.array(avg_dist.ravel(), mask=alone.ravel()), lists(lag), lists(hetero)], ["k", "avg_dist", "lag", "hetero"]
    )
    return pa.ListArray.from_arrays(np.arange(0, tracts * len(ks) + 1, len(ks), dtype=np.int32), entries)


def neighbour_stats(edges: DataFrame, values: DataFrame, ks: tuple[int, ...]) -> DataFrame:
    """Per tract, target and k: v, lag, hetero, inequality, isolation, zscore, avg_dist.

    The values of a tract travel as one array, so an edge is one row however many targets there are, and the rows
    of a tract's neighbours are gathered by sorting. Only the names of the targets reach the driver. A tract without a
    row for some target counts as NULL there.
    """
    names = sorted(row["target"] for row in values.select("target").distinct().collect())
    cells = F.array(*[F.max(F.when(F.col("target") == name, F.col("v"))) for name in names]).cast("array<double>")
    wide = values.groupBy("cd_setor").agg(cells.alias("own"))
    others = wide.select(F.col("cd_setor").alias("dst"), F.col("own").alias("others"))
    joined = sorted_join(edges.select("src", "dst", "rank", "dist"), others, "dst")
    gathered = joined.groupBy(F.col("src").alias("cd_setor")).agg(F.sort_array(F.collect_list(F.struct("rank", "dist", "dst", "others"))).alias("near"))
    measure = F.arrow_udf(lambda ranks, dists, others: neighbour_moments(ranks, dists, others, len(names), ks), MOMENTS)
    per_k = sorted_join(gathered, wide, "cd_setor").select("cd_setor", "own", F.inline(measure("near.rank", "near.dist", F.flatten("near.others"))))
    targets = F.array(*map(F.lit, names)).cast("array<string>")
    cells = F.arrays_zip(targets.alias("target"), F.col("own").alias("v"), "lag", "hetero")
    measured = per_k.select("cd_setor", "k", "avg_dist", F.inline(cells).alias("target", "v", "lag", "hetero"))
    return measured.select(
        "cd_setor", "target", "k", "v", "lag", "hetero",
        F.coalesce(F.try_divide(F.col("hetero"), F.col("lag") + F.lit(EPS)), F.lit(0.0)).alias("inequality"),
        F.abs(F.col("v") - F.col("lag")).alias("isolation"),
        F.try_divide(F.col("v") - F.col("lag"), F.col("hetero") + F.lit(EPS)).alias("zscore"),
        "avg_dist",
    )


def global_moments(values: DataFrame) -> DataFrame:
    """Per target: n, mean and sum of squared deviations over all tracts (two aggregate passes, no driver)."""
    means = values.groupBy("target").agg(F.count(F.lit(1)).alias("n"), F.avg("v").alias("m"))
    dev = values.join(F.broadcast(means), "target").groupBy("target", "n", "m").agg(
        F.sum(F.pow(F.col("v") - F.col("m"), 2)).alias("ss")
    )
    return dev


def local_moran(stats: DataFrame, moments: DataFrame) -> DataFrame:
    """Adds ``lisa_i`` and ``quadrant`` (1 HH, 2 LH, 3 LL, 4 HL; high means strictly above the mean)."""
    s = stats.join(F.broadcast(moments), "target")
    z = F.col("v") - F.col("m")
    lag_z = F.col("lag") - F.col("m")
    high_v = F.col("v") > F.col("m")
    high_lag = F.col("lag") > F.col("m")
    return s.select(
        "*",
        F.try_divide((F.col("n") - 1) * z * lag_z, F.col("ss")).alias("lisa_i"),
        F.when(high_v & high_lag, 1).when(~high_v & high_lag, 2).when(~high_v & ~high_lag, 3).otherwise(4).alias("quadrant"),
    )


def permutation_digests(tracts: DataFrame, count: int, permutations: int, seed: int) -> DataFrame:
    """``(cd_setor, p, digest)`` of all ``count`` tracts for each permutation, made in tasks of bounded size."""
    digest = F.md5(F.concat_ws(":", F.lit(seed), "p", "cd_setor").cast("binary"))
    dealt = dealt_by_key(tracts, ["cd_setor"], count * permutations)
    return dealt.select("cd_setor", F.explode(F.sequence(F.lit(1), F.lit(permutations))).alias("p")).withColumn("digest", digest)


def first_of_permutations(tracts: DataFrame, reach: int, permutations: int, seed: int, spare: float = 4.0) -> DataFrame:
    """``(cd_setor, p, place)``: the first ``reach`` tracts of each permutation that ``permutation_draws`` describes.

    Digests are spread evenly, so those below a bound are a known share of all. Only digests under a bound that
    leaves ``spare`` times the tracts needed are sorted. Should a permutation have too few of them, the bound rises.
    """
    tracts = cut_lineage(tracts)
    count = tracts.count()
    every = permutation_digests(tracts, count, permutations, seed)
    place = F.row_number().over(Window.partitionBy("p").orderBy("digest", "cd_setor")).alias("place")
    share = spare * reach / max(count, 1)
    while True:
        below = every.where(F.col("digest") < f"{int(share * 16**12):012x}") if share < 1 else every
        picked = cut_lineage(below.select("cd_setor", "p", place).where(F.col("place") <= reach))
        if share >= 1 or picked.count() == permutations * min(reach, count):
            return picked
        share *= 4


def permutation_draws(values: DataFrame, ks: tuple[int, ...], permutations: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """Random draws from all tracts that every tract shares: ``(target, k, sums)`` and ``(cd_setor, places)``.

    Permutation p orders all tracts by the MD5 of ``seed:p:cd_setor``. ``sums`` has, for each p, the values of the
    first k tracts added up (``first``), those of one more (``more``) and how many tracts a draw has (``size``).
    ``places`` maps p to the place of a tract that is itself among the first, so it can leave itself out. Both
    tables grow with the number of permutations, not with that of the tracts.
    """
    picked = first_of_permutations(values.select("cd_setor").distinct(), max(ks) + 1, permutations, seed)
    drawn = values.join(F.broadcast(picked), "cd_setor")
    cells = []
    for k in ks:
        inside = lambda most: F.coalesce(F.sum(F.when(F.col("place") <= most, F.col("v"))), F.lit(0.0))
        size = F.least(F.lit(k), F.count(F.lit(1)) - 1)
        cells.append(F.struct(F.lit(k).alias("k"), inside(k).alias("first"), inside(k + 1).alias("more"), size.alias("size")))
    sums = (
        drawn.groupBy("target", "p").agg(F.array(*cells).alias("cells")).select("target", "p", F.inline("cells"))
        .groupBy("target", "k").agg(F.array_sort(F.collect_list(F.struct("p", "first", "more", "size"))).alias("sums"))
    )
    places = picked.groupBy("cd_setor").agg(F.map_from_entries(F.collect_list(F.struct("p", "place"))).alias("places"))
    return sums, places


def permutation_test(
    moran: DataFrame, values: DataFrame, ks: tuple[int, ...], permutations: int, seed: int, alpha: float = 0.05
) -> DataFrame:
    """Conditional permutation test of local Moran's I: adds ``n_above``, ``p_value`` and ``significant``.

    A tract's draw is the first k other tracts of a permutation. ``n_above`` (G) counts the permutations whose
    statistic reaches the observed one; p = (min(G, P - G) + 1) / (P + 1).
    """
    sums, places = permutation_draws(values, ks, permutations, seed)
    full = F.forall("sums", lambda draw: draw["size"] == F.col("k"))
    sums = sums.withColumn("ordered", F.when(full, F.sort_array(F.transform("sums", lambda draw: draw["first"]))))
    factor = (F.col("n") - 1) * (F.col("v") - F.col("m")) / F.col("ss")

    def reaches(total: F.Column, size: F.Column) -> F.Column:
        return F.col("factor") * (F.try_divide(total, size) - F.col("m")) >= F.col("lisa_i") - F.lit(1e-9)

    def reached(draw: F.Column) -> F.Column:
        itself = F.coalesce(F.try_element_at("places", draw["p"]) <= F.col("k"), F.lit(False))
        or_next = F.when(itself | (draw["size"] < F.col("k")), draw["more"] - F.col("v")).otherwise(draw["first"])
        return reaches(or_next, draw["size"])

    # A tract that is in no draw meets the same sums as all others. They are in order, so those that reach are all at
    # one end, and halving steps find how many there are.
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(permutations.bit_length()))])
    drawn = F.size("ordered")

    def further(found: F.Column, step: F.Column) -> F.Column:
        last = found + step
        there = F.get("ordered", F.when(F.col("factor") < 0, last - 1).otherwise(drawn - last))
        return F.when((last <= drawn) & reaches(there, F.col("k")), last).otherwise(found)

    n_above = F.when(F.col("places").isNull() & F.col("ordered").isNotNull(), F.aggregate(steps, F.lit(0), further)).otherwise(F.size(F.filter("sums", reached)))
    tested = (
        moran.withColumn("factor", factor).join(F.broadcast(sums), ["target", "k"], "left")
        .join(F.broadcast(places), "cd_setor", "left").withColumn("n_above", n_above)
    )
    folded = F.least(F.col("n_above"), F.lit(permutations) - F.col("n_above"))
    p_value = (folded + F.lit(1)) / F.lit(permutations + 1)
    return tested.select(*moran.columns, "n_above", p_value.alias("p_value"), (p_value < F.lit(alpha)).alias("significant"))


def gravity(pairs: DataFrame, masses: list[str], radii: list[float], beta: float = 1.5) -> DataFrame:
    """Hansen accessibility: sum of mass_j / max(d, 1)^beta within r (self included); any NULL mass voids it."""
    aggs = []
    for mass in masses:
        for r in radii:
            inside = F.col("dist") <= F.lit(r)
            term = F.col(mass) / F.pow(F.greatest(F.col("dist"), F.lit(1.0)), F.lit(beta))
            total = F.sum(F.when(inside, term))
            voided = F.count_if(inside & F.col(mass).isNull()) > 0
            aggs.append(F.when(voided, F.lit(None)).otherwise(F.coalesce(total, F.lit(0.0))).alias(f"gravity_{mass}_{int(r)}m"))
    return pairs.groupBy(F.col("src").alias("cd_setor")).agg(*aggs)
