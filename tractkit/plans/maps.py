"""Mesh products: point location, contiguity, area centres, GeoJSON export, published mesh, map classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractkit.functions.text import tract_key_from_double
from tractkit.operators.spatial_joins import contiguity_pairs, points_in_polygons
from tractkit.plans.gold import GOLD_CODES, gold_frame
from tractkit.plans.spatial import tract_centroids_frame
from tractkit.sources.mesh import read_mesh
from tractkit.sources.sinks import write_table
from tractkit.sources.tables import read_table


def locate(points: DataFrame, spark: SparkSession, data_dir: str, unique: bool = False) -> DataFrame:
    """``(pid, cd_setor)`` for points ``(pid, px, py)`` in mesh degrees; with ``unique`` ids, other columns are kept."""
    return points_in_polygons(points, read_mesh(spark, data_dir).select("cd_setor", "parts"), unique)


def locate_points(spark: SparkSession, data_dir: str) -> DataFrame:
    req = read_table(spark, data_dir, "site_requests").select(
        F.col("request_id").alias("pid"), F.col("longitude").alias("px"), F.col("latitude").alias("py")
    )
    return locate(req, spark, data_dir).select(F.col("pid").alias("request_id"), "cd_setor")


def contiguity_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    return contiguity_pairs(read_mesh(spark, data_dir).select("cd_setor", "parts"))


def area_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    cents = tract_centroids_frame(spark, data_dir, ["code_muni", "code_district"])

    def level(name: str, col: str) -> DataFrame:
        return cents.groupBy(F.col(col).alias("area_code")).agg(
            F.avg("lon_c").alias("lon"), F.avg("lat_c").alias("lat"), F.count(F.lit(1)).cast("bigint").alias("n_tracts")
        ).select(F.lit(name).alias("level"), "area_code", "lon", "lat", "n_tracts")

    return level("municipality", "code_muni").unionByName(level("district", "code_district"))


GEOJSON_PROPERTY = "expert_econ_consumption_potential_index"


def geojson_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One GeoJSON Feature text per tract with gold features (MultiPolygon in stored order)."""
    mesh = read_mesh(spark, data_dir, ["name_muni"])
    gold = gold_frame(spark, data_dir, codes=GOLD_CODES).select("cd_setor", GEOJSON_PROPERTY)
    joined = mesh.join(gold, "cd_setor", "inner")
    feature = (
        "to_json(named_struct('type', 'Feature', "
        "'geometry', named_struct('type', 'MultiPolygon', 'coordinates', "
        "transform(parts, p -> transform(p, r -> transform(r, v -> array(v.x, v.y))))), "
        f"'properties', named_struct('id_setor', cd_setor, 'nm_municipio', name_muni, '{GEOJSON_PROPERTY}', {GEOJSON_PROPERTY})"
        "), map('ignoreNullFields', 'false'))"
    )
    return joined.selectExpr("cd_setor AS id_setor", f"{feature} AS feature")


def export_tract_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    return geojson_features(spark, data_dir)


def write_geojson(spark: SparkSession, data_dir: str, out_path: str) -> str:
    """Writes one feature per line (newline-delimited GeoJSON)."""
    geojson_features(spark, data_dir).select("feature").write.mode("overwrite").text(out_path)
    return out_path


# Published names of the mesh registry columns.
MESH_NAMES = {
    "code_muni": "id_municipio", "name_muni": "nm_municipio", "code_district": "id_distrito",
    "name_district": "nm_distrito", "code_subdistrict": "id_subdistrito", "name_subdistrict": "nm_subdistrito",
    "code_neighborhood": "id_bairro", "name_neighborhood": "nm_bairro", "code_state": "id_uf",
    "name_state": "nm_uf", "code_region": "id_regiao", "name_region": "nm_regiao",
}
# Census names of the same registry columns, as the theme tables have them.
CENSUS_NAMES = {
    "cd_mun": "id_municipio", "nm_mun": "nm_municipio", "cd_dist": "id_distrito", "nm_dist": "nm_distrito",
    "cd_subdist": "id_subdistrito", "nm_subdist": "nm_subdistrito", "cd_uf": "id_uf", "cd_regiao": "id_regiao",
}
REGISTRY_COLUMNS = ["id_setor", *MESH_NAMES.values(), "area_km2"]
MESH_SRID = 4674


def published_mesh(spark: SparkSession, data_dir: str) -> DataFrame:
    mesh = read_table(spark, data_dir, "tract_mesh")
    return mesh.select(
        tract_key_from_double("code_tract").alias("id_setor"),
        *[F.col(src).alias(dst) for src, dst in MESH_NAMES.items()],
        "area_km2", "geometry",
    )


def publish_features(features: DataFrame, key: str = "cd_setor") -> DataFrame:
    """Feature table keyed by id_setor: lower-case names, first of duplicate names kept, registry columns dropped."""
    seen: set[str] = set()
    cols = []
    for c in features.columns:
        name = "id_setor" if c == key else CENSUS_NAMES.get(c.lower(), c.lower())
        if name in seen or (name in REGISTRY_COLUMNS and name != "id_setor"):
            continue
        seen.add(name)
        cols.append(F.col(f"`{c}`").alias(name))
    return features.select(*cols)


def write_published(spark: SparkSession, data_dir: str, out_dir: str, layers: dict[str, DataFrame],
                    spatial_only_of: tuple[str, str] | None = None) -> dict[str, str]:
    """Writes the mesh (with its SRID) and each feature layer without registry columns; optionally a spatial-only table."""
    base = out_dir.rstrip("/")
    out = {"mesh": write_table(published_mesh(spark, data_dir).withColumn("srid", F.lit(MESH_SRID)), f"{base}/mesh")}
    published = {name: publish_features(df) for name, df in layers.items()}
    for name, df in published.items():
        out[name] = write_table(df, f"{base}/{name}")
    if spatial_only_of:
        wide_name, base_name = spatial_only_of
        extra = [c for c in published[wide_name].columns if c not in set(published[base_name].columns)]
        out["spatial_only"] = write_table(published[wide_name].select("id_setor", *extra), f"{base}/spatial_only")
    return out


def publish_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    return published_mesh(spark, data_dir)


def class_bins(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Equal-width classes 1..bins over the non-NULL values; every value is class 1 when they are all equal."""
    bounds = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).collect()[0]
    lo, hi = bounds["lo"], bounds["hi"]
    vals = df.where(F.col(column).isNotNull())
    if lo is None:
        return vals.select("cd_setor", F.lit(1).alias("bin"), F.lit(None).cast("double").alias("bin_lo")).limit(0)
    if hi == lo:
        b = F.lit(1)
    else:
        b = F.least(F.floor((F.col(column) - F.lit(lo)) / F.lit(hi - lo) * F.lit(bins)) + 1, F.lit(bins))
    width = (hi - lo) / bins
    return vals.select("cd_setor", b.cast("int").alias("bin")).select(
        "cd_setor", "bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("bin_lo")
    )


def map_class_bins(spark: SparkSession, data_dir: str, column: str = GEOJSON_PROPERTY, bins: int = 6) -> DataFrame:
    return class_bins(gold_frame(spark, data_dir, codes=GOLD_CODES).select("cd_setor", column), column, bins)
