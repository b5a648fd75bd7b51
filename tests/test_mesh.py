import struct

import pyarrow as pa
import pyarrow.parquet as pq

from tractkit.sources.mesh import read_mesh


def _square(x):
    corners = [(x, 0.0), (x + 1, 0.0), (x + 1, 1.0), (x, 1.0), (x, 0.0)]
    return struct.pack("<BIII", 1, 3, 1, 5) + b"".join(struct.pack("<dd", *c) for c in corners)


def test_polygons_of_one_file_are_decoded_in_many_tasks(spark, tmp_path):
    codes = [350000001000001.0 + i for i in range(200)]
    pq.write_table(pa.table({"code_tract": codes, "geometry": [_square(float(i)) for i in range(200)]}), tmp_path / "tract_mesh.parquet")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        mesh = read_mesh(spark, str(tmp_path))
        assert mesh.rdd.getNumPartitions() > 1
        found = {r["cd_setor"]: r["parts"][0][0][0]["x"] for r in mesh.collect()}
    finally:
        spark.conf.set(coalesce, before)
    assert found == {str(int(code)): float(i) for i, code in enumerate(codes)}
