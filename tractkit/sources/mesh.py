"""The tract polygon mesh: WKB geometry decoded to nested coordinate arrays.

``parts`` is ``array<array<array<struct<x,y>>>>``: polygon parts, their rings
(outer ring first, then holes) and the ring vertices in stored order. Decoding
is the one step Spark has no built-in for; it runs as an Arrow map over the
mesh partitions that slices coordinates straight out of the WKB bytes into
Arrow buffers, and everything after it is Spark expressions.
"""

from __future__ import annotations

import struct as _struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tractkit.functions.text import tract_key_from_double
from tractkit.sources.tables import read_table

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
PARTS = T.ArrayType(T.ArrayType(T.ArrayType(POINT)))


def _polygon_rings(buf: bytes, pos: int, order: str, rings: list, coords: list) -> int:
    (n_rings,) = _struct.unpack_from(order + "I", buf, pos)
    pos += 4
    for _ in range(n_rings):
        (n_pts,) = _struct.unpack_from(order + "I", buf, pos)
        pos += 4
        coords.append(np.frombuffer(buf, dtype=order + "f8", count=2 * n_pts, offset=pos))
        rings.append(n_pts)
        pos += 16 * n_pts
    return pos


def _geometry(buf: bytes, pos: int, parts: list, rings: list, coords: list) -> int:
    order = "<" if buf[pos] == 1 else ">"
    (kind,) = _struct.unpack_from(order + "I", buf, pos + 1)
    pos += 5
    kind %= 1000
    if kind == 3:
        before = len(rings)
        pos = _polygon_rings(buf, pos, order, rings, coords)
        parts.append(len(rings) - before)
        return pos
    if kind == 6:
        (n_parts,) = _struct.unpack_from(order + "I", buf, pos)
        pos += 4
        for _ in range(n_parts):
            pos = _geometry(buf, pos, parts, rings, coords)
        return pos
    raise ValueError(f"unsupported WKB geometry type {kind}")


def decode_wkb_column(values: list) -> pa.Array:
    """WKB (Multi)Polygons, either byte order, to ``array<array<array<struct<x,y>>>>`` built from flat buffers."""
    geom_offsets, part_offsets, ring_offsets = [0], [0], [0]
    coords: list[np.ndarray] = []
    valid = []
    for wkb in values:
        if wkb is None:
            valid.append(False)
            geom_offsets.append(geom_offsets[-1])
            continue
        parts: list[int] = []
        rings: list[int] = []
        _geometry(bytes(wkb), 0, parts, rings, coords)
        valid.append(True)
        geom_offsets.append(geom_offsets[-1] + len(parts))
        for n in parts:
            part_offsets.append(part_offsets[-1] + n)
        for n in rings:
            ring_offsets.append(ring_offsets[-1] + n)
    flat = np.concatenate(coords).astype("float64") if coords else np.zeros(0)
    points = pa.StructArray.from_arrays([pa.array(flat[0::2]), pa.array(flat[1::2])], names=["x", "y"])
    ring_arr = pa.ListArray.from_arrays(pa.array(ring_offsets, pa.int32()), points)
    part_arr = pa.ListArray.from_arrays(pa.array(part_offsets, pa.int32()), ring_arr)
    mask = pa.array([not v for v in valid])
    return pa.ListArray.from_arrays(pa.array(geom_offsets, pa.int32()), part_arr, mask=mask)


def decode_wkb(buf: bytes | None) -> list | None:
    """One WKB geometry as Python parts / rings / vertices (for inspection and tests)."""
    return decode_wkb_column([buf]).to_pylist()[0]


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = [n for n in batch.schema.names if n != "geometry"]
        columns = [batch.column(n) for n in names]
        parts = decode_wkb_column(batch.column("geometry").to_pylist())
        yield pa.RecordBatch.from_arrays(columns + [parts], names=names + ["parts"])


def with_parts(mesh: DataFrame) -> DataFrame:
    """Adds ``parts`` decoded from ``geometry`` (the WKB column is dropped from the result)."""
    fields = [f for f in mesh.schema.fields if f.name != "geometry"]
    schema = T.StructType(fields + [T.StructField("parts", PARTS)])
    return mesh.mapInArrow(_decode_batches, schema)


def read_mesh(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Mesh rows keyed by ``cd_setor`` (the floating tract code as digits) with decoded ``parts``.

    A mesh file is small but may come in one piece. Its rows are dealt out first, as work on polygons costs far more.
    """
    mesh = read_table(spark, data_dir, "tract_mesh")
    keep = columns or []
    narrow = mesh.select(tract_key_from_double("code_tract").alias("cd_setor"), "geometry", *keep)
    return with_parts(narrow.repartition("cd_setor"))
