"""Polygon geometry as Spark SQL over nested coordinate arrays.

Rings are ``array<struct<x,y>>``; a geometry is parts of rings (outer ring
first). All formulas are higher-order SQL functions (``transform``,
``aggregate``, ``exists``), so they run inside the JVM with no Python worker.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from tractkit.functions.sql import ident

# SIRGAS 2000 / Brazil Polyconic (EPSG:5880): GRS80 ellipsoid, origin latitude 0,
# central meridian 54 degrees west, false easting 5,000,000 m, false northing 10,000,000 m.
GRS80_A = 6378137.0
GRS80_INV_F = 298.257222101
POLYCONIC_LON0 = -54.0
POLYCONIC_FALSE_EASTING = 5000000.0
POLYCONIC_FALSE_NORTHING = 10000000.0


def ring_moments_sql(ring: str) -> str:
    """(s, su, sv) of a ring: twice its signed area and first moments, around its first vertex."""
    x0, y0 = f"{ring}[0].x", f"{ring}[0].y"

    def u(i: str) -> str:
        return f"({ring}[{i}].x - {x0})"

    def v(i: str) -> str:
        return f"({ring}[{i}].y - {y0})"

    nxt = f"((i + 1) % size({ring}))"
    cross = f"({u('i')} * {v(nxt)} - {u(nxt)} * {v('i')})"
    return (
        f"aggregate(sequence(0, size({ring}) - 1), named_struct('s', 0D, 'su', 0D, 'sv', 0D), (acc, i) -> "
        f"named_struct('s', acc.s + {cross}, 'su', acc.su + ({u('i')} + {u(nxt)}) * {cross}, "
        f"'sv', acc.sv + ({v('i')} + {v(nxt)}) * {cross}))"
    )


def centroid_moments_sql(parts: str) -> str:
    """Sum over rings of signed area and first moments: struct(a, mx, my), holes subtracted."""
    rings = (
        f"flatten(transform({parts}, p -> transform(p, (r, j) -> named_struct("
        f"'role', CASE WHEN j = 0 THEN 1D ELSE -1D END, 'x0', r[0].x, 'y0', r[0].y, 'm', {ring_moments_sql('r')}))))"
    )
    contrib = (
        f"transform({rings}, e -> named_struct("
        f"'a', e.role * abs(e.m.s) / 2D, "
        f"'mx', e.role * signum(e.m.s) * (e.m.s * e.x0 / 2D + e.m.su / 6D), "
        f"'my', e.role * signum(e.m.s) * (e.m.s * e.y0 / 2D + e.m.sv / 6D)))"
    )
    return (
        f"aggregate({contrib}, named_struct('a', 0D, 'mx', 0D, 'my', 0D), (acc, c) -> "
        f"named_struct('a', acc.a + c.a, 'mx', acc.mx + c.mx, 'my', acc.my + c.my))"
    )


def vertex_mean_sql(parts: str) -> str:
    verts = f"flatten(flatten({parts}))"
    return (
        f"named_struct('x', aggregate({verts}, 0D, (acc, p) -> acc + p.x) / size({verts}), "
        f"'y', aggregate({verts}, 0D, (acc, p) -> acc + p.y) / size({verts}))"
    )


def with_centroid(df: DataFrame, parts: str, out: str) -> DataFrame:
    """Adds the area-weighted centroid struct(x, y) of all parts; the vertex mean where the area is zero.

    Moments are computed in their own projection so the nested array
    expressions are evaluated once per row.
    """
    staged = df.selectExpr("*", f"{centroid_moments_sql(parts)} AS _mom", f"{vertex_mean_sql(parts)} AS _vm")
    return staged.selectExpr(
        *[ident(c) for c in df.columns],
        f"CASE WHEN _mom.a != 0D THEN named_struct('x', _mom.mx / _mom.a, 'y', _mom.my / _mom.a) ELSE _vm END AS {ident(out)}",
    )


def _meridian_arc_sql(phi: str, a: float, es: float) -> str:
    """Meridian distance from the equator (series in the squared eccentricity)."""
    e4, e6 = es * es, es * es * es
    c0 = 1 - es / 4 - 3 * e4 / 64 - 5 * e6 / 256
    c2 = 3 * es / 8 + 3 * e4 / 32 + 45 * e6 / 1024
    c4 = 15 * e4 / 256 + 45 * e6 / 1024
    c6 = 35 * e6 / 3072
    return (
        f"({a!r}D * ({c0!r}D * {phi} - {c2!r}D * sin(2D * {phi}) + {c4!r}D * sin(4D * {phi}) "
        f"- {c6!r}D * sin(6D * {phi})))"
    )


def polyconic_point_sql(
    p: str,
    a: float = GRS80_A,
    inv_f: float = GRS80_INV_F,
    lon0: float = POLYCONIC_LON0,
    false_easting: float = POLYCONIC_FALSE_EASTING,
    false_northing: float = POLYCONIC_FALSE_NORTHING,
) -> str:
    """Ellipsoidal American polyconic projection of a lon/lat point struct, in metres (Snyder 1987)."""
    f = 1.0 / inv_f
    es = 2 * f - f * f
    phi = f"radians({p}.y)"
    dlam = f"radians({p}.x - ({lon0!r}D))"
    n_cot = f"({a!r}D / sqrt(1D - {es!r}D * sin({phi}) * sin({phi})) * cos({phi}) / sin({phi}))"
    e = f"({dlam} * sin({phi}))"
    m = _meridian_arc_sql(phi, a, es)
    x = f"CASE WHEN {p}.y = 0D THEN {a!r}D * {dlam} ELSE {n_cot} * sin({e}) END + {false_easting!r}D"
    y = f"CASE WHEN {p}.y = 0D THEN 0D ELSE {m} + {n_cot} * (1D - cos({e})) END + {false_northing!r}D"
    return f"named_struct('x', {x}, 'y', {y})"


def project_parts_sql(parts: str = "parts") -> str:
    """Every vertex of the geometry projected to the national polyconic system."""
    return f"transform({parts}, pp -> transform(pp, rr -> transform(rr, v -> {polyconic_point_sql('v')})))"


def bbox_sql(parts: str = "parts") -> str:
    verts = f"flatten(flatten({parts}))"
    return (
        f"named_struct('xmin', array_min(transform({verts}, p -> p.x)), 'xmax', array_max(transform({verts}, p -> p.x)), "
        f"'ymin', array_min(transform({verts}, p -> p.y)), 'ymax', array_max(transform({verts}, p -> p.y)))"
    )


def strictly_within_sql(px: str, py: str, edges: str, odd: str = "false") -> str:
    """True when a point lies on none of the edges and a ray from it to the right crosses an odd number of them.

    With all edges of a polygon this is its interior without holes. ``odd`` tells whether an odd number of further
    edges is crossed that ``edges`` does not list.
    """
    on_edge = (
        f"exists({edges}, e -> (e.bx - e.ax) * ({py} - e.ay) - (e.by - e.ay) * ({px} - e.ax) = 0D "
        f"AND {px} BETWEEN least(e.ax, e.bx) AND greatest(e.ax, e.bx) AND {py} BETWEEN least(e.ay, e.by) AND greatest(e.ay, e.by))"
    )
    crossed = f"(e.ay > {py}) != (e.by > {py}) AND {px} < try_divide((e.bx - e.ax) * ({py} - e.ay), e.by - e.ay) + e.ax"
    return f"(NOT {on_edge} AND (size(filter({edges}, e -> {crossed})) % 2 = 1) != {odd})"


def segments_sql(parts: str = "parts") -> str:
    """All boundary segments (outer rings and holes) as ``array<struct<ax,ay,bx,by>>``, zero-length ones dropped."""
    segs = (
        f"flatten(transform(flatten({parts}), r -> transform(sequence(0, size(r) - 1), i -> named_struct("
        f"'ax', r[i].x, 'ay', r[i].y, 'bx', r[(i + 1) % size(r)].x, 'by', r[(i + 1) % size(r)].y))))"
    )
    return f"filter({segs}, s -> s.ax != s.bx OR s.ay != s.by)"


def grid_level(extent: float, base: float) -> int:
    """Grid level whose cell side (base * 2^level) is at least ``extent``."""
    if extent <= base:
        return 0
    return int(math.ceil(math.log2(extent / base)))
