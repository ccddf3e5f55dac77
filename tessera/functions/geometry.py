"""Polygon geometry as Spark column expressions.

A geometry is ``array<array<array<struct<x, y>>>>``: parts, then rings (0 is the
shell, the rest holes), then vertices.  An area is the union of its features; a
point is inside a feature when a ray to +x crosses its rings an odd number of
times, and inside the area when it is inside any feature.

Edge test used throughout (no division, so it is exact in double arithmetic): the
edge from (x1, y1) to (x2, y2) is crossed by the ray from (x, y) when
``(y1 > y) != (y2 > y)`` and ``((x2-x1)*(y-y1) - (x-x1)*(y2-y1)) * sign(y2-y1) > 0``.
Every ring is closed implicitly by an edge from its last vertex to its first.

Raster masks are not evaluated per cell and per edge.  For each grid row the edges
that straddle the row's centre line give, per edge, the first column it no longer
crosses; sorting those thresholds per feature yields the row's inside spans
``[lo, hi)`` in column indices.  That costs O(edges) per row instead of per cell.

The larger expressions are generated as SQL text (see ``projection``) and parsed
once; arguments are column names, lambda variables or SQL snippets.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.projection import fresh, sql_let

EDGE_TYPE = "struct<f:int,x1:double,y1:double,x2:double,y2:double>"
SPAN_TYPE = "ARRAY<STRUCT<lo: BIGINT, hi: BIGINT>>"
_ZERO_M = "named_struct('a', 0.0D, 'mx', 0.0D, 'my', 0.0D)"


def sql_vertices(geom: str) -> str:
    return f"flatten(flatten({geom}))"


def sql_bbox(geom: str) -> str:
    """SQL: ``struct<xmin, ymin, xmax, ymax>`` over every vertex of a geometry."""
    def body(vs):
        v = fresh("v")
        return (f"named_struct('xmin', array_min(transform({vs}, {v} -> {v}.x)), "
                f"'ymin', array_min(transform({vs}, {v} -> {v}.y)), "
                f"'xmax', array_max(transform({vs}, {v} -> {v}.x)), "
                f"'ymax', array_max(transform({vs}, {v} -> {v}.y)))")
    return sql_let(sql_vertices(geom), body)


def sql_ring_edges(ring: str, feature: str) -> str:
    """SQL: edges of one ring, closed from the last vertex to the first."""
    i = fresh("i")
    k = f"size({ring})"
    return (f"transform(filter(sequence(0, {k} - 1), {i} -> {i} >= 0 AND {i} < {k}), {i} -> "
            f"named_struct('f', CAST({feature} AS INT), 'x1', {ring}[{i}].x, 'y1', {ring}[{i}].y, "
            f"'x2', {ring}[({i} + 1) % {k}].x, 'y2', {ring}[({i} + 1) % {k}].y))")


def sql_feature_edges(geom: str, feature: str) -> str:
    """SQL: all edges of a geometry; part p of feature f is numbered ``f * 1000 + p``."""
    p, pi, r = fresh("p"), fresh("pi"), fresh("r")
    return (f"flatten(flatten(transform({geom}, ({p}, {pi}) -> transform({p}, {r} -> "
            f"{sql_ring_edges(r, f'({feature}) * 1000 + {pi}')}))))")


def sql_crossed(e: str, x: str, y: str) -> str:
    """SQL: the exact edge-crossing test of the ray from (x, y) towards +x."""
    return (f"((({e}.y1 > {y}) <> ({e}.y2 > {y})) AND ((({e}.x2 - {e}.x1) * ({y} - {e}.y1) "
            f"- ({x} - {e}.x1) * ({e}.y2 - {e}.y1)) * signum({e}.y2 - {e}.y1) > 0))")


def _sql_threshold(e: str, yc: str, res: str, lo: str, hi: str) -> str:
    """SQL: first column index the edge no longer crosses, clamped to [lo, hi].

    Estimated from the intersection abscissa, then corrected with the exact test
    at its two neighbouring cells.
    """
    x_int = f"({e}.x1 + ({e}.x2 - {e}.x1) * ({yc} - {e}.y1) / ({e}.y2 - {e}.y1))"
    t0 = f"LEAST(GREATEST(CEIL({x_int} / {res} - 0.5D), {lo} - 1), {hi} + 1)"

    def fix(t):
        at = sql_crossed(e, f"(({t}) + 0.5D) * {res}", yc)
        at_prev = sql_crossed(e, f"(({t}) - 1 + 0.5D) * {res}", yc)
        return (f"CAST(LEAST(GREATEST({t} + CASE WHEN {at} THEN 1 ELSE 0 END "
                f"- CASE WHEN NOT {at_prev} THEN 1 ELSE 0 END, {lo}), {hi}) AS BIGINT)")
    return sql_let(t0, fix)


def sql_merge_spans(spans: str) -> str:
    """SQL: union of ``[lo, hi)`` spans, sorted and merged."""
    s, acc = fresh("s"), fresh("acc")
    last = f"element_at({acc}, -1)"
    return (f"aggregate(array_sort(filter({spans}, {s} -> {s}.lo < {s}.hi)), CAST(array() AS {SPAN_TYPE}), "
            f"({acc}, {s}) -> CASE WHEN size({acc}) > 0 AND {s}.lo <= {last}.hi "
            f"THEN concat(slice({acc}, 1, size({acc}) - 1), array(named_struct('lo', {last}.lo, "
            f"'hi', GREATEST({last}.hi, {s}.hi)))) ELSE concat({acc}, array({s})) END)")


def sql_row_spans(edges: str, yc: str, res: str, lo: str, hi: str) -> str:
    """SQL: inside spans ``[lo, hi)`` of the grid row whose centre line is ``yc``."""
    e, c, acc = fresh("e"), fresh("c"), fresh("acc")
    hi1 = f"({hi} + 1)"
    thr = (f"array_sort(transform(filter({edges}, {e} -> ({e}.y1 > {yc}) <> ({e}.y2 > {yc})), {e} -> "
           f"named_struct('f', {e}.f, 't', {_sql_threshold(e, yc, res, lo, hi1)})))")
    init = f"named_struct('f', -1, 'open', CAST(NULL AS BIGINT), 'out', CAST(array() AS {SPAN_TYPE}))"
    step = (f"({acc}, {c}) -> CASE WHEN {c}.f <> {acc}.f OR {acc}.open IS NULL "
            f"THEN named_struct('f', {c}.f, 'open', {c}.t, 'out', {acc}.out) "
            f"ELSE named_struct('f', {c}.f, 'open', CAST(NULL AS BIGINT), "
            f"'out', concat({acc}.out, array(named_struct('lo', {acc}.open, 'hi', {c}.t)))) END")
    return sql_merge_spans(f"aggregate({thr}, {init}, {step}).out")


def sql_grid_row_spans(edges: str, res: str, ix_min: str, ix_max: str, iy_min: str, iy_max: str) -> str:
    """SQL: ``array<struct<iy, spans>>`` for every grid row, bottom to top."""
    iy = fresh("iy")
    spans = sql_let(f"({iy} + 0.5D) * {res}", lambda yc: sql_row_spans(edges, yc, res, ix_min, ix_max))
    return f"transform(sequence({iy_min}, {iy_max}), {iy} -> named_struct('iy', {iy}, 'spans', {spans}))"


def sql_point_in_area(edges: str, x: str, y: str) -> str:
    """SQL: even-odd per feature, then any feature: the exact test at one point."""
    e, f, h = fresh("e"), fresh("f"), fresh("h")
    return sql_let(f"transform(filter({edges}, {e} -> {sql_crossed(e, x, y)}), {e} -> {e}.f)", lambda hits: (
        f"exists(array_distinct(transform({edges}, {e} -> {e}.f)), "
        f"{f} -> size(filter({hits}, {h} -> {h} = {f})) % 2 = 1)"))


# ---------------------------------------------------------------- area and centroid

def _sql_ring_moments(ring: str) -> str:
    """SQL: signed shoelace area and first moments of one ring (implicitly closed).

    Vertices are taken relative to the first one, so that large map coordinates don't
    cost the small area its digits.
    """
    i, acc, t = fresh("i"), fresh("acc"), fresh("t")
    k = f"size({ring})"
    a, b = f"{ring}[{i}]", f"{ring}[({i} + 1) % {k}]"
    ox, oy = f"coalesce(get({ring}, 0).x, 0D)", f"coalesce(get({ring}, 0).y, 0D)"
    ax, ay, bx, by = f"({a}.x - {ox})", f"({a}.y - {oy})", f"({b}.x - {ox})", f"({b}.y - {oy})"
    terms = (f"transform(filter(sequence(0, {k} - 1), {i} -> {i} >= 0 AND {i} < {k}), {i} -> named_struct("
             f"'c', {ax} * {by} - {bx} * {ay}, 'sx', {ax} + {bx}, 'sy', {ay} + {by}))")
    return (f"aggregate({terms}, {_ZERO_M}, ({acc}, {t}) -> named_struct('a', {acc}.a + {t}.c / 2, "
            f"'mx', {acc}.mx + {t}.c * {t}.sx / 6, 'my', {acc}.my + {t}.c * {t}.sy / 6), "
            f"{acc} -> named_struct('a', {acc}.a, 'mx', {acc}.mx + {acc}.a * {ox}, 'my', {acc}.my + {acc}.a * {oy}))")


def sql_shoelace_moments(geom: str) -> str:
    """SQL: area and moments of a polygon's rings: shell positive, holes subtracted.

    Exact for simple shells with disjoint holes inside them.
    """
    p, r, ri, acc, t = fresh("p"), fresh("r"), fresh("ri"), fresh("acc"), fresh("t")
    per_ring = (f"flatten(transform({geom}, {p} -> transform({p}, ({r}, {ri}) -> named_struct("
                f"'role', CASE WHEN {ri} = 0 THEN 1.0D ELSE -1.0D END, 'm', {_sql_ring_moments(r)}))))")
    return (f"aggregate({per_ring}, {_ZERO_M}, ({acc}, {t}) -> named_struct("
            f"'a', {acc}.a + {t}.role * abs({t}.m.a), "
            f"'mx', {acc}.mx + {t}.role * signum({t}.m.a) * {t}.m.mx, "
            f"'my', {acc}.my + {t}.role * signum({t}.m.a) * {t}.m.my))")


def _x_at(e: str, y: str) -> str:
    return f"({e}.x1 + ({e}.x2 - {e}.x1) * (({y}) - {e}.y1) / ({e}.y2 - {e}.y1))"


def _sql_segments_cross(a: str, b: str) -> str:
    A1, A2, B1, B2 = (f"{a}.x1", f"{a}.y1"), (f"{a}.x2", f"{a}.y2"), (f"{b}.x1", f"{b}.y1"), (f"{b}.x2", f"{b}.y2")

    def o(p, q, r):
        return f"signum(({q[0]} - {p[0]}) * ({r[1]} - {p[1]}) - ({q[1]} - {p[1]}) * ({r[0]} - {p[0]}))"
    return (f"({o(A1, A2, B1)} * {o(A1, A2, B2)} < 0 AND {o(B1, B2, A1)} * {o(B1, B2, A2)} < 0)")


def _sql_cross_y(a: str, b: str) -> str:
    dax, day = f"({a}.x2 - {a}.x1)", f"({a}.y2 - {a}.y1)"
    dbx, dby = f"({b}.x2 - {b}.x1)", f"({b}.y2 - {b}.y1)"
    t = f"((({b}.x1 - {a}.x1) * {dby} - ({b}.y1 - {a}.y1) * {dbx}) / ({dax} * {dby} - {day} * {dbx}))"
    return f"({a}.y1 + {t} * {day})"


def sql_union_moments(edges: str) -> str:
    """SQL: exact area and first moments of a union of features given by their edges.

    The plane is cut into horizontal slabs at every vertex and at every crossing of
    edges of different features.  Inside a slab no edges cross, so each union span
    is bounded by two fixed edges and its width is linear in y: the midpoint rule is
    exact for the area and Simpson's rule for the first moments.
    """
    E = edges
    a, b, e, i, s = fresh("a"), fresh("b"), fresh("e"), fresh("i"), fresh("s")
    ys_cross = (f"flatten(transform({E}, {a} -> transform(filter({E}, {b} -> {b}.f > {a}.f AND "
                f"{_sql_segments_cross(a, b)}), {b} -> {_sql_cross_y(a, b)})))")
    ys = f"array_sort(array_distinct(concat(transform({E}, {e} -> {e}.y1), {ys_cross})))"

    span_t = f"ARRAY<STRUCT<lo: DOUBLE, hi: DOUBLE, elo: {EDGE_TYPE.upper()}, ehi: {EDGE_TYPE.upper()}>>"

    def per_slab(sl):
        def with_mid(ym):
            live, c, acc, sp = fresh("e"), fresh("c"), fresh("acc"), fresh("sp")
            xs = (f"array_sort(transform(filter({E}, {live} -> ({live}.y1 > {ym}) <> ({live}.y2 > {ym})), "
                  f"{live} -> named_struct('f', {live}.f, 'x', {_x_at(live, ym)}, 'e', {live})))")
            init = (f"named_struct('f', -1, 'ox', CAST(NULL AS DOUBLE), 'oe', CAST(NULL AS {EDGE_TYPE.upper()}), "
                    f"'out', CAST(array() AS {span_t}))")
            pair = (f"({acc}, {c}) -> CASE WHEN {c}.f <> {acc}.f OR {acc}.ox IS NULL "
                    f"THEN named_struct('f', {c}.f, 'ox', {c}.x, 'oe', {c}.e, 'out', {acc}.out) "
                    f"ELSE named_struct('f', {c}.f, 'ox', CAST(NULL AS DOUBLE), "
                    f"'oe', CAST(NULL AS {EDGE_TYPE.upper()}), 'out', concat({acc}.out, array(named_struct("
                    f"'lo', {acc}.ox, 'hi', {c}.x, 'elo', {acc}.oe, 'ehi', {c}.e)))) END")
            paired = f"aggregate({xs}, {init}, {pair}).out"
            last = f"element_at({acc}, -1)"
            merged = (f"aggregate(array_sort({paired}), CAST(array() AS {span_t}), ({acc}, {sp}) -> "
                      f"CASE WHEN size({acc}) > 0 AND {sp}.lo <= {last}.hi THEN concat(slice({acc}, 1, "
                      f"size({acc}) - 1), array(CASE WHEN {sp}.hi > {last}.hi THEN named_struct('lo', {last}.lo, "
                      f"'hi', {sp}.hi, 'elo', {last}.elo, 'ehi', {sp}.ehi) ELSE {last} END)) "
                      f"ELSE concat({acc}, array({sp})) END)")
            m, acc2 = fresh("m"), fresh("acc")
            y0, y1, h = f"{sl}.y0", f"{sl}.y1", f"({sl}.y1 - {sl}.y0)"

            def w(y):
                return f"({_x_at(f'{m}.ehi', y)} - {_x_at(f'{m}.elo', y)})"

            def gx(y):
                return f"(({_x_at(f'{m}.ehi', y)} * {_x_at(f'{m}.ehi', y)} - " \
                       f"{_x_at(f'{m}.elo', y)} * {_x_at(f'{m}.elo', y)}) / 2)"
            return (f"aggregate({merged}, {_ZERO_M}, ({acc2}, {m}) -> named_struct("
                    f"'a', {acc2}.a + {h} * ({m}.hi - {m}.lo), "
                    f"'mx', {acc2}.mx + {h} / 6 * ({gx(y0)} + 4 * {gx(ym)} + {gx(y1)}), "
                    f"'my', {acc2}.my + {h} / 6 * ({y0} * {w(y0)} + 4 * {ym} * {w(ym)} + {y1} * {w(y1)})))")
        return sql_let(f"({sl}.y0 + {sl}.y1) / 2", with_mid)

    def over_ys(yv):
        slabs = (f"filter(transform(sequence(1, GREATEST(size({yv}) - 1, 1)), {i} -> named_struct("
                 f"'y0', try_element_at({yv}, {i}), 'y1', try_element_at({yv}, {i} + 1))), "
                 f"{s} -> {s}.y1 > {s}.y0)")
        sl, acc, t = fresh("sl"), fresh("acc"), fresh("t")
        return (f"aggregate(transform({slabs}, {sl} -> {per_slab(sl)}), {_ZERO_M}, ({acc}, {t}) -> "
                f"named_struct('a', {acc}.a + {t}.a, 'mx', {acc}.mx + {t}.mx, 'my', {acc}.my + {t}.my))")
    return sql_let(ys, over_ys)


# ---------------------------------------------------------------- Column wrappers

def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def vertices(geom) -> Column:
    """All vertices of a geometry, in part, ring and vertex order."""
    return F.flatten(F.flatten(_col(geom)))


def bbox(geom: str) -> Column:
    """``struct<xmin, ymin, xmax, ymax>`` over every vertex of a geometry (SQL text or name)."""
    return F.expr(sql_bbox(geom))


def feature_edges(geom: str, feature: str) -> Column:
    return F.expr(sql_feature_edges(geom, feature))


def grid_row_spans(edges: str, res: str, ix_min: str, ix_max: str, iy_min: str, iy_max: str) -> Column:
    return F.expr(sql_grid_row_spans(edges, res, ix_min, ix_max, iy_min, iy_max))


def span_count(spans: Column) -> Column:
    return F.aggregate(spans, F.lit(0).cast("long"), lambda a, s: a + s["hi"] - s["lo"])


def in_spans(spans: Column, ix: Column) -> Column:
    return F.exists(spans, lambda s: (ix >= s["lo"]) & (ix < s["hi"]))


def row_runs(spans: Column, lo: Column, hi: Column) -> Column:
    """Cells ``lo..hi`` of one grid row as runs that are all inside or all outside.

    ``spans`` are a row's sorted, merged inside spans ``[lo, hi)``.  The result,
    ``array<struct<a, b, inside>>`` with closed runs ``a..b``, covers every cell of
    ``lo..hi`` exactly once, so cells can be exploded per run with a constant flag
    instead of testing every cell against the spans.
    """
    spans = F.coalesce(spans, F.array().cast(SPAN_TYPE))

    def run(a, b, inside):
        return F.struct(F.greatest(a, lo).alias("a"), F.least(b, hi).alias("b"), F.lit(inside).alias("inside"))

    inner = F.transform(spans, lambda s: run(s["lo"], s["hi"] - 1, True))
    starts = F.concat(F.array(lo), F.transform(spans, lambda s: s["hi"]))
    ends = F.concat(F.transform(spans, lambda s: s["lo"] - 1), F.array(hi))
    gaps = F.zip_with(starts, ends, lambda a, b: run(a, b, False))
    return F.filter(F.concat(inner, gaps), lambda r: r["a"] <= r["b"])


def point_in_area(edges: str, x: str, y: str) -> Column:
    return F.expr(sql_point_in_area(edges, x, y))
