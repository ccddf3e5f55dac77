"""WGS 84 transverse Mercator (UTM) as Spark column expressions.

Supported coordinate systems are EPSG 4326 (lon/lat, degrees) and the 120 WGS 84
UTM zones, EPSG 32601..32660 (north) and 32701..32760 (south).  The projection
uses the Krueger series to sixth order in the third flattening n (Karney, "Transverse
Mercator with an accuracy of a few nanometers", J. Geodesy 85, 2011), which is
accurate to well under a millimetre inside a zone and beyond.  The expressions are
built-in functions only.  Intermediate values are bound with ``let`` so that
expression trees stay linear in size when projections nest inside array lambdas.

The CRS of a row is an integer EPSG column, so one expression projects rows of
many zones at once.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS 84 ellipsoid: semi-major axis (m) and flattening.
WGS84_A = 6378137.0
WGS84_F = 1.0 / 298.257223563
# UTM: scale on the central meridian, false easting, false northing in the south (m).
UTM_K0 = 0.9996
UTM_FALSE_EASTING = 500000.0
UTM_FALSE_NORTHING_SOUTH = 10000000.0

LONLAT = 4326

_N = WGS84_F / (2.0 - WGS84_F)
_E = math.sqrt(WGS84_F * (2.0 - WGS84_F))
# Rectifying radius A.
_RECT_A = WGS84_A / (1.0 + _N) * (1.0 + _N ** 2 / 4.0 + _N ** 4 / 64.0 + _N ** 6 / 256.0)
_K0A = UTM_K0 * _RECT_A


def _series(rows):
    """Evaluate coefficient polynomials in n; each row lists (numerator, denominator, power)."""
    return [sum(num / den * _N ** p for num, den, p in row) for row in rows]


# Krueger series coefficients, Karney (2011) eqs. 35 and 36, and the conformal to
# geodetic latitude series; each term is (numerator, denominator, power of n).
ALPHA = _series([
    [(1, 2, 1), (-2, 3, 2), (5, 16, 3), (41, 180, 4), (-127, 288, 5), (7891, 37800, 6)],
    [(13, 48, 2), (-3, 5, 3), (557, 1440, 4), (281, 630, 5), (-1983433, 1935360, 6)],
    [(61, 240, 3), (-103, 140, 4), (15061, 26880, 5), (167603, 181440, 6)],
    [(49561, 161280, 4), (-179, 168, 5), (6601661, 7257600, 6)],
    [(34729, 80640, 5), (-3418889, 1995840, 6)],
    [(212378941, 319334400, 6)],
])
BETA = _series([
    [(1, 2, 1), (-2, 3, 2), (37, 96, 3), (-1, 360, 4), (-81, 512, 5), (96199, 604800, 6)],
    [(1, 48, 2), (1, 15, 3), (-437, 1440, 4), (46, 105, 5), (-1118711, 3870720, 6)],
    [(17, 480, 3), (-37, 840, 4), (-209, 4480, 5), (5569, 90720, 6)],
    [(4397, 161280, 4), (-11, 504, 5), (-830251, 7257600, 6)],
    [(4583, 161280, 5), (-108847, 3991680, 6)],
    [(20648693, 638668800, 6)],
])
DELTA = _series([
    [(2, 1, 1), (-2, 3, 2), (-2, 1, 3), (116, 45, 4), (26, 45, 5), (-2854, 675, 6)],
    [(7, 3, 2), (-8, 5, 3), (-227, 45, 4), (2704, 315, 5), (2323, 945, 6)],
    [(56, 15, 3), (-136, 35, 4), (-1262, 105, 5), (73814, 2835, 6)],
    [(4279, 630, 4), (-332, 35, 5), (-399572, 14175, 6)],
    [(4174, 315, 5), (-144838, 6237, 6)],
    [(601676, 22275, 6)],
])


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_utm(epsg) -> Column:
    """True where the EPSG code is a WGS 84 UTM zone."""
    e = _col(epsg)
    return ((e >= 32601) & (e <= 32660)) | ((e >= 32701) & (e <= 32760))


def is_supported(epsg) -> Column:
    """True for EPSG codes this module can project: 4326 and the UTM zones."""
    e = _col(epsg)
    return (e == LONLAT) | is_utm(e)


def utm_zone_epsg(lon_min, lat_max) -> Column:
    """The lowest-coded UTM zone meeting a lon/lat box: north when ``lat_max >= 0``.

    The zone number is ``floor((lon_min + 180) / 6) + 1``, kept in 1..60.
    """
    zone = F.least(F.greatest(F.floor((_col(lon_min) + 180.0) / 6.0) + 1, F.lit(1)), F.lit(60))
    return (F.when(_col(lat_max) >= 0, F.lit(32600)).otherwise(F.lit(32700)) + zone).cast("int")


# ------------------------------------------------------------------ SQL text
# The expressions are generated as Spark SQL text and parsed once by ``F.expr``:
# building them call by call would cost one JVM round trip per operator.
# Arguments are SQL snippets (column names, lambda variables or expressions).

_names = itertools.count()


def fresh(prefix: str = "v") -> str:
    """A lambda variable name unused elsewhere in generated SQL."""
    return f"{prefix}_{next(_names)}"


def num(v: float) -> str:
    """A double literal."""
    return f"{float(v)!r}D"


def sql_let(value: str, fn) -> str:
    """Bind ``value`` to a fresh lambda variable passed to ``fn``; returns SQL text.

    Keeps expression trees linear in size, and the value is computed once.
    """
    v = fresh("l")
    return f"element_at(transform(array({value}), {v} -> {fn(v)}), 1)"


def sql_xy(x: str, y: str) -> str:
    return f"named_struct('x', {x}, 'y', {y})"


def sql_to_utm(lon: str, lat: str, epsg: str) -> str:
    """SQL: forward projection of (lon, lat) degrees into UTM ``epsg``, as ``struct<x, y>``."""
    start = (f"named_struct('phi', radians({lat}), "
             f"'lam', radians({lon} - (({epsg}) % 100 * 6.0D - 183.0D)), "
             f"'fn', CASE WHEN ({epsg}) >= 32701 THEN {num(UTM_FALSE_NORTHING_SOUTH)} ELSE 0.0D END)")

    def conformal(a):
        tau = f"sinh(atanh(sin({a}.phi)) - {num(_E)} * atanh({num(_E)} * sin({a}.phi)))"
        return sql_let(tau, lambda t: (
            f"named_struct('xi', atan2({t}, cos({a}.lam)), "
            f"'eta', atanh(sin({a}.lam) / sqrt(1.0D + {t} * {t})), 'fn', {a}.fn)"))

    def series(b):
        xi = " + ".join([f"{b}.xi"] + [f"{num(c)} * sin({2 * j} * {b}.xi) * cosh({2 * j} * {b}.eta)"
                                       for j, c in enumerate(ALPHA, 1)])
        eta = " + ".join([f"{b}.eta"] + [f"{num(c)} * cos({2 * j} * {b}.xi) * sinh({2 * j} * {b}.eta)"
                                         for j, c in enumerate(ALPHA, 1)])
        return sql_xy(f"{num(UTM_FALSE_EASTING)} + {num(_K0A)} * ({eta})", f"{b}.fn + {num(_K0A)} * ({xi})")

    return sql_let(sql_let(start, conformal), series)


def sql_to_lonlat_utm(x: str, y: str, epsg: str) -> str:
    """SQL: inverse projection of UTM ``epsg`` metres, as ``struct<x=lon, y=lat>``."""
    start = (f"named_struct('xi', ({y} - CASE WHEN ({epsg}) >= 32701 THEN {num(UTM_FALSE_NORTHING_SOUTH)} "
             f"ELSE 0.0D END) / {num(_K0A)}, 'eta', ({x} - {num(UTM_FALSE_EASTING)}) / {num(_K0A)}, "
             f"'cm', ({epsg}) % 100 * 6.0D - 183.0D)")

    def unseries(a):
        xi = " - ".join([f"{a}.xi"] + [f"{num(c)} * sin({2 * j} * {a}.xi) * cosh({2 * j} * {a}.eta)"
                                       for j, c in enumerate(BETA, 1)])
        eta = " - ".join([f"{a}.eta"] + [f"{num(c)} * cos({2 * j} * {a}.xi) * sinh({2 * j} * {a}.eta)"
                                         for j, c in enumerate(BETA, 1)])
        return f"named_struct('xi', {xi}, 'eta', {eta}, 'cm', {a}.cm)"

    def geodetic(b):
        def lat(c):
            return " + ".join([c] + [f"{num(d)} * sin({2 * j} * {c})" for j, d in enumerate(DELTA, 1)])
        chi = f"asin(sin({b}.xi) / cosh({b}.eta))"
        return sql_xy(f"{b}.cm + degrees(atan2(sinh({b}.eta), cos({b}.xi)))", f"degrees({sql_let(chi, lat)})")

    return sql_let(sql_let(start, unseries), geodetic)


def sql_transform(x: str, y: str, src: str, dst: str) -> str:
    """SQL: a point from ``src`` to ``dst`` as ``struct<x, y>``; equal codes pass exactly."""
    def body(q):
        to_ll = (f"CASE WHEN {q}.s = {LONLAT} THEN {sql_xy(f'{q}.x', f'{q}.y')} "
                 f"ELSE {sql_to_lonlat_utm(f'{q}.x', f'{q}.y', f'{q}.s')} END")
        from_ll = sql_let(to_ll, lambda ll: (
            f"CASE WHEN {q}.d = {LONLAT} THEN {ll} ELSE {sql_to_utm(f'{ll}.x', f'{ll}.y', f'{q}.d')} END"))
        return f"CASE WHEN {q}.s = {q}.d THEN {sql_xy(f'{q}.x', f'{q}.y')} ELSE {from_ll} END"
    return sql_let(f"named_struct('x', CAST({x} AS DOUBLE), 'y', CAST({y} AS DOUBLE), "
                   f"'s', CAST({src} AS INT), 'd', CAST({dst} AS INT))", body)


def sql_transform_geom(geom: str, src: str, dst: str) -> str:
    """SQL: every vertex of a geometry moved from ``src`` to ``dst``, order kept."""
    p, r, v = fresh("p"), fresh("r"), fresh("v")
    moved = (f"transform({geom}, {p} -> transform({p}, {r} -> transform({r}, {v} -> "
             f"{sql_transform(f'{v}.x', f'{v}.y', src, dst)})))")
    return f"CASE WHEN ({src}) = ({dst}) THEN {geom} ELSE {moved} END"


def _sql(c) -> str:
    if isinstance(c, str):
        return c
    if isinstance(c, int):
        return str(c)
    if isinstance(c, float):
        return num(c)
    raise TypeError("pass column names or SQL text")


def lonlat_to_utm(lon, lat, epsg) -> Column:
    """Forward projection of degrees into UTM zone ``epsg``: ``struct<x, y>`` in metres."""
    return F.expr(sql_to_utm(_sql(lon), _sql(lat), _sql(epsg)))


def utm_to_lonlat(x, y, epsg) -> Column:
    """Inverse projection of UTM metres: ``struct<x=lon, y=lat>`` in degrees."""
    return F.expr(sql_to_lonlat_utm(_sql(x), _sql(y), _sql(epsg)))


def transform(x, y, src_epsg, dst_epsg) -> Column:
    """Coordinates from ``src_epsg`` to ``dst_epsg`` as ``struct<x, y>``; equal codes pass exactly.

    Arguments are column names or SQL text; 4326 is lon/lat.
    """
    return F.expr(sql_transform(_sql(x), _sql(y), _sql(src_epsg), _sql(dst_epsg)))


def transform_geom(geom, src_epsg, dst_epsg) -> Column:
    """Every vertex of a part/ring/vertex geometry moved to ``dst_epsg``, order kept."""
    return F.expr(sql_transform_geom(_sql(geom), _sql(src_epsg), _sql(dst_epsg)))


def sql_lonlat_vertices(source: str) -> str:
    """DuckDB SQL: CTEs taking ``source(aoi_id, epsg, x, y)`` vertices to lon/lat.

    The last CTE, ``ll(aoi_id, lon, lat)``, holds every vertex in EPSG 4326 by the
    same series as the column expressions; 4326 rows pass unchanged.  Used by the
    reference SQL that checks the search jobs.
    """
    fn = f"CASE WHEN epsg >= 32701 THEN {UTM_FALSE_NORTHING_SOUTH!r} ELSE 0.0 END"
    un_xi = " ".join(f"- {b!r} * sin({2 * j} * xi) * cosh({2 * j} * eta)" for j, b in enumerate(BETA, 1))
    un_eta = " ".join(f"- {b!r} * cos({2 * j} * xi) * sinh({2 * j} * eta)" for j, b in enumerate(BETA, 1))
    lat = " ".join(f"+ {d!r} * sin({2 * j} * chi)" for j, d in enumerate(DELTA, 1))
    return f"""
    p1 AS (SELECT aoi_id, epsg, x, y, (y - {fn}) / {_K0A!r} AS xi,
                  (x - {UTM_FALSE_EASTING!r}) / {_K0A!r} AS eta, (epsg % 100) * 6.0 - 183.0 AS cm
           FROM {source}),
    p2 AS (SELECT *, xi {un_xi} AS xi_p, eta {un_eta} AS eta_p FROM p1),
    p3 AS (SELECT *, asin(sin(xi_p) / cosh(eta_p)) AS chi, atan2(sinh(eta_p), cos(xi_p)) AS lam FROM p2),
    ll AS (SELECT aoi_id,
                  CASE WHEN epsg = 4326 THEN x ELSE cm + degrees(lam) END AS lon,
                  CASE WHEN epsg = 4326 THEN y ELSE degrees(chi {lat}) END AS lat
           FROM p3)"""


# ------------------------------------------------------------------ staged columns
# The same projection as a chain of plain column stages.  Lambda-bound SQL (above)
# suits per-vertex work inside array functions, but array lambdas are evaluated
# row by row outside generated code; per-pixel work uses these stages instead,
# which whole-stage codegen compiles together with the surrounding plan.

def _false_northing(epsg: Column) -> Column:
    return F.when(epsg >= 32701, F.lit(UTM_FALSE_NORTHING_SOUTH)).otherwise(F.lit(0.0))


def _central_meridian(epsg: Column) -> Column:
    return (epsg % 100) * 6.0 - 183.0


def with_transform(df, x, y, src_epsg, dst_epsg, out: str = "_p"):
    """``df`` plus ``{out}_x, {out}_y``: (x, y) moved from ``src_epsg`` to ``dst_epsg``.

    Arguments are columns or column names; equal codes pass exactly; 4326 is
    lon/lat.  Temporary columns are named ``{out}__*`` and dropped.
    """
    t = lambda n: f"{out}__{n}"
    c = lambda n: F.col(t(n))
    df = df.withColumns({t("x"): _col(x).cast("double"), t("y"): _col(y).cast("double"),
                         t("s"): _col(src_epsg).cast("int"), t("d"): _col(dst_epsg).cast("int")})
    # The series of a null costs nothing, so only points that move are worked out.
    moves = c("s") != c("d")
    df = df.withColumns({t("mx"): F.when(moves, c("x")), t("my"): F.when(moves, c("y"))})
    # UTM to lon/lat (rows whose source is already lon/lat keep their values below).
    df = df.withColumns({t("xi0"): (c("my") - _false_northing(c("s"))) / _K0A,
                         t("eta0"): (c("mx") - UTM_FALSE_EASTING) / _K0A})
    xi1, eta1 = c("xi0"), c("eta0")
    for j, b in enumerate(BETA, 1):
        xi1 = xi1 - b * F.sin(2 * j * c("xi0")) * F.cosh(2 * j * c("eta0"))
        eta1 = eta1 - b * F.cos(2 * j * c("xi0")) * F.sinh(2 * j * c("eta0"))
    df = df.withColumns({t("xi1"): xi1, t("eta1"): eta1})
    df = df.withColumn(t("chi"), F.asin(F.sin(c("xi1")) / F.cosh(c("eta1"))))
    lat = c("chi")
    for j, d in enumerate(DELTA, 1):
        lat = lat + d * F.sin(2 * j * c("chi"))
    from_ll = c("s") == LONLAT
    df = df.withColumns({
        t("lon"): F.when(from_ll, c("mx")).otherwise(
            _central_meridian(c("s")) + F.degrees(F.atan2(F.sinh(c("eta1")), F.cos(c("xi1"))))),
        t("lat"): F.when(from_ll, c("my")).otherwise(F.degrees(lat)),
    })
    # Lon/lat to UTM.
    df = df.withColumns({t("phi"): F.radians(c("lat")),
                         t("lam"): F.radians(c("lon") - _central_meridian(c("d")))})
    df = df.withColumn(t("sp"), F.sin(c("phi")))
    df = df.withColumn(t("tau"), F.sinh(F.atanh(c("sp")) - _E * F.atanh(_E * c("sp"))))
    df = df.withColumns({t("xi"): F.atan2(c("tau"), F.cos(c("lam"))),
                         t("eta"): F.atanh(F.sin(c("lam")) / F.sqrt(1.0 + c("tau") * c("tau")))})
    xs, ys = c("eta"), c("xi")
    for j, a in enumerate(ALPHA, 1):
        xs = xs + a * F.cos(2 * j * c("xi")) * F.sinh(2 * j * c("eta"))
        ys = ys + a * F.sin(2 * j * c("xi")) * F.cosh(2 * j * c("eta"))
    same, to_ll = c("s") == c("d"), c("d") == LONLAT
    df = df.withColumns({
        f"{out}_x": F.when(same, c("x")).when(to_ll, c("lon")).otherwise(UTM_FALSE_EASTING + _K0A * xs),
        f"{out}_y": F.when(same, c("y")).when(to_ll, c("lat")).otherwise(_false_northing(c("d")) + _K0A * ys),
    })
    return df.drop(*[n for n in df.columns if n.startswith(f"{out}__")])


def transform_points(x, y, src: int, dst: int):
    """Arrays of coordinates from ``src`` to ``dst`` by the same series, for work on whole grids in a task."""
    import numpy as np

    def centre(epsg):
        return epsg % 100 * 6.0 - 183.0

    def northing(epsg):
        return UTM_FALSE_NORTHING_SOUTH if epsg >= 32701 else 0.0

    if src == dst:
        return x, y
    with np.errstate(invalid="ignore", over="ignore", divide="ignore"):
        if src != LONLAT:
            xi0, eta0 = (y - northing(src)) / _K0A, (x - UTM_FALSE_EASTING) / _K0A
            xi, eta = xi0, eta0
            for j, b in enumerate(BETA, 1):
                xi = xi - b * np.sin(2 * j * xi0) * np.cosh(2 * j * eta0)
                eta = eta - b * np.cos(2 * j * xi0) * np.sinh(2 * j * eta0)
            chi = np.arcsin(np.sin(xi) / np.cosh(eta))
            x = centre(src) + np.degrees(np.arctan2(np.sinh(eta), np.cos(xi)))
            y = np.degrees(chi + sum(d * np.sin(2 * j * chi) for j, d in enumerate(DELTA, 1)))
        if dst == LONLAT:
            return x, y
        phi, lam = np.radians(y), np.radians(x - centre(dst))
        tau = np.sinh(np.arctanh(np.sin(phi)) - _E * np.arctanh(_E * np.sin(phi)))
        xi, eta = np.arctan2(tau, np.cos(lam)), np.arctanh(np.sin(lam) / np.sqrt(1.0 + tau * tau))
        xs, ys = eta, xi
        for j, a in enumerate(ALPHA, 1):
            xs = xs + a * np.cos(2 * j * xi) * np.sinh(2 * j * eta)
            ys = ys + a * np.sin(2 * j * xi) * np.cosh(2 * j * eta)
        return UTM_FALSE_EASTING + _K0A * xs, northing(dst) + _K0A * ys
