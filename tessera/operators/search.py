"""Catalog search: scene filters and the spatial join of requests to scenes.

Box overlap is a range condition, which Spark would plan as a nested loop.  The
join here keys both sides by the lon/lat grid cells their boxes cover
(``cell_deg`` degrees square) and equi-joins on ``(collection, cell)``; the exact
overlap test is a residual.  A pair sharing several cells is kept only in the
cell holding the lower-left corner of the two boxes' intersection, so every pair
comes out once without a distinct.  Skewed cells are split by adaptive execution's
skew join; the smaller side is broadcast only when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.functions import geometry as G
from tessera.functions import parse
from tessera.functions import projection as P
from tessera.operators import areas as A

#: Default lon/lat cell size of the spatial join key, in degrees.
CELL_DEG = 0.1


def scene_index(scenes: DataFrame, *others: str) -> DataFrame:
    """Scene versions with the fields search needs, parsed cloud cover and box among them."""
    return scenes.select("scene_id", "collection", "datetime", "bbox", "footprint",
                         parse.cloud_cover("properties").alias("cloud_cover"), *others)


def by_collection(scenes: DataFrame, collection: str = "optical-l2a") -> DataFrame:
    """Scenes of one collection, compared exactly (case and white space count)."""
    return scenes.filter(F.col("collection") == F.lit(collection)).select("scene_id", "collection", "datetime")


def closed_range(time_col, start, end) -> F.Column:
    """``start 00:00 <= time < end + 1 day``: the end day counts whole."""
    t = F.col(time_col) if isinstance(time_col, str) else time_col
    s = F.to_timestamp_ntz(F.lit(start).cast("date").cast("string")) if isinstance(start, str) else \
        start.cast("timestamp_ntz")
    e = F.date_add(F.lit(end).cast("date"), 1) if isinstance(end, str) else F.date_add(end, 1)
    return (t >= s) & (t < e.cast("timestamp_ntz"))


def half_open_range(time_col, start, end) -> F.Column:
    """``start 00:00 <= time < end 00:00``: the end day is excluded."""
    t = F.col(time_col) if isinstance(time_col, str) else time_col
    s = F.lit(start).cast("date") if isinstance(start, str) else start
    e = F.lit(end).cast("date") if isinstance(end, str) else end
    return (t >= s.cast("timestamp_ntz")) & (t < e.cast("timestamp_ntz"))


def by_date_closed(scenes: DataFrame, start: str = "2024-01-01", end: str = "2024-01-05") -> DataFrame:
    return scenes.filter(closed_range("datetime", start, end)).select("scene_id", "datetime")


def by_date_half_open(scenes: DataFrame, start: str | None = "2024-01-01",
                      end: str | None = "2024-01-05") -> DataFrame:
    """Half-open date filter; an end without a start is an error."""
    if start is None and end is not None:
        raise ValueError("an end date needs a start date on the half-open path")
    if start is None:
        return scenes.filter(F.col("datetime").isNotNull()).select("scene_id", "datetime")
    if end is None:
        # A start alone is a one-millisecond range.
        s = F.lit(start).cast("date").cast("timestamp_ntz")
        cond = (F.col("datetime") >= s) & (F.col("datetime") < s + F.expr("INTERVAL 1 MILLISECOND"))
        return scenes.filter(cond).select("scene_id", "datetime")
    return scenes.filter(half_open_range("datetime", start, end)).select("scene_id", "datetime")


_OPS = {
    "eq": lambda v, x: v == x, "neq": lambda v, x: v != x,
    "lt": lambda v, x: v < x, "lte": lambda v, x: v <= x,
    "gt": lambda v, x: v > x, "gte": lambda v, x: v >= x,
}


def property_predicate(spec: dict, properties: str = "properties") -> F.Column:
    """A STAC-query style ``{property: {op: value}}`` filter as one column, all ANDed.

    Numeric comparisons read the property as a finite decimal number; text
    operators (``startsWith``, ``endsWith``, ``contains``, ``in``) compare the text.
    A missing property fails; an unknown operator raises.
    """
    cond = F.lit(True)
    for key, ops in spec.items():
        text = parse.prop(properties, key)
        for op, value in ops.items():
            if op in _OPS:
                if isinstance(value, (int, float)):
                    term = _OPS[op](parse.parse_decimal(text), F.lit(float(value)))
                else:
                    term = _OPS[op](text, F.lit(value))
            elif op == "startsWith":
                term = text.startswith(value)
            elif op == "endsWith":
                term = text.endswith(value)
            elif op == "contains":
                term = text.contains(value)
            elif op == "in":
                term = text.isin(list(value))
            else:
                raise ValueError(f"unknown property operator {op!r}")
            cond = cond & F.coalesce(term, F.lit(False))
    return cond


def by_properties(scenes: DataFrame, spec: dict | None = None) -> DataFrame:
    spec = spec if spec is not None else {parse.CLOUD_KEY: {"lt": 95}}
    return (scenes.filter(property_predicate(spec))
            .select("scene_id", parse.cloud_cover("properties").alias("cloud_cover")))


def bands_select(scenes: DataFrame, bands: list[str] | None = ("B02", "B03", "B04")) -> DataFrame:
    """Each scene's assets reduced to the listed bands (exact names); None keeps all."""
    assets = F.col("assets")
    if bands is not None:
        keep = F.array(*[F.lit(b) for b in bands])
        assets = F.map_filter(assets, lambda k, v: F.array_contains(keep, k))
    return (scenes.select("scene_id", F.explode(assets).alias("band", "a"))
            .select("scene_id", "band", F.col("a.href").alias("href"), F.col("a.type").alias("type")))


# ------------------------------------------------------------------ spatial join

def _cells(box: str, cell_deg: float) -> F.Column:
    """``struct<cx, cy>`` of every join cell a lon/lat box covers."""
    c = F.lit(cell_deg)
    return F.flatten(F.transform(
        F.sequence(F.floor(F.col(f"{box}.xmin") / c), F.floor(F.col(f"{box}.xmax") / c)),
        lambda cx: F.transform(
            F.sequence(F.floor(F.col(f"{box}.ymin") / c), F.floor(F.col(f"{box}.ymax") / c)),
            lambda cy: F.struct(cx.alias("cx"), cy.alias("cy")))))


def box_join(left: DataFrame, right: DataFrame, keys=(), cell_deg: float = CELL_DEG,
             left_box: str = "box", right_box: str = "bbox", salt: int = 1) -> DataFrame:
    """All pairs whose lon/lat boxes meet (touching included), each pair once.

    ``keys`` are further equi-join columns present on both sides.  With ``salt``
    above 1, rows of ``left`` (the smaller side) are repeated ``salt`` times and rows
    of ``right`` spread over the copies by a hash, so a hot cell, where most scenes
    and areas sit, is split across ``salt`` tasks instead of one.
    """
    lk = left.withColumn("_cell", F.explode(_cells(left_box, cell_deg)))
    rk = right.withColumn("_cell", F.explode(_cells(right_box, cell_deg)))
    if salt > 1:
        lk = lk.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt - 1))))
        spread = F.xxhash64(*[F.col(c) for c in right.columns])
        rk = rk.withColumn("_salt", F.pmod(spread, F.lit(salt)).cast("int"))
        keys = (*keys, "_salt")
    lb, rb = F.col(f"{left_box}"), F.col(f"{right_box}")
    cond = [lk["_cell"] == rk["_cell"]] + [lk[k] == rk[k] for k in keys]
    j = lk.join(rk, cond, "inner")
    overlap = ((lb["xmin"] <= rb["xmax"]) & (rb["xmin"] <= lb["xmax"])
               & (lb["ymin"] <= rb["ymax"]) & (rb["ymin"] <= lb["ymax"]))
    c = F.lit(cell_deg)
    home = ((lk["_cell"]["cx"] == F.floor(F.greatest(lb["xmin"], rb["xmin"]) / c))
            & (lk["_cell"]["cy"] == F.floor(F.greatest(lb["ymin"], rb["ymin"]) / c)))
    j = j.filter(overlap & home)
    j = j.drop(lk["_cell"]).drop(rk["_cell"])
    for k in keys:
        j = j.drop(rk[k])
        if k.startswith("_"):
            j = j.drop(lk[k])
    return j


def join_bbox(features: DataFrame, scenes: DataFrame, cell_deg: float = CELL_DEG) -> DataFrame:
    """Every (area, scene) whose lon/lat boxes meet; no date or collection filter."""
    a = A.with_lonlat_box(A.areas(features)).select("aoi_id", "box")
    s = scenes.select("scene_id", "bbox")
    return box_join(a, s, cell_deg=cell_deg).select("aoi_id", "scene_id")


def request_boxes(requests: DataFrame, features: DataFrame) -> DataFrame:
    """Requests joined to their area's lon/lat box (requests without an area drop)."""
    a = A.with_lonlat_box(A.areas(features)).select("aoi_id", "box")
    return requests.join(a, "aoi_id", "inner")


def _month(d) -> F.Column:
    """Months since year 0 of a date or timestamp: the join's time key."""
    return F.year(d) * 12 + F.month(d) - 1


#: Default number of ways each spatial join cell is split across tasks.
SALT = 8


def search(requests: DataFrame, features: DataFrame, scenes: DataFrame,
           dates: str = "closed", cell_deg: float = CELL_DEG,
           scene_cols=("datetime", "cloud_cover"), salt: int = SALT) -> DataFrame:
    """Requests matched to scenes by collection, dates, cloud limit and box.

    ``dates="closed"``: with both dates set, ``start <= datetime < end + 1 day``,
    else no date filter.  ``dates="half_open"``: both set gives ``[start, end)``,
    a start alone a one-millisecond range, an end alone matches nothing.  Scenes
    with a null datetime never match.  Returns ``request_id, aoi_id, scene_id`` and
    ``scene_cols``.
    """
    r = request_boxes(requests.select("request_id", "aoi_id", "collection", "start_date", "end_date",
                                      "max_cloud_cover"), features)
    s = scene_index(scenes, *[c for c in scene_cols if c not in ("datetime", "cloud_cover")]).filter(F.col("datetime").isNotNull())
    s = s.select("scene_id", "collection", "bbox", *[c for c in scene_cols])
    sd, ed = F.col("start_date"), F.col("end_date")
    # Requests with a date range also join on the month, so a hot cell's scenes of
    # other months never reach them; requests without one join on place only.
    if dates == "closed":
        first, last = F.when(ed.isNotNull(), sd), F.when(sd.isNotNull(), ed)
        undated = r.filter(sd.isNull() | ed.isNull())
    else:
        first, last = sd, F.coalesce(ed, sd)
        undated = r.filter(sd.isNull() & ed.isNull())
    first, last = _month(first), _month(last)
    dated = r.filter(first.isNotNull() & (first <= last)).withColumn(
        "_month", F.explode(F.sequence(first, last)))
    s_month = s.withColumn("_month", _month(F.col("datetime")))
    j = box_join(dated, s_month, keys=("collection", "_month"), cell_deg=cell_deg, salt=salt)
    j = j.unionByName(box_join(undated, s, keys=("collection",), cell_deg=cell_deg, salt=salt))
    t = F.col("datetime")
    if dates == "closed":
        date_ok = F.when(sd.isNotNull() & ed.isNotNull(), closed_range(t, sd, ed)).otherwise(F.lit(True))
    elif dates == "half_open":
        one_ms = sd.cast("timestamp_ntz") + F.expr("INTERVAL 1 MILLISECOND")
        date_ok = (F.when(sd.isNotNull() & ed.isNotNull(), half_open_range(t, sd, ed))
                   .when(sd.isNotNull(), (t >= sd.cast("timestamp_ntz")) & (t < one_ms))
                   .when(ed.isNotNull(), F.lit(False))
                   .otherwise(F.lit(True)))
    else:
        raise ValueError(f"unknown date rule {dates!r}")
    cloud_ok = F.col("max_cloud_cover").isNull() | F.coalesce(
        F.col("cloud_cover") < F.col("max_cloud_cover"), F.lit(False))
    j = j.filter(date_ok & cloud_ok)
    return j.select("request_id", "aoi_id", "scene_id", *scene_cols)


def sql_segments_meet(a: str, b: str) -> str:
    """SQL: closed segments a and b share at least one point."""
    A1, A2, B1, B2 = ((f"{a}.x1", f"{a}.y1"), (f"{a}.x2", f"{a}.y2"), (f"{b}.x1", f"{b}.y1"), (f"{b}.x2", f"{b}.y2"))

    def orient(p, q, r):
        return f"signum(({q[0]} - {p[0]}) * ({r[1]} - {p[1]}) - ({q[1]} - {p[1]}) * ({r[0]} - {p[0]}))"
    boxes = (f"LEAST({a}.x1, {a}.x2) <= GREATEST({b}.x1, {b}.x2) AND LEAST({b}.x1, {b}.x2) <= GREATEST({a}.x1, {a}.x2)"
             f" AND LEAST({a}.y1, {a}.y2) <= GREATEST({b}.y1, {b}.y2) AND LEAST({b}.y1, {b}.y2) <= GREATEST({a}.y1, {a}.y2)")
    return (f"({orient(A1, A2, B1)} * {orient(A1, A2, B2)} <= 0 AND "
            f"{orient(B1, B2, A1)} * {orient(B1, B2, A2)} <= 0 AND {boxes})")


def sql_shapes_meet(edges_a: str, edges_b: str, verts_a: str, verts_b: str) -> str:
    """SQL: two polygon sets meet: edges cross or touch, or one holds a vertex of the other."""
    a, b, v, w = P.fresh("a"), P.fresh("b"), P.fresh("v"), P.fresh("w")
    cross = f"exists({edges_a}, {a} -> exists({edges_b}, {b} -> {sql_segments_meet(a, b)}))"
    a_in_b = f"exists({verts_a}, {v} -> {G.sql_point_in_area(edges_b, f'{v}.x', f'{v}.y')})"
    b_in_a = f"exists({verts_b}, {w} -> {G.sql_point_in_area(edges_a, f'{w}.x', f'{w}.y')})"
    # Most shapes compared do meet, which a vertex tells sooner than all pairs of edges.
    return f"({a_in_b} OR {b_in_a} OR {cross})"


def refine_polygon(matches: DataFrame, features: DataFrame, scenes: DataFrame) -> DataFrame:
    """Keeps matches whose scene footprint meets some feature of the area, in lon/lat.

    Matches outnumber areas and scenes by far.  They take the short footprints along to the
    join with the areas, whose outlines are many times longer and never travel with a match.
    """
    a = A.with_lonlat_box(A.areas(features)).select("aoi_id", "lonlat")
    q = P.fresh("q")
    a = a.select("aoi_id", F.expr(A._edges("lonlat")).alias("a_edges"),
                 F.expr(f"flatten(transform(lonlat, {q} -> {G.sql_vertices(f'{q}.geom')}))").alias("a_verts"))
    s = scenes.select("scene_id", F.expr(G.sql_feature_edges("footprint", "0")).alias("s_edges"),
                      F.expr(G.sql_vertices("footprint")).alias("s_verts"))
    j = matches.join(s, "scene_id").join(a, "aoi_id")
    return j.filter(F.expr(sql_shapes_meet("a_edges", "s_edges", "a_verts", "s_verts"))).drop(
        "a_edges", "s_edges", "a_verts", "s_verts")


def count_per_request(requests: DataFrame, matches: DataFrame) -> DataFrame:
    """Matched scenes per request, zeros included."""
    n = matches.groupBy("request_id").agg(F.count_distinct("scene_id").alias("n_scenes"))
    return (requests.select("request_id").join(n, "request_id", "left")
            .select("request_id", F.coalesce("n_scenes", F.lit(0)).cast("long").alias("n_scenes")))


def first_n(matches: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` matches of each request by (datetime, scene_id)."""
    w = Window.partitionBy("request_id").orderBy("datetime", "scene_id")
    return (matches.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("request_id", "scene_id", "datetime", F.col("rank").cast("int").alias("rank")))


def unmatched(requests: DataFrame, matches: DataFrame) -> DataFrame:
    """Requests with no match, whatever the cause."""
    return (requests.join(matches.select("request_id"), "request_id", "left_anti")
            .select("request_id", "aoi_id", "collection"))


def refresh_plan(requests: DataFrame, features: DataFrame, items: DataFrame) -> DataFrame:
    """Matches that differ between a request's submission and now, as added, removed or updated.

    Every version of a scene is valid from its publication until the next one's, so a
    single search over all versions finds both what matches now and what matched when
    each request was submitted.  ``updated_at`` is that of the scene's latest version.
    """
    versions = items.dropDuplicates(["scene_id", "updated_at"])
    of_scene = Window.partitionBy("scene_id")
    versions = versions.withColumns({
        "until": F.lead("updated_at").over(of_scene.orderBy("updated_at")),
        "newest": F.max("updated_at").over(of_scene)})
    found = search(requests, features, versions, scene_cols=("datetime", "cloud_cover", "updated_at", "until", "newest"))
    found = found.join(requests.select("request_id", "submitted_at"), "request_id")
    published, until, asked = F.col("updated_at"), F.col("until"), F.col("submitted_at")
    then = (published <= asked) & (until.isNull() | (until > asked))
    both = found.groupBy("request_id", "scene_id").agg(
        F.max(F.when(until.isNull(), published)).alias("now"), F.max(F.when(then, published)).alias("then"),
        F.max("newest").alias("updated_at"))
    change = (F.when(F.col("then").isNull(), F.when(F.col("now").isNotNull(), F.lit("added")))
              .when(F.col("now").isNull(), F.lit("removed")).when(F.col("now") != F.col("then"), F.lit("updated")))
    return both.withColumn("change", change).filter(F.col("change").isNotNull()).select("request_id", "scene_id", "change", "updated_at")


# ------------------------------------------------------------------ reference SQL
# DuckDB statements over the raw tables registered as views, stating what the
# search jobs return; the test suite compares the jobs with them.

_MATCHES = """s.datetime IS NOT NULL AND s.collection = r.collection
        AND (r.start_date IS NULL OR r.end_date IS NULL
             OR (s.datetime >= CAST(r.start_date AS TIMESTAMP)
                 AND s.datetime < CAST(r.end_date + INTERVAL 1 DAY AS TIMESTAMP)))
        AND (r.max_cloud_cover IS NULL OR s.cloud_cover < r.max_cloud_cover)
        AND s.bbox.xmin <= b.xmax AND b.xmin <= s.bbox.xmax
        AND s.bbox.ymin <= b.ymax AND b.ymin <= s.bbox.ymax"""


def _search_ctes() -> str:
    return """
WITH req AS (SELECT DISTINCT ON (request_id) * FROM cube_requests ORDER BY request_id),
scn AS (SELECT * FROM scene_items
        QUALIFY row_number() OVER (PARTITION BY scene_id ORDER BY updated_at DESC) = 1),
cc AS (SELECT scene_id, regexp_replace(element_at(properties, 'eo:cloud_cover')[1],
                                       '^\\s+|\\s+$', '', 'g') AS t FROM scn),
scn2 AS (SELECT s.scene_id, s.collection, s.datetime, s.bbox,
                CASE WHEN regexp_full_match(cc.t, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
                     THEN CAST(cc.t AS DOUBLE) END AS cloud_cover
         FROM scn s JOIN cc USING (scene_id)),
verts AS (SELECT aoi_id, epsg, v.x AS x, v.y AS y
          FROM (SELECT aoi_id, epsg, unnest(flatten(flatten(geom))) AS v FROM aoi_features)),
""" + P.sql_lonlat_vertices("verts") + """,
box AS (SELECT aoi_id, min(lon) AS xmin, min(lat) AS ymin, max(lon) AS xmax, max(lat) AS ymax
        FROM ll GROUP BY aoi_id),
m AS (SELECT r.request_id, s.scene_id, s.datetime, s.cloud_cover
      FROM req r JOIN box b ON r.aoi_id = b.aoi_id
      JOIN scn2 s ON s.collection = r.collection
      WHERE """ + _MATCHES + """)
"""


SCENES_SEARCH_SQL = _search_ctes() + "SELECT request_id, scene_id, datetime, cloud_cover FROM m"

SCENES_COUNT_SQL = _search_ctes() + """
SELECT r.request_id, count(DISTINCT m.scene_id) AS n_scenes
FROM req r LEFT JOIN m USING (request_id) GROUP BY r.request_id"""

REQUESTS_UNMATCHED_SQL = _search_ctes() + """
SELECT request_id, aoi_id, collection FROM req WHERE request_id NOT IN (SELECT request_id FROM m)"""

SCENES_FIRST_N_SQL = _search_ctes() + """
SELECT request_id, scene_id, datetime, rank FROM (
  SELECT request_id, scene_id, datetime,
         CAST(row_number() OVER (PARTITION BY request_id ORDER BY datetime, scene_id) AS INTEGER) AS rank
  FROM m) WHERE rank <= 5"""

#: Each request's matches among the versions of its time, and among those of now.
CUBE_REFRESH_PLAN_SQL = _search_ctes() + """,
published AS (SELECT DISTINCT ON (scene_id, updated_at) *, regexp_replace(element_at(properties, 'eo:cloud_cover')[1],
                                                                          '^\\s+|\\s+$', '', 'g') AS t FROM scene_items),
versions AS (SELECT *, CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN CAST(t AS DOUBLE) END AS cloud_cover
             FROM published),
seen AS (SELECT r.request_id, s.scene_id, s.updated_at, b.aoi_id IS NOT NULL AND """ + _MATCHES + """ AS fits
         FROM req r JOIN versions s ON s.updated_at <= r.submitted_at LEFT JOIN box b ON r.aoi_id = b.aoi_id
         QUALIFY row_number() OVER (PARTITION BY r.request_id, s.scene_id ORDER BY s.updated_at DESC) = 1),
before AS (SELECT request_id, scene_id, updated_at FROM seen WHERE fits),
latest AS (SELECT scene_id, max(updated_at) AS updated_at FROM scene_items GROUP BY scene_id),
after AS (SELECT request_id, scene_id, updated_at FROM m JOIN latest USING (scene_id))
SELECT request_id, scene_id, CASE WHEN before.scene_id IS NULL THEN 'added' WHEN after.scene_id IS NULL THEN 'removed' ELSE 'updated' END AS change,
       latest.updated_at
FROM before FULL JOIN after USING (request_id, scene_id) JOIN latest USING (scene_id)
WHERE before.updated_at IS DISTINCT FROM after.updated_at"""

#: Each request's newest match, with the number of its matches.
REQUEST_LATEST_SCENE_SQL = _search_ctes() + """,
latest AS (SELECT scene_id, max(updated_at) AS updated_at FROM scene_items GROUP BY scene_id)
SELECT request_id, scene_id, datetime, cloud_cover, updated_at, count(*) OVER (PARTITION BY request_id) AS n_scenes
FROM m JOIN latest USING (scene_id)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY datetime DESC, scene_id DESC) = 1"""
