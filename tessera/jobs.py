"""Batch jobs over the service tables: one function per job, taking (spark, root).

``root`` is the folder holding the tables as ``{name}.parquet``.  Each job reads
what it needs, runs the operators and returns a DataFrame without acting on it,
so callers decide whether to write, count or inspect it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import areas as A
from tessera.operators import cube as C
from tessera.operators import files as Fi
from tessera.operators import grid as Gd
from tessera.operators import raster as R
from tessera.operators import requests as Rq
from tessera.operators import search as S
from tessera.plans import blocks as B
from tessera.plans import exports as X
from tessera.plans import images as I
from tessera.plans import monthly
from tessera.plans import stac
from tessera.session import scratch_folder
from tessera.sources.tables import Tables
from tessera.streaming import orders, scene_feed
from tessera.streaming.catalog import SceneCatalog, fresh_catalog_path, ingest


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def catalog_bands(t: Tables) -> list[str]:
    """Every band name the catalog offers, sorted: the band columns of wide cubes.

    Read from the small, fixed collections table, so the list is bounded by the
    catalog and not by the data.
    """
    rows = t.collections().select(F.explode("band_names").alias("b")).distinct().collect()
    return sorted(r["b"] for r in rows)


# ------------------------------------------------------------------ areas

def aoi_dissolve(spark, root) -> DataFrame:
    return A.dissolve(_t(spark, root).raw("aoi_features"))


def aoi_bounds(spark, root) -> DataFrame:
    return A.bounds(_t(spark, root).raw("aoi_features"))


def aoi_bounds_lonlat(spark, root) -> DataFrame:
    return A.bounds_lonlat(_t(spark, root).raw("aoi_features"))


def aoi_reproject(spark, root) -> DataFrame:
    return A.reproject(_t(spark, root).raw("aoi_features"))


def aoi_to_utm(spark, root) -> DataFrame:
    return A.to_utm(_t(spark, root).raw("aoi_features"))


def aoi_centroid(spark, root) -> DataFrame:
    return A.centroid(_t(spark, root).raw("aoi_features"))


# ------------------------------------------------------------------ grids

def _grids(t: Tables) -> DataFrame:
    return Gd.request_grids(t.requests(), t.raw("aoi_features"))


def resolution_to_crs_units(spark, root) -> DataFrame:
    t = _t(spark, root)
    return Gd.resolution(t.requests(), t.raw("aoi_features"))


def grid_build(spark, root) -> DataFrame:
    return Gd.grid_build(_grids(_t(spark, root)))


def cube_mask_polygon(spark, root) -> DataFrame:
    return Gd.mask_polygon(_grids(_t(spark, root)))


def cube_clip(spark, root) -> DataFrame:
    return Gd.clip(_grids(_t(spark, root)))


def grid_clip_stats(spark, root) -> DataFrame:
    return Gd.clip_stats(_grids(_t(spark, root)))


# ------------------------------------------------------------------ scenes and search

def scenes_by_collection(spark, root) -> DataFrame:
    return S.by_collection(_t(spark, root).scenes())


def scenes_by_date_closed(spark, root) -> DataFrame:
    return S.by_date_closed(_t(spark, root).scenes())


def scenes_by_date_half_open(spark, root) -> DataFrame:
    return S.by_date_half_open(_t(spark, root).scenes())


def scenes_by_properties(spark, root) -> DataFrame:
    return S.by_properties(_t(spark, root).scenes())


def bands_select(spark, root) -> DataFrame:
    return S.bands_select(_t(spark, root).scenes())


def scenes_join_bbox(spark, root) -> DataFrame:
    t = _t(spark, root)
    return S.join_bbox(t.raw("aoi_features"), t.scenes())


def _matches(t: Tables) -> DataFrame:
    return S.search(t.requests(), t.raw("aoi_features"), t.scenes())


def scenes_search(spark, root) -> DataFrame:
    return _matches(_t(spark, root)).select("request_id", "scene_id", "datetime", "cloud_cover")


def scenes_join_polygon(spark, root) -> DataFrame:
    t = _t(spark, root)
    m = S.refine_polygon(_matches(t), t.raw("aoi_features"), t.scenes())
    return m.select("request_id", "scene_id")


def scenes_count(spark, root) -> DataFrame:
    t = _t(spark, root)
    return S.count_per_request(t.requests(), _matches(t))


def scenes_first_n(spark, root) -> DataFrame:
    return S.first_n(_matches(_t(spark, root)), 5)


def requests_unmatched(spark, root) -> DataFrame:
    t = _t(spark, root)
    return S.unmatched(t.requests(), _matches(t))


def _written(table: DataFrame, path: str) -> DataFrame:
    """The table after writing it to path, read back."""
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def requests_validate(spark, root, quarantine: str | None = None, strict: bool = False) -> DataFrame:
    """Every request with its first error; invalid ones are also written as a table to ``quarantine``.

    The table goes to a new folder under the session's shared checkpoint folder unless one
    is given.  With ``strict`` any invalid request fails the job.
    """
    t = _t(spark, root)
    checked = Rq.validate(t.requests(), t.raw("aoi_features"))
    Rq.write_quarantine(checked, quarantine or scratch_folder(spark, "requests-quarantine"), strict)
    return checked


def cube_refresh_plan(spark, root) -> DataFrame:
    """Scenes that each request gained, lost or has in an older version since it was submitted."""
    t = _t(spark, root)
    return S.refresh_plan(t.requests(), t.raw("aoi_features"), t.raw("scene_items"))


def request_batch_report(spark, root) -> DataFrame:
    t = _t(spark, root)
    return Rq.batch_report(t.requests(), t.raw("aoi_features"), _matches(t))


# ------------------------------------------------------------------ time axes

def cube_sort_time(spark, root) -> DataFrame:
    return C.sort_time(_matches(_t(spark, root)))


def cube_time_slice(spark, root) -> DataFrame:
    return C.time_slice(_matches(_t(spark, root)), 0)


def cube_stack_time(spark, root) -> DataFrame:
    t = _t(spark, root)
    return C.stack_time(I.image_matches(t.requests(), t.raw("aoi_features"), t.scenes()))


def cube_shape(spark, root) -> DataFrame:
    t = _t(spark, root)
    return C.shape(_matches(t), _grids(t))


def cube_tag_metadata(spark, root) -> DataFrame:
    t = _t(spark, root)
    return C.clear_metadata(C.tag_metadata(t.requests(), t.raw("aoi_features"), stac.DATA_SOURCE))


# ------------------------------------------------------------------ rasters

def tile_pixels(spark, root) -> DataFrame:
    return R.tile_pixels(_t(spark, root).tiles())


def raster_crop_bbox(spark, root) -> DataFrame:
    t = _t(spark, root)
    return R.crop_bbox(t.raw("aoi_features"), t.tiles())


def raster_resample(spark, root) -> DataFrame:
    return R.resample(_t(spark, root).tiles(), 20.0)


def raster_reproject(spark, root) -> DataFrame:
    return R.reproject(_t(spark, root).tiles(), 0.0001)


def bands_rename(spark, root) -> DataFrame:
    t = _t(spark, root)
    return Fi.bands_rename(t.tiles(), t.scenes(), t.band_specs())


def _whole_grids(t: Tables) -> DataFrame:
    """Request grids that keep all their cells."""
    return _grids(t).withColumns({"wx_min": F.col("ix_min"), "wx_max": F.col("ix_max"),
                                  "wy_min": F.col("iy_min"), "wy_max": F.col("iy_max")})


def pixels_sample(spark, root) -> DataFrame:
    t = _t(spark, root)
    return stac.sample_matches(_matches(t), _whole_grids(t), stac.request_bands(t.requests(), t.collections()), t.tiles())


def cube_mosaic_request(spark, root) -> DataFrame:
    t = _t(spark, root)
    return B.mosaics(B.layers(_matches(t)), _whole_grids(t), stac.request_bands(t.requests(), t.collections()), t.tiles())


def cube_mosaic(spark, root) -> DataFrame:
    t = _t(spark, root)
    return C.mosaic_tiles(t.tiles(), t.scenes())


def cube_pivot_bands(spark, root) -> DataFrame:
    t = _t(spark, root)
    return C.pivot_bands(t.tiles(), t.scenes())


def cube_unpivot_bands(spark, root) -> DataFrame:
    return C.unpivot_bands(cube_pivot_bands(spark, root), [*C.STEP, "gx", "gy"], ("B04", "B03", "B02"))


def cube_robust_stretch(spark, root) -> DataFrame:
    t = _t(spark, root)
    return C.stretch_tiles(t.tiles(), t.scenes())


def cube_robust_stretch_approx(spark, root) -> DataFrame:
    t = _t(spark, root)
    return C.stretch_tiles(t.tiles(), t.scenes(), approx=True)


# ------------------------------------------------------------------ cubes

def cube_create_stac(spark, root) -> DataFrame:
    t = _t(spark, root)
    return stac.cube_create_stac(t.requests(), t.raw("aoi_features"), t.scenes(), t.tiles(),
                                 t.collections(), catalog_bands(t))


def cube_create_images(spark, root) -> DataFrame:
    t = _t(spark, root)
    return I.cube_create_images(t.requests(), t.raw("aoi_features"), t.scenes(), t.tiles(),
                                t.collections(), catalog_bands(t))


def _stac_parts(t: Tables) -> tuple[DataFrame, ...]:
    """Steps, grids, bands and tiles of every request's catalog cube."""
    return B.layers(_matches(t)), _grids(t), stac.request_bands(t.requests(), t.collections()), t.tiles()


_VALUES = ["request_id", "time", "band", "ix", "iy", "x", "y", "value"]


def cube_create_stac_values(spark, root) -> DataFrame:
    """Every request's catalog cube as long rows, one for each step, band and kept cell."""
    return B.cube_values(*_stac_parts(_t(spark, root))).select(*_VALUES)


def cube_create_images_values(spark, root) -> DataFrame:
    """Every request's image cube as long rows: a step for each scene, masked to the area."""
    t = _t(spark, root)
    steps = B.layers(I.image_matches(t.requests(), t.raw("aoi_features"), t.scenes()), per_scene=True)
    bands = stac.request_bands(t.requests(), t.collections())
    values = B.cube_values(steps, _grids(t), bands, t.tiles(), always_mask=True)
    return values.select("request_id", "step", "time", F.col("layer").alias("scene_id"), *_VALUES[2:-1], "inside", "value")


def cube_median_composite(spark, root) -> DataFrame:
    """The median over time of each request's cube, a gap-poor image of its area."""
    return B.median_composite(*_stac_parts(_t(spark, root)))


def area_band_timeseries(spark, root) -> DataFrame:
    """Statistics of every band within each requested area, at each time step."""
    return B.area_statistics(*_stac_parts(_t(spark, root)))


def area_ndvi_timeseries(spark, root) -> DataFrame:
    """Mean vegetation index of the clear cells of each requested area, at each time step."""
    t = _t(spark, root)
    steps, grids, _, tiles = _stac_parts(t)
    return B.area_vegetation(steps, grids, t.requests(), t.collections(), tiles)


def cube_fill_gaps(spark, root) -> DataFrame:
    """Each request's cube with gaps interpolated over time."""
    return B.filled_cubes(*_stac_parts(_t(spark, root)))


def catalog_monthly_composite(spark, root) -> DataFrame:
    """Cloud-free map of the whole catalog for each month: the median clear value of every band and cell."""
    t = _t(spark, root)
    return monthly.monthly_composite(t.tiles(), t.scenes())


# ------------------------------------------------------------------ catalog and files

def collections_list(spark, root) -> DataFrame:
    return Fi.collections_list(_t(spark, root).collections())


def collections_filter(spark, root) -> DataFrame:
    return Fi.collections_filter(_t(spark, root).collections(), "optical")


def scene_time_from_name(spark, root) -> DataFrame:
    return Fi.time_from_name(_t(spark, root).files())


def fetch_cleanup_partial(spark, root) -> DataFrame:
    return Fi.partial_downloads(_t(spark, root).files())


def manifest_status(spark, root, path: str | None = None) -> DataFrame:
    """The manifest with each file's state on disk, written as a table to ``path`` and read back."""
    t = _t(spark, root)
    return _written(Fi.manifest_status(t.scenes(), t.files()), path or scratch_folder(spark, "manifest-status"))


def asset_fetch_resume(spark, root) -> DataFrame:
    t = _t(spark, root)
    return Fi.fetch_todo(t.scenes(), t.files())


def asset_manifest(spark, root) -> DataFrame:
    """Plan the files to fetch, write the plan as a table and read it back."""
    t = _t(spark, root)
    return _written(Fi.asset_manifest(t.requests(), _matches(t), t.scenes()), scratch_folder(spark, "asset-manifest"))


#: Session setting holding the asset signing key; without it each run signs with a
#: fresh random key, so its URLs are valid only for that run's consumers.
SIGNING_KEY_CONF = "spark.tessera.signing.key"


def asset_sign(spark, root, ttl_minutes: int = 60) -> DataFrame:
    """Every asset URL of the latest scene versions, freshly signed with an expiry."""
    import secrets

    from tessera.sources import fetch

    key = spark.conf.get(SIGNING_KEY_CONF, None) or secrets.token_hex(32)
    assets = _t(spark, root).scenes().select("scene_id", F.explode("assets").alias("band", "a")).select(
        "scene_id", "band", F.col("a.href").alias("href"))
    expires = F.current_timestamp() + F.make_interval(mins=F.lit(ttl_minutes))
    return fetch.sign(assets, key, expires)


def aoi_fingerprint(spark, root) -> DataFrame:
    return Fi.aoi_fingerprint(_t(spark, root).raw("aoi_features"))


def export_manifest(spark, root) -> DataFrame:
    t = _t(spark, root)
    m = S.refine_polygon(I.image_matches(t.requests(), t.raw("aoi_features"), t.scenes()),
                         t.raw("aoi_features"), t.scenes())
    return Fi.export_manifest(m, t.raw("aoi_features"), t.files())


def scene_items_quarantine(spark, root) -> DataFrame:
    """Validate the scene feed: good versions into a new catalog table, bad ones with reasons aside."""
    t = _t(spark, root)
    catalog = SceneCatalog(spark, fresh_catalog_path(spark, "scene-catalog"))
    quarantine = fresh_catalog_path(spark, "scene-quarantine")
    return ingest(catalog, t.raw("scene_items"), t.collections(), quarantine)


def scene_catalog_upsert(spark, root) -> DataFrame:
    """Upsert the scene feed into a new catalog table and read the table back."""
    catalog = SceneCatalog(spark, fresh_catalog_path(spark, "scene-catalog"))
    catalog.upsert(_t(spark, root).raw("scene_items"))
    return catalog.view()


def scene_feed_stream_latest(spark, root) -> DataFrame:
    """Stream the scene feed into a new catalog table and read the table back."""
    catalog = SceneCatalog(spark, fresh_catalog_path(spark, "scene-catalog"))
    checkpoint = fresh_catalog_path(spark, "scene-feed-checkpoint")
    # The pattern matches the table's own path, be it one file or a folder of files.
    scene_feed.run_to_end(spark, f"{root}/scene_items.parque[t]", catalog, checkpoint)
    return catalog.view().drop("n_versions")


def request_latest_scene_stream(spark, root, feed: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Stream the scene feed and keep each request's newest matching scene; read that table back.

    ``feed`` is a folder of scene versions, by default the table's own.
    """
    t = _t(spark, root)
    catalog = SceneCatalog(spark, fresh_catalog_path(spark, "scene-catalog"))
    requests, features, table = t.requests(), t.raw("aoi_features"), scratch_folder(spark, "newest-scenes")
    scene_feed.run_to_end(
        spark, feed or f"{root}/scene_items.parque[t]", catalog, fresh_catalog_path(spark, "orders-checkpoint"), files_per_batch,
        on_batch=lambda batch, number: orders.refresh(catalog, requests, features, batch, number, table))
    return orders.newest_scenes(spark, table)


def aoi_to_geojson(spark, root, folder: str | None = None) -> DataFrame:
    """Each area as GeoJSON text, also written as a file of its own under ``folder``."""
    texts = Fi.aoi_geojson(_t(spark, root).raw("aoi_features"))
    Fi.write_area_files(texts, folder or scratch_folder(spark, "areas-geojson"))
    return texts


def scene_export(spark, root, folder: str | None = None) -> DataFrame:
    """Export every matched (request, scene) image as a clipped GeoTIFF; paths per pair.

    ``folder`` defaults to a new folder under the session's shared checkpoint folder.
    """
    t = _t(spark, root)
    grids = _grids(t)
    cube = I.cube_create_images(t.requests(), t.raw("aoi_features"), t.scenes(), t.tiles(),
                                t.collections(), catalog_bands(t))
    bands = stac.request_bands(t.requests(), t.collections())
    out = folder or scratch_folder(spark, "exports")
    return X.scene_export(spark, cube, grids, bands, t.raw("aoi_features"), catalog_bands(t), out)


def scene_export_files(spark, root, folder: str | None = None) -> DataFrame:
    """Export the values of each request and matched scene as a GeoTIFF; path, size and bands of each file.

    ``folder`` defaults to a new folder under the session's shared checkpoint folder.
    """
    t, out = _t(spark, root), folder or scratch_folder(spark, "export-files")
    images = X.value_images(cube_create_images_values(spark, root), _grids(t), stac.request_bands(t.requests(), t.collections()), out)
    return X.export_files(spark, images, out)
