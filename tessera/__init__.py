"""tessera: Earth-observation minicubes for whole batches of areas, as Spark jobs.

Given a table of areas of interest (polygons), a table of cube requests and a
catalog of satellite scenes with their decoded raster tiles, tessera finds the
scenes each request needs, lays a pixel grid over each area, samples and fuses
the tiles onto it, clips to the polygon and returns (time, y, x) cubes as
DataFrames.  Every step is a DataFrame transformation, so one plan serves one
request or a million.

Subpackages:
    sources    readers and writers: project tables, GeoJSON, GeoTIFF, STAC JSON
    functions  column expressions: map projections, polygon tests, parsing
    operators  DataFrame -> DataFrame jobs: search, grids, rasters, cubes, files
    plans      end-to-end pipelines (catalog cube, image cube, cube from files)
    streaming  the scene feed as a Structured Streaming upsert
"""

__version__ = "0.1.0"
