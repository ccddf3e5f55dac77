"""Readers and writers: project tables, GeoJSON, GeoTIFF and STAC catalog JSON."""
