"""End-to-end pipelines: catalog cubes, image cubes and cubes from exported files."""
