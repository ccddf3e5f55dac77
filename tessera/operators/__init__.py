"""DataFrame-to-DataFrame jobs over areas, scenes, tiles, grids, cubes and files."""
