"""Large rasters read as blocks: storage makes no difference, broken files are set aside."""

import numpy as np
import pytest

from tessera.sources import raster_blocks

STORAGE = {"whole": {}, "rows": {"strip": 1}, "strips": {"strip": 100}, "plain": {"strip": 300, "compress": False},
           "small": {"tile": 64}, "blocks": {"tile": 256, "compress": False}, "odd": {"tile": 400}}


@pytest.fixture
def image():
    return np.random.default_rng(3).integers(0, 50, (2, 530, 300)).astype(np.int16)


def test_a_folder_without_files_gives_no_blocks(spark, tmp_path):
    blocks, bad = raster_blocks.read_blocks(spark, str(tmp_path))
    assert blocks.count() == bad.count() == 0
