"""Search jobs against their reference SQL, run by DuckDB over the same Parquet tables."""

import os

import duckdb
import pandas as pd
import pytest

from tessera import jobs
from tessera.operators import search as S

TABLES = ["catalog_collections", "band_specs", "scene_items", "scene_tiles", "aoi_features",
          "cube_requests", "file_listing"]

CASES = {
    "scenes_search": (jobs.scenes_search, S.SCENES_SEARCH_SQL),
    "scenes_count": (jobs.scenes_count, S.SCENES_COUNT_SQL),
    "requests_unmatched": (jobs.requests_unmatched, S.REQUESTS_UNMATCHED_SQL),
    "cube_refresh_plan": (jobs.cube_refresh_plan, S.CUBE_REFRESH_PLAN_SQL),
    "scenes_first_n": (jobs.scenes_first_n, S.SCENES_FIRST_N_SQL),
}


def _duck(root):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _canonical(df, cols):
    df = df[cols].astype(object).where(df[cols].notna(), None)
    return df.sort_values(cols, key=lambda s: s.astype(str)).reset_index(drop=True)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_search_jobs_equal_their_sql(spark, scale, name):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    job, sql = CASES[name]
    got = job(spark, root).toPandas()
    want = _duck(root).execute(sql).df()
    assert sorted(got.columns) == sorted(want.columns)
    cols = sorted(want.columns)
    assert len(got) == len(want)
    pd.testing.assert_frame_equal(_canonical(got, cols), _canonical(want, cols), check_dtype=False)
