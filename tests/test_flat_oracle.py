"""Every flat-export job with DuckDB SQL returns exactly the SQL's rows."""

import pytest

from airshed.jobs import flat
from airshed.jobs.sql import oracle_queries
from tests.helpers import diff_message, duckdb_rows, rows_of

# Jobs named after a scalar rule carry a suffix in the jobs module.
JOB_OF = {
    "prominent_pollutant": flat.prominent_pollutant_rows,
    "sub_index_criteria": flat.sub_index_criteria_rows,
    "aqi_score": flat.aqi_score_rows,
    "row_maximum": flat.row_maximum_rows,
}

CASES = [(scale, name) for scale in ("sf0.01", "odd") for name in sorted(oracle_queries())]


@pytest.mark.parametrize("scale,name", CASES)
def test_job_matches_sql(spark, data_root, scale, name):
    data_dir = f"{data_root}/{scale}"
    job = JOB_OF.get(name) or getattr(flat, name)
    df = job(spark, data_dir)
    cols, want = duckdb_rows(data_dir, oracle_queries()[name])
    assert df.columns == cols
    got = rows_of(df)
    assert got == want, diff_message(got, want)


def test_city_daily_rows_exist_at_every_scale(spark, data_root):
    for scale in ("sf0.001", "sf0.01"):
        assert flat.city_daily_aqi(spark, f"{data_root}/{scale}").count() > 0
