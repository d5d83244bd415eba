import pytest

from edgemeter.catalog import JOBS
from edgemeter.schemas import TABLE_SCHEMAS
from tests.support.rows import collect_sorted_rows, write_rows


@pytest.fixture
def run_job(spark, tmp_path):
    """Run a job on tables given as literal rows, and return the selected columns as sorted rows."""

    def run(job_name: str, *columns: str, **tables: list) -> list[tuple]:
        for table, rows in tables.items():
            write_rows(tmp_path / f"{table}.parquet", TABLE_SCHEMAS[table], rows)
        return collect_sorted_rows(JOBS[job_name](spark, str(tmp_path)), *columns)

    return run
