"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

import datetime as dt
import math

import pytest

from conftest import duck, tables_dir
from seawake.plans import cleaning_reports, cleaning_sql, fleet_reports, fleet_sql

CASES = []
for module, sql_module in ((cleaning_reports, cleaning_sql), (fleet_reports, fleet_sql)):
    for const in sorted(dir(sql_module)):
        if const.endswith("_SQL") and not const.startswith("_") and const not in ("PARSE_TIME_SQL", "CATEGORY_SQL"):
            name = const[:-4].lower()
            job = getattr(module, name + "_job", None) or getattr(module, name)
            CASES.append((name, job, getattr(sql_module, const)))


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return tables_dir(request.param)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, name, job, sql):
    expected = _rows(duck(folder).sql(sql).fetchall())
    got = _rows(job(spark, folder).collect())
    assert got == expected
