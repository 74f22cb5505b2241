"""Every job with a DuckDB statement returns the same rows as that statement, on the sample
tables and on the copy with NULLs, repeated rows and repeated keys."""

import datetime as dt
import math

import duckdb
import pytest

from kpiloom.plans import jobs
from kpiloom.plans.models import Warehouse
from kpiloom.plans.statements import SAME_RESULT_AS, STATEMENTS, needed_models, statement_sql
from kpiloom.sources.schemas import RAW_SCHEMAS

NAMES = [n for n in list(STATEMENTS) + list(SAME_RESULT_AS) if hasattr(jobs, n)]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    return v if isinstance(v, bool) else str(v)


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def duck(spark, folder, tmp_path_factory):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in RAW_SCHEMAS:
        con.execute(f"create view {table} as select * from read_parquet('{folder}/{table}.parquet')")
    # Models that worked rows and day-by-day loops test elsewhere are taken as they are.
    built, out = Warehouse.from_folder(spark, folder), tmp_path_factory.mktemp("models")
    for model in sorted(set().union(*map(needed_models, NAMES))):
        built[model].write.parquet(f"{out}/{model}")
        con.execute(f"create view {model} as select * from read_parquet('{out}/{model}/*.parquet')")
    return con


@pytest.mark.parametrize("name", NAMES)
def test_matches_statement(spark, folder, duck, name):
    got = getattr(jobs, name)(spark, folder)
    want = duck.sql(statement_sql(name))
    assert got.columns == want.columns
    assert _rows(got.collect()) == _rows(want.fetchall())
