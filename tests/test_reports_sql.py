"""Every report against its reference SQL, run by DuckDB over the same Parquet tables."""

import os

import pytest
from conftest import duck_connection
from helpers import rows_of, sql_rows

from martlens.plans import  customers, kpis
from martlens.plans.export import SUITE
from martlens.sources.star import load_star

REFERENCE_SQL = {
    name[: -len("_SQL")].lower(): getattr(module, name)
    for module in (kpis, customers,)
    for name in dir(module)
    if name.endswith("_SQL") and name.isupper()
}
REPORTS = sorted(set(REFERENCE_SQL) & set(SUITE))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def bound(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_dir.rstrip("/")), request.param)
    return load_star(spark, folder), duck_connection(folder)


@pytest.mark.parametrize("report", REPORTS)
def test_report_matches_reference_sql(bound, report):
    star, con = bound
    assert rows_of(SUITE[report](star)) == sql_rows(con, REFERENCE_SQL[report])
