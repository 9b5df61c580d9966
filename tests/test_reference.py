"""Every query with reference SQL returns the same rows as DuckDB running
that SQL over the same feed tables."""

import pytest

from paddock import jobs
from paddock.plans.reference import available, reference_sql

from compare import diff, duck, rows

# column the SQL states as a flag rather than a time
FLAGS = {"refresh_calculated_race_results": ("updated", "updated_date")}


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, folder, con, name):
    ref = con.execute(reference_sql(name)).df()
    got = getattr(jobs, name)(spark, folder)
    if name == "delivery_quality_report":
        got = got.where("table_name = 'results'")
    pdf = got.toPandas()
    if name in FLAGS:
        flag, column = FLAGS[name]
        pdf[flag] = pdf[column].notna()
    cols = list(ref.columns)
    a, b = rows(pdf, cols), rows(ref, cols)
    assert a == b, diff(a, b)
