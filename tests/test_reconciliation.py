import pytest

from indicator_lake.plans import reconciliation
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_reconciliation_matches_sql(spark, request, which, tmp_path):
    folder = request.getfixturevalue(which)
    got = reconciliation.copy_reconciliation_job(spark, folder, lake_root=str(tmp_path))
    assert_same_rows(got, duck(folder, reconciliation.COPY_RECONCILIATION_SQL))
    written = spark.read.parquet(str(tmp_path / "refined" / "copy_differences"))
    assert written.select(*reconciliation.CELL).distinct().count() == got.agg({"n_differ": "sum"}).first()[0]


def test_spelling_and_repeats_make_no_difference(spark):
    def table(rows):
        return spark.createDataFrame([("D", i, None, "2000", v) for i, v in rows], "DATABASE_ID string, INDICATOR string, REF_AREA string, TIME_PERIOD string, OBS_VALUE string")

    rows = table([("same", "1.50"), ("same", "1.5"), ("zero", "-0"), ("none", ""), ("differ", "1"), ("differ", "2"), ("filled", None), ("alone", "1")])
    pages = table([("same", "15e-1"), ("zero", "0.0"), ("none", "n/a"), ("differ", "1"), ("filled", "0"), ("page", "1")])
    got = reconciliation.compare_cells(reconciliation.values_by_copy(rows, pages)).collect()
    assert {r.INDICATOR: r.outcome for r in got} == {
        "same": "equal", "zero": "equal", "none": "equal", "differ": "differ", "filled": "differ", "alone": "rows_only", "page": "pages_only"}
