"""The command line and SQL views over a published warehouse."""

from conftest import data
from reviewmart.__main__ import main
from reviewmart.plans.warehouse import open_latest


def test_refresh_then_report_and_sql(spark, tmp_path, capsys):
    root = str(tmp_path / "wh")
    tables = "dim_location,dim_category,business_summary,user_summary"
    assert main(["refresh", data("sf0.001"), root, "--tables", tables]) == 0
    assert main(["report", "visits_state", root, "--limit", "5"]) == 0
    out = capsys.readouterr().out
    assert "published" in out and "num_visits" in out
    views = open_latest(spark, root).register_views(tables.split(","), prefix="wh_")
    assert "wh_business_summary" in views
    n = spark.sql("SELECT count(*) AS n FROM wh_business_summary").first().n
    assert n == open_latest(spark, root).business_summary.count()
