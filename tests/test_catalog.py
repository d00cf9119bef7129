"""Named views answer SQL the same way as the report functions."""

from __future__ import annotations

from vitalspark.plans import catalog, reports

from .helpers import row_set


def test_views_are_queryable_by_name(spark, small_folder):
    names = catalog.register(spark, small_folder)
    assert set(catalog.BUSINESS_VIEWS + catalog.HEALTH_VIEWS + catalog.TABLE_VIEWS) == set(names)
    via_sql = spark.sql("SELECT * FROM vw_monthly_cost_trend")
    assert row_set(via_sql.collect()) == row_set(reports.monthly_cost_trend(spark, small_folder).collect())
    top = spark.sql("SELECT provider_id, sum(denied_claims) AS d FROM vw_denial_analysis GROUP BY 1 ORDER BY d DESC, 1 LIMIT 3")
    assert len(top.collect()) <= 3
    assert catalog.register(spark, small_folder) == names


def test_stored_names_last_and_views_equal_reports(spark, small_folder):
    first, second = (row_set(catalog.warehouse_by_name(spark, small_folder).collect()) for _ in range(2))
    assert first == second and len(first) == 25
    assert {r[0] for r in first} == {"bronze", "silver", "gold", "audit"} and sum(r[2] == "view" for r in first) == 11
    for view in catalog.VIEW_SQL:
        expected = getattr(reports, view.split(".vw_")[1])(spark, small_folder)
        assert spark.table(view).columns == expected.columns
        assert row_set(spark.table(view).collect()) == row_set(expected.collect()), view
