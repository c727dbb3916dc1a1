"""Test the physical plan properties that the library relies on to scale."""

import pytest

from cupel.plans.catalog import all_plans
from tests.support import physical_plan


@pytest.fixture
def shape_of(spark, messy_dir):
    return lambda name: physical_plan(all_plans()[name](spark, str(messy_dir)))


@pytest.mark.parametrize(
    "name", ["company_activity_feed", "top_companies_per_context", "audit_sample"]
)
def test_top_n_limit_is_applied_before_shuffle(shape_of, name):
    assert any(
        "row_number()" in line and line.endswith("Partial")
        for line in shape_of(name).splitlines()
    )


@pytest.mark.parametrize("name", ["recent_events", "business_events_preview"])
def test_ordered_limit_avoids_global_sort(shape_of, name):
    plan = shape_of(name)
    assert "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "name", ["ingest_metrics", "duplicate_conflicts", "rollup_drift_audit"]
)
def test_fields_are_parsed_once_across_checks(shape_of, name):
    assert shape_of(name).count("StructField(event_id,StringType") == 1


def test_scan_uses_predicate_pushdown_and_column_pruning(shape_of):
    assert "In(event_type, [INVOICE_CREATED" in shape_of("invoice_lifecycle")
    assert "EqualTo(route,/events)" in shape_of("flat_request_violations")
    assert "ReadSchema: struct<company_id:string,created_at:timestamp>" in shape_of(
        "company_cohort_retention"
    )
