"""Test the data that maintenance jobs write, in addition to the reports they return."""

from cupel.jobs.compaction import compact_archive
from cupel.jobs.erasure import erase_companies
from cupel.jobs.gold_upkeep import partition_by_month, rescore
from cupel.locations import Location
from cupel.operators.schema_checks import compute_daily_schema_match_rates
from cupel.sinks.versions import VersionedTable
from cupel.sources.tables import read_table
from tests.brute_force.audits import erase_company_data
from tests.brute_force.layers import read_archived_events
from tests.support import (
    assert_same_rows,
    load_tables,
    record,
    registry,
    make_table_df,
    collect_sorted_values,
)


def test_rescore_preserves_other_columns_and_is_idempotent(spark, messy_dir, tmp_path):
    gold_df = read_table(spark, messy_dir, "gold_events")
    assert not rescore(gold_df, str(tmp_path)).isEmpty()
    rescored_df = VersionedTable(Location(spark, str(tmp_path))).read()
    unchanged_columns = gold_df.drop(
        "data_quality_score", "business_context", "partition_key"
    ).columns
    assert rescored_df.dtypes == gold_df.dtypes
    assert collect_sorted_values(
        rescored_df, *unchanged_columns
    ) == collect_sorted_values(gold_df, *unchanged_columns)
    assert rescore(rescored_df, str(tmp_path)).isEmpty()


def test_partition_by_month_preserves_all_rows(spark, messy_dir, tmp_path):
    gold_df = read_table(spark, messy_dir, "gold_events")
    assert collect_sorted_values(
        partition_by_month(gold_df, str(tmp_path)), *gold_df.columns
    ) == collect_sorted_values(gold_df, *gold_df.columns)
    assert len(list(tmp_path.glob("*/created_month=*/*.parquet"))) == 3


def test_compaction_preserves_payloads_and_is_idempotent(spark, messy_dir, tmp_path):
    objects = read_archived_events(load_tables(messy_dir))
    latest_by_event_id = {
        row.event_id: (row.seq, row.payload) for row in objects if row.event_id
    }
    root = Location(spark, str(tmp_path))
    for _ in range(2):
        compact_archive(read_table(spark, messy_dir, "archive_objects"), root.path)
        compacted_df, quarantined_df = (
            VersionedTable(root / name).read() for name in ("events", "quarantine")
        )
        assert collect_sorted_values(
            compacted_df, "object_name", "object_text"
        ) == sorted(latest_by_event_id.values())
        assert collect_sorted_values(quarantined_df, "object_name") == sorted(
            row.seq for row in objects if not row.event_id
        )


def test_erasure_preserves_other_rows_and_is_idempotent(spark, messy_dir, tmp_path):
    table_names = ("gold_events", "business_events", "archive_objects")
    root = Location(spark, str(tmp_path))
    gold_df, *_ = source_dfs = [
        read_table(spark, messy_dir, name) for name in table_names
    ]
    report_df = erase_companies(*source_dfs, ["acme"], root.path)
    assert_same_rows(
        report_df.toArrow(), erase_company_data(load_tables(messy_dir), "acme")
    )

    retained_dfs = [VersionedTable(root / name).read() for name in table_names]
    assert collect_sorted_values(
        retained_dfs[0], *gold_df.columns
    ) == collect_sorted_values(gold_df.filter("company_id != 'acme'"), *gold_df.columns)
    for rollup in ("hourly_summary", "company_analytics"):
        assert {"acme", "acme "} & set(
            collect_sorted_values(VersionedTable(root / rollup).read(), "company_id")
        ) == {"acme "}
    assert (
        sum(
            collect_sorted_values(
                VersionedTable(root / "event_type_summary").read(), "total_count"
            )
        )
        == retained_dfs[1].count()
    )
    assert not any(
        collect_sorted_values(
            erase_companies(*retained_dfs, ["acme"], root.path), "erased_rows"
        )
    )


def test_schema_match_rates_support_large_registry(spark):
    schemas = (
        f'{{"fields": [{{"name": "k{schema_id}", "type": "long"}}]}}'
        for schema_id in range(1_200)
    )
    records_df = make_table_df(
        spark,
        "raw_log",
        [record(0, {"k1100": 1}), record(1, {"k1100": "1"}), record(2, None)],
    )
    match_counts = dict(
        collect_sorted_values(
            compute_daily_schema_match_rates(records_df, registry(spark, *schemas)),
            "schema_id",
            "fitting_records",
        )
    )
    assert match_counts == {
        schema_id: int(schema_id == 1_100) for schema_id in range(1_200)
    }
