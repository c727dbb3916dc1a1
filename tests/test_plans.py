"""Check every plan against an independent reference implementation or invariants on realistic, messy and empty data."""

import os
import re
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import duckdb
import pytest

from cupel.plans.catalog import all_plans, equivalent_sql
from cupel.sources.tables import SCHEMAS
from cupel.streaming.replay import BATCH_BYTES_SETTING
from tests import guarantees
from tests.brute_force import audits, ingestion, layers, reports, streams
from tests.messy_data import write_empty_tables
from tests.support import (
    create_large_data_session,
    assert_same_rows,
    load_tables,
    physical_plan,
)

PLANS = all_plans()
SQL = equivalent_sql()
GUARANTEES = {name: check for name, check in vars(guarantees).items() if name in PLANS}
BRUTE_FORCE = {
    name: function
    for module in (ingestion, layers, streams, audits, reports)
    for name, function in vars(module).items()
    if name in PLANS
}

# Columns with implementation-defined values, which are tested separately.
GENERATED_COLUMNS = {
    "collect_to_bronze": ["event_id"],
    "collect_to_raw_archive": ["event_id", "object_key"],
    "collect_receipts": ["event_ids"],
    "flat_requests_to_bronze": ["event_id"],
    "replay_envelope_files": ["event_id"],
    "bronze_dead_letters": ["error_message"],
}


class PlanRunner:
    """Run plans on one dataset and cache the results. Selected plans start concurrently, ahead of their tests."""

    def __init__(self, session, data_dir, pool, names):
        self.folder = data_dir
        self.tables = load_tables(data_dir)
        self._session = session
        self._pool = pool
        self._started = {name: pool.submit(self._execute, name) for name in names}

    def _execute(self, name):
        df = PLANS[name](self._session, str(self.folder))
        return SimpleNamespace(result=df.toArrow(), physical_plan=physical_plan(df))

    def outcome(self, name):
        if name not in self._started:
            self._started[name] = self._pool.submit(self._execute, name)
        return self._started[name].result()

    def result(self, name):
        return self.outcome(name).result

    def rows(self, name):
        return [SimpleNamespace(**row) for row in self.result(name).to_pylist()]


@pytest.fixture(
    scope="module",
    params=os.environ.get("TEST_DATA_SETS", "sf0.01 messy empty").split(),
)
def run(request, spark, messy_dir, tmp_path_factory):
    session = spark
    if request.param == "messy":
        # Topics are replayed in about three batches, with a restart after each.
        batch_bytes = (messy_dir / "silver_log.parquet").stat().st_size // 3
        session = create_large_data_session(spark, **{BATCH_BYTES_SETTING: batch_bytes})
        data_dir = messy_dir
    elif request.param == "empty":
        data_dir = tmp_path_factory.mktemp("empty")
        write_empty_tables(data_dir)
    else:
        data_dir = request.getfixturevalue("data_root") / request.param
    test_params = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    names = [
        params["name"]
        for params in test_params
        if params.get("run") == request.param and "name" in params
    ]
    pool = ThreadPoolExecutor(6)
    yield PlanRunner(session, data_dir, pool, names)
    pool.shutdown(cancel_futures=True)


def test_every_plan_is_checked():
    assert set(PLANS) == {*BRUTE_FORCE, *SQL, *GUARANTEES}


@pytest.mark.parametrize("name", BRUTE_FORCE)
def test_plan_matches_brute_force(run, name):
    assert_same_rows(
        run.result(name).drop_columns(GENERATED_COLUMNS.get(name, [])),
        BRUTE_FORCE[name](run.tables),
    )


@pytest.mark.parametrize("name", sorted(SQL))
def test_plan_matches_sql(run, name):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{run.folder / table}.parquet'"
            )
        expected = connection.sql(SQL[name])
        assert run.result(name).column_names == expected.columns
        assert_same_rows(run.result(name), expected.fetchall())


@pytest.mark.parametrize("name", GUARANTEES)
def test_plan_satisfies_guarantees(run, name):
    GUARANTEES[name](run.rows(name), run.tables)


@pytest.mark.parametrize("name", PLANS)
def test_plan_avoids_cartesian_joins_and_python_udfs(run, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython|InPandas",
        run.outcome(name).physical_plan,
    )


def test_generated_ids_are_unique_across_ingestion_paths(run):
    ingestion_plans = (
        "collect_to_bronze",
        "flat_requests_to_bronze",
        "replay_envelope_files",
    )
    event_ids = [row.event_id for name in ingestion_plans for row in run.rows(name)]
    assert all(event_ids)
    assert len(set(event_ids)) == len(event_ids)


def test_generated_ids_match_across_topic_archive_and_receipts(run):
    published_ids = {
        (row.request_id, row.element_no): row.event_id
        for row in run.rows("collect_to_bronze")
    }
    archived_rows = run.rows("collect_to_raw_archive")
    assert {
        (row.request_id, row.element_no): row.event_id for row in archived_rows
    } == published_ids
    assert all(
        row.object_key == f"{row.folder}/{row.event_id}.json" for row in archived_rows
    )
    assert published_ids == {
        (receipt.request_id, element_no): event_id
        for receipt in run.rows("collect_receipts")
        for element_no, event_id in zip(
            receipt.accepted_elements, receipt.event_ids, strict=True
        )
    }


def test_every_dead_letter_has_error_message(run):
    assert all(row.error_message for row in run.rows("bronze_dead_letters"))
