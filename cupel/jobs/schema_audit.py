"""Validate every record of a topic against a registered schema and store the results."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, count_if

from cupel.locations import Location
from cupel.operators.schema_checks import check_against_schema
from cupel.sinks.versions import VersionedTable
from cupel.sources.registry import RecordSchema

logger = logging.getLogger(__name__)


class SchemaAudit(NamedTuple):
    """The written validation results, with counts of total, valid and strictly valid records."""

    verdicts: DataFrame
    counts: dict[str, int]


def audit_records(records: DataFrame, schema: RecordSchema, output: str) -> SchemaAudit:
    """Write each record's validation result, counting valid records in the same pass."""
    observation = Observation()
    results_df = check_against_schema(records, schema).observe(
        observation,
        count("*").alias("records"),
        count_if("is_valid").alias("valid_records"),
        count_if("is_strictly_valid").alias("strictly_valid_records"),
    )
    audit = SchemaAudit(
        VersionedTable(Location(records.sparkSession, output)).replace(results_df),
        observation.get,
    )
    logger.info("%s version %d: %s", schema.subject, schema.version, audit.counts)
    return audit
