"""JSON Lines sinks for downstream tools: a sharded export and a date-partitioned archive.

Events can contain fields outside any schema, so their JSON text is written verbatim rather than rebuilt from columns.
Read schemas declare scalar fields by type and nested fields as `variant`, to be accessed with `functions.documents`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import col, concat, date_format, format_string, lit
from pyspark.sql.types import (
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from cupel.functions import documents
from cupel.functions.times import utc_day
from cupel.locations import Location
from cupel.operators.decoding import with_column_computed_once

_DAY_COLUMNS = {"year": "yyyy", "month": "MM", "day": "dd"}

# Only Spark's CSV writer accepts a custom file extension, which avoids renaming files. JSON text never contains these
# control characters, so using them as separator and quote writes a single column verbatim.
_RAW_LINE_WRITE_OPTIONS = {
    "extension": "json",
    "sep": "\x01",
    "quote": "\x02",
    "escape": "\x02",
    "compression": "none",
}


class JsonExport:
    """Sharded `.json` files with one object per line, in one directory per batch."""

    def __init__(self, location: Location) -> None:
        self.location = location

    def append(self, df: DataFrame, batch: int) -> None:
        """Write the `document` column, unless a previous attempt already wrote this batch."""
        self.location.write_once(
            f"batch-{batch:010d}",
            lambda target: _write(df.select("document").write, target),
        )

    def read(self, schema: str) -> DataFrame:
        """Read the fields in `schema` from all exported records."""
        return _decode_lines(_read_lines(self.location), schema)


class DayArchive:
    """JSON Lines files under `<name>/year=YYYY/month=MM/day=DD/batch=N`. Date filters use partition pruning."""

    def __init__(self, root: Location, name: str) -> None:
        self.name = name
        self.location = root / name

    def append(self, df: DataFrame, batch: int) -> None:
        """Write `document` partitioned by `appended_at` date, skipping partitions that already contain this batch."""
        day = utc_day("appended_at")
        dated_df = df.select(
            "document",
            *(date_format(day, fmt).alias(name) for name, fmt in _DAY_COLUMNS.items()),
        )
        with self.location.pending() as staging_dir:
            # Rebalance so that small date partitions get one file and skewed ones are split across tasks.
            _write(
                dated_df.hint("rebalance", *_DAY_COLUMNS).write.partitionBy(
                    *_DAY_COLUMNS
                ),
                staging_dir,
            )
            for partition_path in staging_dir.glob("year=*/month=*/day=*"):
                target = self.location / f"{partition_path}/batch={batch}"
                if not target.exists():
                    (staging_dir / partition_path).move_to(target)

    def read(self, schema: str) -> DataFrame:
        """Read the fields in `schema`, which must include `event_id`, from all archived records.

        The result also includes the partition columns, the day's logical `folder` and each event's `object_key` in it.
        """
        events_df = _decode_lines(
            _read_lines(self.location, *_DAY_COLUMNS, "batch"), schema
        )
        object_key = concat("folder", lit("/"), "event_id", lit(".json"))
        return events_df.withColumn("folder", self._folder()).withColumn(
            "object_key", object_key
        )

    def _folder(self) -> Column:
        return format_string("%s/%04d/%02d/%02d", lit(self.name), *_DAY_COLUMNS)


def _write(writer: DataFrameWriter, location: Location) -> None:
    writer.options(**_RAW_LINE_WRITE_OPTIONS).csv(location.path)


def _read_lines(location: Location, *partition_columns: str) -> DataFrame:
    """Read each line as `value`, with its integer partition columns. A missing directory is created and reads empty."""
    location.make_folder()
    schema = ", ".join(["value string", *(f"{name} int" for name in partition_columns)])
    return location.spark.read.options(**_RAW_LINE_WRITE_OPTIONS).csv(
        location.path, schema, recursiveFileLookup=not partition_columns
    )


def _decode_lines(lines_df: DataFrame, schema: str) -> DataFrame:
    """Parse `value` into the fields in `schema`. Spark's JSON reader is avoided because it reformats numbers."""
    fields = StructType.fromDDL(schema)
    field_types = {
        field.name: "string" if isinstance(field.dataType, StringType) else "variant"
        for field in fields
    }
    parsed_df = with_column_computed_once(
        lines_df, "value", documents.parse_object(col("value"), field_types)
    )
    return parsed_df.select(
        *(_cast_field(field).alias(field.name) for field in fields),
        *lines_df.drop("value").columns,
    )


def _cast_field(field: StructField) -> Column:
    value = col("value")[field.name]
    if isinstance(field.dataType, StringType | VariantType):
        return value
    if isinstance(field.dataType, IntegralType):
        return documents.as_integer(value).try_cast(field.dataType)
    if isinstance(field.dataType, NumericType):
        return documents.as_number(value, field.dataType.simpleString())
    return documents.as_text(value).try_cast(field.dataType)
