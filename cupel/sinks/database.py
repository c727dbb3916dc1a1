"""Upsert DataFrames into relational database tables over JDBC.

Executors write a batch to staging tables in parallel. A single transaction then merges them into the target tables,
so each batch is atomic and idempotent.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass, field
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, monotonically_increasing_id

from cupel.rules import GOLD_EVENTS, TableSpec, Field
from cupel.session import new_scratch_path

URL_SETTING = "spark.cupel.database.url"

_STAGING_ATTEMPTS = 3


@dataclass(frozen=True)
class Dialect:
    """Database-specific SQL templates and types. ID comparisons must be sensitive to case and trailing spaces."""

    upsert: str
    assignment: str
    long_text: str
    timestamp: str = "TIMESTAMP"
    table_options: str = ""
    units_per_character: int = 1
    pads_keys: bool = False
    stages_nulls_as_long_text: bool = False


_INSERT = "INSERT INTO {target} ({columns}) SELECT {values} FROM {staging} s"

DIALECTS = {
    "postgresql": Dialect(
        upsert=_INSERT + " ON CONFLICT ({key}) DO UPDATE SET {assignments}",
        assignment="{column} = EXCLUDED.{column}",
        long_text="TEXT",
        timestamp="TIMESTAMPTZ",
    ),
    "mysql": Dialect(
        upsert=_INSERT + " ON DUPLICATE KEY UPDATE {assignments}",
        assignment="{column} = {value}",
        long_text="LONGTEXT",
        timestamp="DATETIME(6)",
        table_options=" CHARACTER SET utf8mb4 COLLATE utf8mb4_0900_bin",
    ),
    # Derby measures string length in UTF-16 code units and ignores trailing spaces in keys. Spark can only write
    # a null string to Derby as a CLOB.
    "derby": Dialect(
        upsert="MERGE INTO {target} t USING {staging} s ON {same_key} "
        "WHEN MATCHED THEN UPDATE SET {assignments} WHEN NOT MATCHED THEN INSERT ({columns}) VALUES ({values})",
        assignment="{column} = {value}",
        long_text="CLOB",
        units_per_character=2,
        pads_keys=True,
        stages_nulls_as_long_text=True,
    ),
}

# Tune embedded Derby for bulk loads; its defaults target small transactions.
_EMBEDDED_SETTINGS = {
    "derby.storage.pageCacheSize": "10000",
    "derby.storage.logBufferSize": str(4 * 2**20),
    "derby.storage.logSwitchInterval": str(32 * 2**20),
    "derby.storage.checkpointInterval": str(128 * 2**20),
}


@dataclass(frozen=True)
class Database:
    """Connection settings. `properties` are passed through to JDBC, and `connections` limits parallelism."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def of_session(cls, spark: SparkSession) -> Database:
        """Return the database configured by `spark.cupel.database.url`.

        If that is unset, a local session falls back to a new embedded Derby database in its scratch space. It runs
        inside the driver JVM, so cluster executors would not be able to connect to it.
        """
        if url := spark.conf.get(URL_SETTING, None):
            return cls(url)
        scratch_uri = urlparse(new_scratch_path(spark, "database"))
        if (
            spark.sparkContext.master.partition("[")[0] != "local"
            or scratch_uri.scheme != "file"
        ):
            raise RuntimeError(
                f"set {URL_SETTING} to a database that every executor can reach"
            )
        for name, value in {
            **_EMBEDDED_SETTINGS,
            "derby.stream.error.file": f"{scratch_uri.path}.log",
        }.items():
            spark._jvm.System.setProperty(name, value)
        return cls(f"jdbc:derby:{scratch_uri.path};create=true")

    @property
    def dialect(self) -> Dialect:
        """The SQL dialect inferred from the JDBC URL."""
        name = self.url.removeprefix("jdbc:").partition(":")[0]
        if name not in DIALECTS:
            raise ValueError(
                f"unsupported database {name!r}; choose from {', '.join(DIALECTS)}"
            )
        return DIALECTS[name]


class DatabaseTable:
    """A database table with a primary key, accessed over JDBC."""

    def __init__(
        self, spark: SparkSession, database: Database, table: TableSpec = GOLD_EVENTS
    ) -> None:
        self._spark = spark
        self._database = database
        self._table = table

    def create(self) -> None:
        """Create the table with its primary key and column constraints if it does not exist."""
        with self._connect() as connection:
            metadata = connection.getMetaData()
            name = (
                self._table.name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else self._table.name
            )
            with closing(
                metadata.getTables(
                    connection.getCatalog(), connection.getSchema(), name, None
                )
            ) as result_set:
                exists = result_set.next()
        if not exists:
            self.execute(build_create_table_sql(self._table, self._database.dialect))

    def upsert(self, df: DataFrame) -> None:
        """Atomically insert new rows and update existing ones; see `upsert_atomically`."""
        upsert_atomically({self: df})

    @contextmanager
    def staged(self, df: DataFrame) -> Iterator[list[str]]:
        """Write `df` to a staging table, yield the SQL statements that merge it, and drop it on exit.

        A task that fails just after committing is retried and writes duplicate rows. If duplicates are detected,
        the write is retried with a new staging table.
        """
        table = self._table
        dialect = self._database.dialect
        has_change_flag = "is_news" in df.columns
        helper_columns = {
            **{
                length_column: length(name)
                for length_column, name in _key_length_columns(table, dialect).items()
            },
            "is_news": col("is_news").cast("int") if has_change_flag else lit(1),
            "row_no": monotonically_increasing_id(),
        }
        sql_builders = (
            [prune_statement, upsert_statement]
            if has_change_flag
            else [upsert_statement]
        )
        for _ in range(_STAGING_ATTEMPTS):
            with self._staging_table() as staging:
                self._stage(df.withColumns(helper_columns), staging)
                if self._fetch_row(
                    f"SELECT COUNT(*) - COUNT(DISTINCT row_no) FROM {staging}"
                ) == ["0"]:
                    yield [
                        build_sql(table, dialect, staging) for build_sql in sql_builders
                    ]
                    return
        raise RuntimeError(
            f"staged rows were repeated in {_STAGING_ATTEMPTS} attempts; is speculation switched on?"
        )

    def execute(self, *statements: str) -> None:
        """Execute SQL statements in a single transaction."""
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as jdbc_statement:
            connection.setAutoCommit(False)
            try:
                for sql in statements:
                    jdbc_statement.executeUpdate(sql)
                connection.commit()
            finally:
                connection.rollback()

    def read(self) -> DataFrame:
        """Read the table over parallel JDBC connections, range-partitioned on `created_at`."""
        name, database = self._table.name, self._database
        reader = self._spark.read.format("jdbc").options(
            **database.properties, url=database.url, dbtable=name
        )
        lower, upper = self._fetch_row(
            f"SELECT MIN(created_at), MAX(created_at) FROM {name}"
        )
        if lower is not None:
            reader = reader.options(
                partitionColumn="created_at",
                lowerBound=lower,
                upperBound=upper,
                numPartitions=database.connections,
            )
        return reader.load().select(*self._table.columns, "created_at", "updated_at")

    def _stage(self, df: DataFrame, staging: str) -> None:
        writer = df.write.option("numPartitions", self._database.connections)
        writer.jdbc(
            self._database.url,
            staging,
            mode="append",
            properties=dict(self._database.properties),
        )

    @contextmanager
    def _staging_table(self) -> Iterator[str]:
        name = f"{self._table.name}_staging_{uuid.uuid4().hex[:12]}"
        self.execute(
            build_create_table_sql(self._table, self._database.dialect, staging=name)
        )
        try:
            yield name
        finally:
            self.execute(f"DROP TABLE {name}")

    def _connect(self) -> closing[JavaObject]:
        jvm = self._spark._jvm
        settings = {
            **self._database.properties,
            "url": self._database.url,
            "dbtable": self._table.name,
        }
        # Use Spark's connection factory, which also finds JDBC drivers added with --jars.
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            jvm.PythonUtils.toScalaMap(settings)
        )
        factory = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self._database.url
        ).createConnectionFactory(options)
        return closing(factory.apply(-1))

    def _fetch_row(self, sql: str) -> list[str | None]:
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as jdbc_statement:
            result_set = jdbc_statement.executeQuery(sql)
            result_set.next()
            return [
                result_set.getString(index + 1)
                for index in range(result_set.getMetaData().getColumnCount())
            ]


def upsert_atomically(batches: Mapping[DatabaseTable, DataFrame]) -> None:
    """Upsert into multiple tables of the same database in a single transaction.

    Each DataFrame must have one row per key and include the audit timestamps. If it has an `is_news` column, rows
    where it is false are skipped unless they differ from the target row, so that `updated_at` is preserved.
    """
    with ExitStack() as stack:
        statements = [
            sql
            for table, df in batches.items()
            for sql in stack.enter_context(table.staged(df))
        ]
        next(iter(batches)).execute(*statements)


def build_create_table_sql(
    table: TableSpec, dialect: Dialect, staging: str | None = None
) -> str:
    """Build the DDL for the target table or its staging table, which has row IDs and no primary key."""
    definitions = [
        f"{column.name} {_sql_type(column, dialect, staging is not None)}{' NOT NULL' if column.required else ''}"
        for column in table.fields
    ]
    definitions += [
        f"{name} {dialect.timestamp} NOT NULL" for name in ("created_at", "updated_at")
    ]
    definitions += [
        f"{name} INT NOT NULL" for name in _key_length_columns(table, dialect)
    ]
    primary_key = f"PRIMARY KEY ({', '.join(_primary_key_columns(table, dialect))})"
    definitions.append(
        "is_news INT NOT NULL, row_no BIGINT NOT NULL" if staging else primary_key
    )
    return f"CREATE TABLE {staging or table.name} ({', '.join(definitions)}){dialect.table_options}"


def prune_statement(table: TableSpec, dialect: Dialect, staging: str) -> str:
    """Build the SQL that deletes staged rows that have `is_news = 0` and are unchanged from the target."""
    match_conditions = [
        f"t.{name} = s.{name}" for name in _primary_key_columns(table, dialect)
    ] + [
        f"(t.{column.name} = {_staged_value_sql(column, dialect)} OR t.{column.name} IS NULL AND s.{column.name} IS NULL)"
        for column in table.fields
        if column.name in table.refreshed
    ]
    match_subquery = (
        f"SELECT 1 FROM {table.name} t WHERE {' AND '.join(match_conditions)}"
    )
    return f"DELETE FROM {staging} s WHERE s.is_news = 0 AND EXISTS ({match_subquery})"


def upsert_statement(table: TableSpec, dialect: Dialect, staging: str) -> str:
    """Build a single SQL statement that merges a staging table into the target table."""
    values = {
        column.name: _staged_value_sql(column, dialect) for column in table.fields
    }
    values |= {
        name: f"s.{name}"
        for name in ("created_at", "updated_at", *_key_length_columns(table, dialect))
    }
    update_columns = (*table.refreshed, "updated_at")
    return dialect.upsert.format(
        target=table.name,
        staging=staging,
        key=", ".join(_primary_key_columns(table, dialect)),
        same_key=" AND ".join(
            f"t.{name} = s.{name}" for name in _primary_key_columns(table, dialect)
        ),
        columns=", ".join(values),
        values=", ".join(values.values()),
        assignments=", ".join(
            dialect.assignment.format(column=name, value=values[name])
            for name in update_columns
        ),
    )


def _primary_key_columns(table: TableSpec, dialect: Dialect) -> list[str]:
    return [*table.key, *_key_length_columns(table, dialect)]


def _key_length_columns(table: TableSpec, dialect: Dialect) -> dict[str, str]:
    """Map length columns to their string keys. They extend the primary key if the dialect ignores trailing spaces."""
    string_keys = (
        column.name
        for column in table.fields
        if column.name in table.key and column.data_type == "string"
    )
    return {f"{name}_length": name for name in string_keys if dialect.pads_keys}


def _staged_value_sql(column: Field, dialect: Dialect) -> str:
    staging_type, target_type = (
        _sql_type(column, dialect, is_staging) for is_staging in (True, False)
    )
    return (
        f"s.{column.name}"
        if staging_type == target_type
        else f"CAST(s.{column.name} AS {target_type})"
    )


def _sql_type(column: Field, dialect: Dialect, is_staging: bool) -> str:
    if column.data_type == "timestamp":
        return dialect.timestamp
    if column.data_type != "string":
        return column.data_type.upper()
    if column.max_length is None or (
        is_staging and dialect.stages_nulls_as_long_text and not column.required
    ):
        return dialect.long_text
    return f"VARCHAR({column.max_length * dialect.units_per_character})"
