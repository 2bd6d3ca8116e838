"""Atomic writes to relational database tables over JDBC.

Spark commits each task independently, so a failed job leaves partial output, and a task whose
executor is lost just after committing writes duplicates. Rows are therefore written to a staging
table, and the write is retried if the row count does not match. A single transaction then copies
them into the target table, which keeps its indexes and grants and never exposes a partial write.
"""

import logging
from collections.abc import Collection, Iterator, Mapping
from contextlib import AbstractContextManager, closing, contextmanager
from urllib.parse import urlparse
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from tiffinlake.storage.scratch import is_local_mode, create_scratch_folder

log = logging.getLogger(__name__)

# Session settings with this prefix are JDBC options, e.g. `spark.tiffinlake.jdbc.url`.
SETTINGS_PREFIX = "spark.tiffinlake.jdbc."

# The column identifying a row's warehouse part, and the table that tracks published parts.
PART_COLUMN = "load_part"
PARTS_TABLE = "published_parts"

# Short, non-null strings stored as VARCHAR. Other strings use the database's unbounded text type,
# which some databases can neither compare nor group by.
_METADATA_COLUMNS = (PART_COLUMN, "load_table", "platform")
_DEFAULT_OPTIONS = {
    "batchsize": "10000",
    "numPartitions": "8",
    "preferTimestampNTZ": "true",
}
_MAX_ATTEMPTS = 3


def get_session_jdbc_options(spark: SparkSession) -> dict[str, str]:
    """Read JDBC options from the session config, which keeps credentials out of the code."""
    return {
        key.removeprefix(SETTINGS_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(SETTINGS_PREFIX)
    }


class Database:
    """A database configured by Spark JDBC options; `numPartitions` caps concurrent connections."""

    def __init__(self, spark: SparkSession, options: Mapping[str, str]) -> None:
        if "url" not in options:
            raise ValueError(
                f"name a database with the option url or with {SETTINGS_PREFIX}url"
            )
        self.spark = spark
        self._options = {**_DEFAULT_OPTIONS, **options}
        self._is_mysql = options["url"].lower().startswith("jdbc:mysql")
        self._sql = spark._jvm.org.apache.spark.sql
        self._dialect = self._sql.jdbc.JdbcDialects.get(options["url"])

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Create an empty embedded Derby database for trial runs in local mode."""
        folder = urlparse(create_scratch_folder(spark, "database"))
        if not is_local_mode(spark) or folder.scheme not in ("", "file"):
            raise RuntimeError(
                f"set {SETTINGS_PREFIX}url to a database that executors can reach"
            )
        system = spark._jvm.java.lang.System
        system.getProperties().putIfAbsent(
            "derby.stream.error.file", f"{folder.path}/derby.log"
        )
        return cls(spark, {"url": f"jdbc:derby:{folder.path}/db;create=true"})

    def published_parts(self, table: str) -> set[str]:
        """Return the parts published by `append`, without querying the target table."""
        if not self._columns(PARTS_TABLE):
            return set()
        select_from = f"{self.quote(PART_COLUMN)} FROM {PARTS_TABLE}"
        parts_df = self.query(
            f"SELECT {select_from} WHERE {self._equals('load_table', table)}"
        )
        return {part for (part,) in parts_df.collect()}

    def append(
        self,
        table: str,
        df: DataFrame,
        parts: Collection[str],
        superseded: Collection[str] = (),
    ) -> None:
        """Append the rows of `parts`, identified by `PART_COLUMN`, and drop `superseded` parts."""
        self._fit_table(
            PARTS_TABLE, StructType.fromDDL(f"load_table string, {PART_COLUMN} string")
        )
        statements = []
        table_filter = self._equals("load_table", table)
        for part in (*superseded, *parts):
            part_filter = self._equals(PART_COLUMN, part)
            statements += [
                f"DELETE FROM {table} WHERE {part_filter}",
                f"DELETE FROM {PARTS_TABLE} WHERE {part_filter} AND {table_filter}",
            ]
        statements += (
            f"INSERT INTO {PARTS_TABLE} VALUES ({_quote_sql_string(table)}, {_quote_sql_string(p)})"
            for p in parts
        )
        self._insert_after(statements, table, df, df.count())

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite the table with `df`. Do nothing if `df` is empty."""
        if expected := df.count():
            self._insert_after([f"DELETE FROM {table}"], table, df, expected)

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database and return its result."""
        return self.spark.read.format("jdbc").options(**self._options, query=sql).load()

    def quote(self, column: str) -> str:
        """Quote a column name for this database's SQL dialect."""
        return self._dialect.quoteIdentifier(column)

    def create_statement(self, table: str, schema: StructType) -> str:
        """Build the CREATE TABLE statement for a schema."""
        columns = ", ".join(map(self._definition, schema))
        return (
            f"CREATE TABLE {table} ({columns})"
            + " DEFAULT CHARSET=utf8mb4" * self._is_mysql
        )

    def _definition(self, field: StructField) -> str:
        """Build a column's DDL, avoiding Spark's second-precision DATETIME default on MySQL."""
        if field.name in _METADATA_COLUMNS:
            sql_type = "VARCHAR(128)"
        elif self._is_mysql and isinstance(field.dataType, TimestampNTZType):
            sql_type = "DATETIME(6)"
        else:
            data_type = self._sql.types.DataType.fromJson(field.dataType.json())
            jdbc_utils = self._sql.execution.datasources.jdbc.JdbcUtils
            sql_type = jdbc_utils.getJdbcType(
                data_type, self._dialect
            ).databaseTypeDefinition()
        return f"{self.quote(field.name)} {sql_type}"

    def _insert_after(
        self, pre_sql: list[str], table: str, df: DataFrame, expected: int
    ) -> None:
        columns = ", ".join(map(self.quote, df.columns))
        for _ in range(_MAX_ATTEMPTS):
            with self._staging_table(df.schema) as staging:
                self._write(staging, df)
                actual = self.query(f"SELECT COUNT(*) AS n FROM {staging}").first()[0]
                if actual == expected:
                    self._fit_table(table, df.schema)
                    insert_sql = f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging}"
                    self._execute(*pre_sql, insert_sql)
                    log.info("published %d rows to %s", expected, table)
                    return
            log.warning("staged %d rows instead of %d for %s", actual, expected, table)
        raise RuntimeError(f"could not stage exactly {expected} rows for {table}")

    def _fit_table(self, table: str, schema: StructType) -> None:
        """Create the table, or add any missing columns if it already exists."""
        existing_columns = self._columns(table)
        if existing_columns:
            missing = (field for field in schema if field.name not in existing_columns)
            self._execute(
                *(f"ALTER TABLE {table} ADD {self._definition(c)}" for c in missing)
            )
            return
        self._execute(self.create_statement(table, schema))
        if PART_COLUMN in schema.names:
            self._execute(
                f"CREATE INDEX {table}_by_part ON {table} ({self.quote(PART_COLUMN)})"
            )

    @contextmanager
    def _staging_table(self, schema: StructType) -> Iterator[str]:
        name = f"staging_{uuid4().hex[:16]}"
        self._execute(self.create_statement(name, schema))
        try:
            yield name
        finally:
            self._execute(f"DROP TABLE {name}")

    def _columns(self, table: str) -> list[str]:
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as stmt:
            try:
                metadata = stmt.executeQuery(
                    f"SELECT * FROM {table} WHERE 1 = 0"
                ).getMetaData()
            except Py4JJavaError:
                return []
            return [
                metadata.getColumnLabel(i + 1) for i in range(metadata.getColumnCount())
            ]

    def _write(self, table: str, df: DataFrame) -> None:
        df.write.format("jdbc").options(**self._options, dbtable=table).mode(
            "append"
        ).save()

    def _execute(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as stmt:
            connection.setAutoCommit(False)
            try:
                for sql in statements:
                    stmt.executeUpdate(sql)
                connection.commit()
            finally:
                connection.rollback()

    def _connect(self) -> AbstractContextManager[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self._options)
        return closing(
            java.sql.DriverManager.getConnection(self._options["url"], properties)
        )

    def _equals(self, column: str, value: str) -> str:
        return f"{self.quote(column)} = {_quote_sql_string(value)}"


def _quote_sql_string(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"
