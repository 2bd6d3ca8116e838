"""Tests for publishing over JDBC, using an in-process embedded database."""

from datetime import date, datetime

import pytest
from pyspark.sql.types import StructType

from tests.compare import assert_same_rows
from tests.samples import PIZZA, make_df
from tiffinlake.star.tables import Table
from tiffinlake.storage.database import (
    SETTINGS_PREFIX,
    Database,
    get_session_jdbc_options,
)


@pytest.fixture(scope="module")
def database(spark):
    return Database.embedded(spark)


def test_values_round_trip(spark, database):
    schema = "text string, moment timestamp_ntz, day date, amount double, flag boolean"
    long_text = f"रसोई {PIZZA}\n'" * 10_000
    rows = [
        (
            long_text,
            datetime(2026, 1, 5, 2, 30, 0, 123_456),
            date(2026, 1, 5),
            0.1,
            True,
        )
    ]
    rows += [("", None, None, None, False), (None,) * 5]
    database.replace("samples", make_df(spark, rows, schema))
    assert_same_rows(database.query("SELECT * FROM samples"), rows)


def test_replace_with_empty_input_is_noop(spark, database):
    for num_rows in (3, 2, 0):
        database.replace("replaced", spark.range(num_rows))
    assert_same_rows(database.query("SELECT * FROM replaced"), [(0,), (1,)])


def test_duplicates_from_task_retry_are_not_published(spark, database, monkeypatch):
    database.replace("retried", spark.range(1))
    original_write = Database._write

    def write_duplicates_once(self, table, df):
        monkeypatch.undo()
        original_write(self, table, df.union(df))
        assert database.query("SELECT * FROM retried").count() == 1

    monkeypatch.setattr(Database, "_write", write_duplicates_once)
    database.replace("retried", spark.range(3))
    assert database.query("SELECT * FROM retried").count() == 3


def test_mysql_ddl_supports_microseconds_long_text_and_unicode(spark):
    schema = StructType.fromDDL("at timestamp_ntz, note string")
    assert Database(spark, {"url": "jdbc:mysql://db.example/x"}).create_statement(
        "t", schema
    ) == ("CREATE TABLE t (`at` DATETIME(6), `note` LONGTEXT) DEFAULT CHARSET=utf8mb4")


def test_reads_jdbc_options_from_session_config(spark):
    with pytest.raises(ValueError, match="url"):
        Database(spark, get_session_jdbc_options(spark))
    spark.conf.set(f"{SETTINGS_PREFIX}batchsize", "5")
    try:
        assert get_session_jdbc_options(spark) == {"batchsize": "5"}
    finally:
        spark.conf.unset(f"{SETTINGS_PREFIX}batchsize")
