"""Update-else-insert of the latest value per key into a SQL table over JDBC.

The latest row per key is computed in Spark, written in parallel to a
staging table of this run's own, and applied in one transaction of plain
``UPDATE`` and ``INSERT`` statements, which any SQL database has.  A version
table records the arrival order applied per key.  The transaction advances
the version rows first, which locks them, and then writes only the keys that
it has advanced.  A writer with older readings waits there and finds them
outdated, so neither concurrent writers nor replays leave an older value.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _connection(spark: SparkSession, url: str, properties: dict[str, str]):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    driver = properties.get("driver")
    if driver:
        jvm.java.lang.Class.forName(driver)
    return jvm.java.sql.DriverManager.getConnection(url, props)


def _execute(conn, sql: str) -> None:
    stmt = conn.createStatement()
    try:
        stmt.execute(sql)
    finally:
        stmt.close()


@dataclass(frozen=True)
class Dialect:
    """What databases write differently: quotes around column names, and the type of keys compared exactly."""

    quote: str = '"'
    key_type: str = "VARCHAR(1024)"


STANDARD = Dialect()
# The longest key that fits an index of MySQL, with case and trailing spaces counting.
MYSQL = Dialect("`", "VARCHAR(768) CHARACTER SET utf8mb4 COLLATE utf8mb4_0900_bin")
ATTEMPTS = 10


def dialect_of(url: str) -> Dialect:
    return MYSQL if url.startswith("jdbc:mysql:") else STANDARD


def merge_statements(table: str, staging: str, versions: str, run: str, key: str = "id", value: str = "temp",
                     order: str = "seq", quote: str = '"') -> list[str]:
    """The statements of one upsert, in order (standard SQL, run in one transaction).

    ``run`` marks the version rows that this upsert has advanced.  Column
    names are quoted because Spark's JDBC writer creates them quoted.
    """
    k, v, o, w = (f"{quote}{c}{quote}" for c in (key, value, order, "writer"))
    advanced = f"FROM {staging} s JOIN {versions} w ON w.{k} = s.{k} WHERE w.{w} = '{run}'"
    return [
        f"INSERT INTO {versions} ({k}) SELECT s.{k} FROM {staging} s "
        f"WHERE NOT EXISTS (SELECT 1 FROM {versions} w WHERE w.{k} = s.{k})",
        f"UPDATE {versions} SET {w} = '{run}', {o} = (SELECT s.{o} FROM {staging} s WHERE s.{k} = {versions}.{k}) "
        f"WHERE EXISTS (SELECT 1 FROM {staging} s WHERE s.{k} = {versions}.{k} "
        f"AND ({versions}.{o} IS NULL OR s.{o} > {versions}.{o}))",
        # Every row of a key takes the value; keys with no row are inserted once.
        f"UPDATE {table} SET {v} = (SELECT s.{v} FROM {staging} s WHERE s.{k} = {table}.{k}) "
        f"WHERE EXISTS (SELECT 1 {advanced} AND s.{k} = {table}.{k})",
        f"INSERT INTO {table} ({k}, {v}) SELECT s.{k}, s.{v} {advanced} "
        f"AND NOT EXISTS (SELECT 1 FROM {table} t WHERE t.{k} = s.{k})",
    ]


def _has_table(conn, table: str) -> bool:
    try:
        _execute(conn, f"SELECT 1 FROM {table} WHERE 1 = 0")
        return True
    except Py4JJavaError:
        return False


def _create_versions(conn, versions: str, key: str, order: str, dialect: Dialect) -> None:
    if _has_table(conn, versions):
        return
    q = dialect.quote
    try:
        _execute(conn, f"CREATE TABLE {versions} ({q}{key}{q} {dialect.key_type} NOT NULL PRIMARY KEY, "
                       f"{q}{order}{q} BIGINT, {q}writer{q} VARCHAR(32))")
    except Py4JJavaError:
        if not _has_table(conn, versions):  # else another writer was faster
            raise


def _merge(conn, statements: list[str]) -> None:
    """Run the statements as one transaction, again if another writer got in its way."""
    for attempt in range(ATTEMPTS):
        try:
            for sql in statements:
                _execute(conn, sql)
            conn.commit()
            return
        except Py4JJavaError as error:
            conn.rollback()
            state = getattr(error.java_exception, "getSQLState", str)() or ""
            # 23: both inserted a new key; 40: a deadlock or a lock held for too long.
            if attempt == ATTEMPTS - 1 or state[:2] not in ("23", "40"):
                raise


def upsert_latest(spark: SparkSession, latest: DataFrame, url: str, table: str,
                  properties: dict[str, str], key: str = "id", value: str = "temp",
                  order: str = "seq", dialect: Dialect | None = None, nan_as_null: bool = False) -> None:
    """Apply ``latest`` (one row per key with ``key, value, order``) to ``table``.

    The staging write is parallel; the merge runs as one transaction on the
    database.  ``latest`` must already be reduced to one row per key.
    """
    run, dialect = uuid.uuid4().hex, dialect or dialect_of(url)
    staging, versions, q = f"{table}_staging_{run[:12]}", f"{table}_versions", dialect.quote
    if nan_as_null:
        # For databases without NaN: store an undefined reading as NULL.
        latest = latest.withColumn(value, F.when(~F.isnan(value), F.col(value)))
    conn = _connection(spark, url, properties)
    try:
        _execute(conn, f"CREATE TABLE {staging} ({q}{key}{q} {dialect.key_type} NOT NULL PRIMARY KEY, "
                       f"{q}{value}{q} DOUBLE PRECISION, {q}{order}{q} BIGINT)")
        latest.select(key, value, order).write.mode("append").jdbc(url, staging, properties=properties)
        _create_versions(conn, versions, key, order, dialect)
        conn.setTransactionIsolation(spark._jvm.java.sql.Connection.TRANSACTION_READ_COMMITTED)
        conn.setAutoCommit(False)
        _merge(conn, merge_statements(table, staging, versions, run, key, value, order, q))
        _execute(conn, f"DROP TABLE {staging}")
        conn.commit()
    finally:
        if not conn.getAutoCommit():
            conn.rollback()
        conn.close()


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties)
