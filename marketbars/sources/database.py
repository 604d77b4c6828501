"""Distributed JDBC reads and writes for relational databases."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.errors import SettingError
from marketbars.operators.keys import absent_from
from marketbars.schemas import TableSpec
from marketbars.sources.dialects import CHANGES, Dialect, dialect_of, quoted
from marketbars.sources.scratch import materialized, is_local_session

log = logging.getLogger(__name__)

_CONFIG_PREFIX = "spark.marketbars.jdbc"
URL_CONFIG_KEY = f"{_CONFIG_PREFIX}.url"

_BATCH_SIZE = 5000
_DERBY_DATABASE_CLOSED = "08006"
# Standard SQLSTATE classes for data exceptions and integrity constraint violations.
_DATA_ERROR_SQLSTATE_CLASSES = ("22", "23")


@dataclass(frozen=True)
class Database:
    """A standard SQL database, accessed with at most `connections` concurrent connections."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 4

    @property
    def _dialect(self) -> Dialect:
        return dialect_of(self.url)

    def has_table(self, name: str) -> bool:
        with self._connect(self.url) as connection:
            return connection.getMetaData().getTables(None, None, name, None).next()

    def create(self, spec: TableSpec) -> None:
        """Create the table and its constraints if it does not exist."""
        if not self.has_table(spec.name):
            self.execute(*self._dialect.creation(spec))

    @contextmanager
    def table_of(self, df: DataFrame, key: str) -> Iterator[str]:
        """Load `df` into a new staging table, yield its name and drop it on exit."""
        name = f"marketbars_{uuid.uuid4().hex}"
        self.create(_build_keyed_spec(name, df, key))
        try:
            self.append(df, name, key)
            yield name
        finally:
            self.execute(f'DROP TABLE "{name}"')

    def sync(
        self,
        df: DataFrame,
        spec: TableSpec,
        predicate: str = "1 = 1",
        delete_missing: bool = False,
    ) -> dict[str, int]:
        """Upsert `df` into the table, comparing it with the rows that match the SQL `predicate`.

        Only changed rows are written to a staging table, then merged in a single transaction. With
        `delete_missing`, target rows not in `df` are deleted. Returns the row count per action.
        """
        self.create(spec)
        key = spec.id_column
        row_struct = f"struct({', '.join(spec.columns)})"
        target_df = self.read(spec, predicate).selectExpr(
            key, f"{row_struct} AS stored"
        )
        action = "nvl2(offered, nvl2(stored, 'update', 'insert'), 'delete') AS action"
        value_columns = [name for name in spec.columns if name != key]
        diff_df = (
            df.selectExpr(key, f"{row_struct} AS offered")
            .join(target_df, key, "full" if delete_missing else "left")
            .filter("NOT offered <=> stored")
            .selectExpr(key, *(f"offered.{name}" for name in value_columns), action)
        )
        with materialized(diff_df) as changes_df:
            counts = dict(changes_df.groupBy("action").count().collect())
            if counts:
                change_code = F.array_position(F.lit(CHANGES), F.col("action")) - 1
                staging_df = changes_df.withColumn("change", change_code).drop("action")
                with self.table_of(staging_df, key) as staging_table:
                    self.execute(*self._dialect.merging(spec, staging_table))
        return counts

    def read(self, spec: TableSpec, predicate: str = "1 = 1") -> DataFrame:
        """Read the table's rows that match the SQL `predicate`."""
        sql = f'SELECT {quoted(spec.columns)} FROM "{spec.name}" WHERE {predicate}'
        df = self.query(sql, spec.name, split_on=spec.id_column)
        return df.select(
            *(df[name].cast(dtype) for name, dtype in spec.columns.items())
        )

    def execute(self, *statements: str, commit: bool = True) -> None:
        """Run the statements in one transaction."""
        with self._connect(self.url) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                if commit:
                    connection.commit()
            finally:
                connection.rollback()

    def refuses(self, statement: str) -> bool:
        """Return whether the statement violates a constraint. It is always rolled back."""
        try:
            self.execute(statement, commit=False)
        except Py4JJavaError as error:
            if error.java_exception.getSQLState().startswith(
                _DATA_ERROR_SQLSTATE_CLASSES
            ):
                return True
            raise
        return False

    def append(
        self, df: DataFrame, table: str, key: str, max_attempts: int = 3
    ) -> None:
        """Insert the rows whose integer `key` is not yet in the table, in batches of 5,000.

        Each task commits its own transaction, and Spark retries a task that is lost right after
        committing. The primary key then rejects the duplicate rows, and the next attempt writes
        only the rows that are still missing.
        """
        self.create(_build_keyed_spec(table, df, key))
        min_key, max_key = df.agg(F.min(key), F.max(key)).first()
        if min_key is None:
            return
        keys_sql = f'SELECT "{key}" FROM "{table}" WHERE "{key}" BETWEEN {min_key} AND {max_key}'
        for attempt in range(1, max_attempts + 1):
            existing_df = self.query(keys_sql, table, key)
            new_df = absent_from(df, existing_df, [key]).repartitionByRange(
                self.connections, key
            )
            writer = new_df.sortWithinPartitions(key).write.option(
                "batchsize", _BATCH_SIZE
            )
            try:
                return writer.jdbc(
                    self.url, f'"{table}"', "append", dict(self.properties)
                )
            except Py4JJavaError:
                if attempt == max_attempts:
                    raise
                log.warning("writing %s failed; sending what is still missing", table)

    def query(self, sql: str, table: str, split_on: str) -> DataFrame:
        """Run `sql` as a parallel read, range-partitioned on `split_on`, the key of `table`."""
        subquery = f"({sql}) answer"
        options = {
            "url": self.url,
            "fetchsize": _BATCH_SIZE,
            "preferTimestampNTZ": True,
        }
        reader = self.spark.read.format("jdbc").options(**options, **self.properties)
        bounds_sql = (
            f'SELECT min("{split_on}") AS low, max("{split_on}") AS high FROM "{table}"'
        )
        min_key, max_key = reader.load(dbtable=f"({bounds_sql}) bounds").first()
        if min_key is None:
            return reader.load(dbtable=subquery)
        return reader.load(
            dbtable=subquery,
            partitionColumn=split_on,
            lowerBound=min_key,
            upperBound=max_key,
            numPartitions=self.connections,
        )

    def _connect(self, url: str):
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        return closing(jvm.java.sql.DriverManager.getConnection(url, properties))


def _build_keyed_spec(name: str, df: DataFrame, key: str) -> TableSpec:
    return TableSpec(name, dict(df.dtypes), required=(key,), unique=((key,),))


def get_configured_database(spark: SparkSession) -> Database:
    """Return the database configured by `spark.marketbars.jdbc.url`.

    The `user`, `password` and `connections` settings under the same prefix are optional.
    """
    url, connections, user, password = (
        spark.conf.get(f"{_CONFIG_PREFIX}.{name}", None)
        for name in ("url", "connections", "user", "password")
    )
    if not url:
        raise SettingError(
            f"set {URL_CONFIG_KEY} to a database that every executor can reach"
        )
    credentials = {
        name: value for name, value in (("user", user), ("password", password)) if value
    }
    return Database(spark, url, credentials, int(connections or Database.connections))


@contextmanager
def open_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the configured database, falling back to a temporary embedded one.

    The fallback uses the Derby bundled with Spark. It is visible only within its own process, so
    it is limited to local sessions, and it is dropped on exit.
    """
    if spark.conf.get(URL_CONFIG_KEY, None) or not is_local_session(spark):
        yield get_configured_database(spark)
        return

    name = f"marketbars_{uuid.uuid4().hex}"
    null_stream_method = "java.io.OutputStream.nullOutputStream"
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.method", null_stream_method
    )
    database = Database(spark, f"jdbc:derby:memory:{name};create=true")
    try:
        yield database
    finally:
        try:
            database._connect(f"jdbc:derby:memory:{name};drop=true")
        except Py4JJavaError as error:
            # Derby raises an exception even when the drop succeeds.
            if error.java_exception.getSQLState() != _DERBY_DATABASE_CLOSED:
                log.warning(
                    "could not drop the embedded database: %s", error.java_exception
                )
