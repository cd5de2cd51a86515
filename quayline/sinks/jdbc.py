"""JDBC warehouse sink for relational databases.

Spark commits each partition of a JDBC write separately, so a failed direct write can leave partial
data. Instead, executors load a staging table in parallel and one database transaction publishes it.
This requires transactional DDL, which all supported databases provide. Undeclared columns are
stored in a single JSON text column because databases limit the number of columns per table.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, monotonically_increasing_id, to_json

from quayline.errors import LoadError
from quayline.schemas import UNDECLARED, names
from quayline.sinks.warehouse import TableDefinition, Warehouse
from quayline.storage import materialize

BATCH_LOG_TABLE = "quayline_loaded_batches"


@dataclass(frozen=True)
class Dialect:
    """Mapping from Spark types to database-specific SQL column types."""

    limited_text: str
    text: str
    timestamp: str
    boolean: str

    def column_type(self, spark_type: str, max_length: int | None = None) -> str:
        if max_length:
            return f"{self.limited_text}({max_length})"
        return {
            "string": self.text,
            UNDECLARED.type: self.text,
            "timestamp_ntz": self.timestamp,
            "boolean": self.boolean,
            "int": "INTEGER",
            "bigint": "BIGINT",
        }[spark_type]


DIALECTS = {
    "derby": Dialect("VARCHAR", "VARCHAR(32672)", "TIMESTAMP", "BOOLEAN"),
    "postgresql": Dialect("VARCHAR", "TEXT", "TIMESTAMP", "BOOLEAN"),
    "sqlserver": Dialect("NVARCHAR", "NVARCHAR(MAX)", "DATETIME2(3)", "BIT"),
}


def build_create_table_sql(table: TableDefinition, dialect: Dialect) -> str:
    """Build the `CREATE TABLE` statement from the declared column names, types and lengths."""
    column_defs = (
        f"{_quote_identifier(name)} {dialect.column_type(column.type, table.max_lengths.get(column.name))}"
        for column, name in zip(table.layout, table.stored_names)
    )
    return f"CREATE TABLE {_quote_identifier(table.name)} ({', '.join(column_defs)})"


class JdbcWarehouse(Warehouse):
    """Warehouse backed by a JDBC database, which must be reachable from every executor.

    `properties` are JDBC connection properties such as `user`, `password` and `driver`.
    `connections` is the maximum number of concurrent connections that Spark opens.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        *,
        connections: int = 16,
        batch_rows: int = 10_000,
    ):
        subprotocol = url.removeprefix("jdbc:").partition(":")[0]
        if subprotocol not in DIALECTS:
            raise ValueError(f"the JDBC URL must be for one of: {', '.join(DIALECTS)}")
        self._spark = spark
        self._url = url
        self._dialect = DIALECTS[subprotocol]
        self._properties = dict(properties or {})
        self._connections = connections
        self._batch_rows = batch_rows

    def create(self, table: TableDefinition) -> None:
        with self._transaction() as conn:
            if not conn.has_table(table.name):
                conn.execute(build_create_table_sql(table, self._dialect))

    def replace(self, table: TableDefinition, df: DataFrame) -> None:
        with self._staged(table, df) as insert_sql, self._transaction() as conn:
            if conn.has_table(table.name):
                conn.execute(f"DROP TABLE {_quote_identifier(table.name)}")
            conn.execute(build_create_table_sql(table, self._dialect))
            conn.execute(insert_sql)

    def append(self, table: TableDefinition, df: DataFrame, batch: object) -> bool:
        self.create(table)
        log_table = _quote_identifier(BATCH_LOG_TABLE)
        log_entry = [table.name, str(batch)]
        with self._transaction() as conn:
            if not conn.has_table(BATCH_LOG_TABLE):
                key_type = f"{self._dialect.limited_text}(200) NOT NULL"
                column_defs = f"table_name {key_type}, batch {key_type}, PRIMARY KEY (table_name, batch)"
                conn.execute(f"CREATE TABLE {log_table} ({column_defs})")
            lookup_sql = (
                f"SELECT COUNT(*) FROM {log_table} WHERE table_name = ? AND batch = ?"
            )
            if conn.number(lookup_sql, log_entry):
                return False
        with self._staged(table, df) as insert_sql, self._transaction() as conn:
            conn.execute(f"INSERT INTO {log_table} VALUES (?, ?)", log_entry)
            conn.execute(insert_sql)
        return True

    def read(self, table: TableDefinition) -> DataFrame:
        reader = self._spark.read.options(
            preferTimestampNTZ=True, fetchsize=self._batch_rows
        )
        if table.layout[0].type == "bigint":
            partition_col = _quote_identifier(table.stored_names[0])
            with self._transaction() as conn:
                lower_bound = conn.number(
                    f"SELECT MIN({partition_col}) FROM {_quote_identifier(table.name)}"
                )
                upper_bound = conn.number(
                    f"SELECT MAX({partition_col}) FROM {_quote_identifier(table.name)}"
                )
            reader = reader.options(
                partitionColumn=partition_col,
                lowerBound=lower_bound,
                upperBound=upper_bound,
                numPartitions=self._connections,
            )
        df = reader.jdbc(
            self._url, _quote_identifier(table.name), properties=self._properties
        )
        df = df.toDF(*names(table.layout))
        if UNDECLARED in table.layout:
            df = df.withColumn(
                UNDECLARED.name, from_json(UNDECLARED.name, UNDECLARED.type)
            )
        return df

    @contextmanager
    def _staged(self, table: TableDefinition, df: DataFrame) -> Iterator[str]:
        """Load a new staging table and yield the SQL that inserts its rows into the target table.

        A task that is lost after committing is retried and inserts its rows twice. Each row first
        gets a materialized ID, which distinguishes retry duplicates from duplicates in the input.
        """
        staging_df = table.conform(df).withColumn(
            "staged_row", monotonically_increasing_id()
        )
        if UNDECLARED in table.layout:
            staging_df = staging_df.withColumn(
                UNDECLARED.name, to_json(UNDECLARED.name)
            )
        staging_df = materialize(staging_df)
        table.check_lengths(staging_df)
        staging_table = f"staging_{uuid.uuid4().hex}"
        try:
            self._fill(staging_table, staging_df)
            with self._transaction() as conn:
                staged_count = conn.number(
                    f"SELECT COUNT(*) FROM {_quote_identifier(staging_table)}"
                )
            yield self._insert_statement(
                table, staging_table, has_copies=staged_count > staging_df.count()
            )
        except Py4JJavaError as error:
            reason = error.java_exception.getMessage()
            raise LoadError(
                f"table {table.name} was left as it was: {reason}"
            ) from error
        finally:
            with self._transaction() as conn:
                if conn.has_table(staging_table):
                    conn.execute(f"DROP TABLE {_quote_identifier(staging_table)}")

    def _fill(self, staging_table: str, df: DataFrame) -> None:
        writer = df.write.options(
            numPartitions=self._connections, batchsize=self._batch_rows
        )
        writer.jdbc(
            self._url,
            _quote_identifier(staging_table),
            mode="append",
            properties=self._properties,
        )

    def _insert_statement(
        self, table: TableDefinition, staging_table: str, has_copies: bool
    ) -> str:
        # Cast text to its widest type so that oversized values are rejected rather than truncated.
        casts = ", ".join(
            f"CAST({_quote_identifier(c.name)} AS {self._dialect.column_type(c.type)}) AS {_quote_identifier(c.name)}"
            for c in table.layout
        )
        select = "SELECT DISTINCT" if has_copies else "SELECT"
        subquery = (
            f'{select} "staged_row", {casts} FROM {_quote_identifier(staging_table)}'
        )
        columns = ", ".join(map(_quote_identifier, names(table.layout)))
        return f"INSERT INTO {_quote_identifier(table.name)} SELECT {columns} FROM ({subquery}) AS staged"

    @contextmanager
    def _transaction(self) -> Iterator["_Connection"]:
        jvm = self._spark._jvm
        if "driver" in self._properties:
            registry = (
                jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry
            )
            registry.register(self._properties["driver"])
        properties = jvm.java.util.Properties()
        for key, value in self._properties.items():
            properties.setProperty(key, value)
        connection = jvm.java.sql.DriverManager.getConnection(self._url, properties)
        try:
            connection.setAutoCommit(False)
            yield _Connection(connection)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


class _Connection:
    """JDBC connection wrapper for control statements. It does not transfer table data."""

    def __init__(self, connection: JavaObject):
        self._connection = connection

    def has_table(self, name: str) -> bool:
        catalog = self._connection.getCatalog()
        schema = self._connection.getSchema()
        result_set = self._connection.getMetaData().getTables(
            catalog, schema, name, None
        )
        try:
            # getTables treats the name as a LIKE pattern, where `_` matches any character.
            while result_set.next():
                if result_set.getString("TABLE_NAME") == name:
                    return True
            return False
        finally:
            result_set.close()

    def execute(self, sql: str, parameters: Sequence[str] = ()) -> None:
        with self._prepared(sql, parameters) as statement:
            statement.execute()

    def number(self, sql: str, parameters: Sequence[str] = ()) -> int:
        """Run a scalar query and return its integer result, or 0 if it is null."""
        with self._prepared(sql, parameters) as statement:
            result_set = statement.executeQuery()
            result_set.next()
            return result_set.getLong(1)

    @contextmanager
    def _prepared(self, sql: str, parameters: Sequence[str]) -> Iterator[JavaObject]:
        statement = self._connection.prepareStatement(sql)
        try:
            for position, value in enumerate(parameters, start=1):
                statement.setString(position, value)
            yield statement
        finally:
            statement.close()


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'
