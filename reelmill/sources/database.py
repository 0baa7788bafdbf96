"""Parallel JDBC reads and writes for relational database tables."""

import logging
import math
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager, suppress
from urllib.parse import urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from reelmill.folders import new_temp_path
from reelmill.session import is_local

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.reelmill.jdbc."
ROWS_PER_CONNECTION = 25_000
WRITE_ATTEMPTS = 3

# SQL type for unbounded text, keyed by JDBC subprotocol. Other databases use the standard CLOB.
TEXT_TYPES = {"postgresql": "TEXT"}

# Disable the log file in the working directory and size the page cache to fit the key indexes.
_DERBY_SETTINGS = {
    "derby.stream.error.method": "java.io.OutputStream.nullOutputStream",
    "derby.storage.pageCacheSize": "4000",
}


class Database:
    """JDBC database client that limits reads and writes to ``connections`` concurrent tasks."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.connections = connections
        self.text_type = TEXT_TYPES.get(url.split(":")[1], "CLOB")

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database | None":
        """Create a client from ``spark.reelmill.jdbc.url``, or return None if it is unset.

        Other settings under that prefix, except ``connections``, become JDBC connection properties.
        """
        settings = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        url = settings.pop("url", None)
        connections = int(settings.pop("connections", 8))
        return cls(spark, url, settings, connections) if url else None

    def _connect(self):
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        properties.update(self.properties)
        if "driver" in self.properties:
            # DriverManager cannot see classes from --jars, so use the context class loader as Spark does.
            class_loader = jvm.Thread.currentThread().getContextClassLoader()
            jdbc_driver = class_loader.loadClass(
                self.properties["driver"]
            ).newInstance()
            return closing(jdbc_driver.connect(self.url, properties))
        return closing(jvm.java.sql.DriverManager.getConnection(self.url, properties))

    def execute(self, *statements: str) -> None:
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as jdbc_statement:
            for statement in statements:
                jdbc_statement.execute(statement)

    def number(self, query: str) -> int | None:
        """Run a query and return the first column of its first row as an integer, or None if there are no rows."""
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as jdbc_statement:
            result_set = jdbc_statement.executeQuery(query)
            return result_set.getLong(1) if result_set.next() else None

    def count(self, table: str) -> int:
        return self.number(f"SELECT COUNT(*) FROM {table}")

    def has_table(self, table: str) -> bool:
        with self._connect() as connection:
            metadata = connection.getMetaData()
            name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
            with closing(
                metadata.getTables(
                    connection.getCatalog(), connection.getSchema(), name, None
                )
            ) as tables:
                return tables.next()

    def drop_if_present(self, *tables: str) -> None:
        self.execute(
            *(f"DROP TABLE {table}" for table in tables if self.has_table(table))
        )

    def insert(self, table: str, key: str, df: DataFrame) -> None:
        """Insert each row exactly once into a table whose primary key is ``key``.

        If a task is lost after committing, its retry violates the primary key constraint. After a failure, only
        the rows still missing from the table are therefore retried.
        """
        pending_df = df
        for attempt in range(1, WRITE_ATTEMPTS + 1):
            try:
                # Range-partition and sort so each connection writes its own range of the key index sequentially.
                sorted_df = pending_df.repartitionByRange(
                    self.connections, key
                ).sortWithinPartitions(key)
                return sorted_df.write.jdbc(
                    self.url, table, "append", {"batchsize": "5000", **self.properties}
                )
            except (Py4JJavaError, PySparkException):
                if attempt == WRITE_ATTEMPTS:
                    raise
                log.warning(
                    "writing %s failed; writing the rows that it still lacks", table
                )
                pending_df = df.join(self.read(table, key, [key]), key, "anti")

    def read(self, table: str, key: str, columns: list[str]) -> DataFrame:
        """Read columns in key ranges of equal row count. Equal-width ranges would be skewed where IDs cluster."""
        row_count = self.count(table)
        stride = max(math.ceil(row_count / self.connections), ROWS_PER_CONNECTION)
        predicates, lower_bound = [], "1 = 1"
        for _ in range(stride, row_count, stride):
            boundary = self.number(
                f"SELECT {key} FROM {table} WHERE {lower_bound} ORDER BY {key} OFFSET {stride} ROWS FETCH FIRST 1 ROWS ONLY"
            )
            predicates.append(f"{lower_bound} AND {key} < {boundary}")
            lower_bound = f"{key} >= {boundary}"
        properties = {"fetchsize": "5000", **self.properties}
        df = self.spark.read.jdbc(
            self.url,
            table,
            predicates=[*predicates, lower_bound],
            properties=properties,
        )
        return df.toDF(*map(str.lower, df.columns)).select(*columns)


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a new embedded Derby database for local mode. It runs in the driver JVM and opens no port."""
    if not is_local(spark):
        raise ValueError(
            f"executors cannot reach an embedded database; set {SETTINGS_PREFIX}url"
        )
    for name, value in _DERBY_SETTINGS.items():
        spark._jvm.System.getProperties().putIfAbsent(name, value)
    location = urlsplit(new_temp_path(spark, "database"))
    url = f"jdbc:derby:{'directory' if location.scheme in ('', 'file') else 'memory'}:{location.path}"
    Database(spark, f"{url};create=true").execute()
    try:
        yield Database(spark, url, connections=4)
    finally:
        # Derby signals a successful shutdown by throwing an exception.
        with suppress(Py4JJavaError):
            Database(spark, f"{url};shutdown=true").execute()
