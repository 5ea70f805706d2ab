"""JDBC utilities for writing tables to a relational database and reading tables and query results."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

from riskframe.errors import LoadError
from riskframe.session import is_local_mode
from riskframe.sources.paths import hadoop_path
from riskframe.sources.scratch import create_scratch_dir

CONF_PREFIX = "spark.riskframe.jdbc."

# Longest indexable string type for each database that cannot index long values of Spark's default string mapping.
_KEY_TYPES = {
    "db2": "VARCHAR(1000)",
    "derby": "VARCHAR(32672)",
    "h2": "VARCHAR(1000000)",
    "mariadb": "VARCHAR(768)",
    "mysql": "VARCHAR(768)",
    "oracle": "VARCHAR(4000)",
    "sqlserver": "VARCHAR(900)",
}
_ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class Database:
    """A JDBC URL with connection options such as ``user`` and ``password``.

    Executors read and write in parallel, using at most ``connections`` connections per table.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def configured(cls, spark: SparkSession, url: str | None = None) -> "Database":
        """Create a database from ``url`` or ``spark.riskframe.jdbc.url``.

        Other ``spark.riskframe.jdbc.*`` settings become JDBC options. If no URL is set, local mode falls
        back to a temporary embedded database in scratch space.
        """
        settings = spark.conf.getAll.items()
        options = {
            key.removeprefix(CONF_PREFIX): value
            for key, value in settings
            if key.startswith(CONF_PREFIX)
        }
        configured_url = options.pop("url", None)
        return cls(spark, url or configured_url or _embedded_url(spark), options)

    @property
    def key_type(self) -> str | None:
        """The SQL type for a string primary key, or None if the default string type is indexable."""
        return _KEY_TYPES.get(self.url.split(":")[1].lower())

    def replace_table(
        self,
        df: DataFrame,
        table_name: str,
        key: str | None = None,
        max_attempts: int = 3,
    ) -> int:
        """Drop and recreate the table from ``df`` with an optional primary key, and return its row count.

        A task that is lost after committing inserts duplicates when it is retried. The row count is
        validated after each write, and the full load is retried on a mismatch.
        """
        writer = self._writer(df, table_name).mode("overwrite")
        if key and dict(df.dtypes)[key] == "string" and self.key_type:
            writer = writer.option("createTableColumnTypes", f"{key} {self.key_type}")
        expected_count = df.count()
        for _ in range(max_attempts):
            writer.save()
            if self.row_count(table_name) == expected_count:
                break
        else:
            raise LoadError(
                f"{table_name} does not hold the {expected_count} rows that were written to it"
            )
        if key:
            # Building the index after the load is much faster than maintaining it during inserts.
            self._execute(
                f'ALTER TABLE {table_name} ALTER COLUMN "{key}" SET NOT NULL',
                f'ALTER TABLE {table_name} ADD PRIMARY KEY ("{key}")',
            )
        return expected_count

    def append_table(self, df: DataFrame, table_name: str) -> int:
        """Append rows to an existing table by column name, and return the increase in its row count."""
        initial_count = self.row_count(table_name)
        self._writer(df, table_name).mode("append").save()
        return self.row_count(table_name) - initial_count

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database. The result is read over a single connection, so keep it small."""
        return self._reader().option("query", sql).load()

    def row_count(self, table_name: str) -> int:
        return self.query(f"SELECT COUNT(*) AS n FROM {table_name}").first()[0]

    def read_table(self, table_name: str, split_by: str) -> DataFrame:
        """Read a full table in parallel, range-partitioned on an integer column. Null values are included."""
        reader = self._reader().option("dbtable", table_name)
        lower, upper = self.query(
            f'SELECT MIN("{split_by}") AS low, MAX("{split_by}") AS high FROM {table_name}'
        ).first()
        if lower is None:
            return reader.load()
        return reader.load(
            partitionColumn=split_by,
            lowerBound=lower,
            upperBound=upper,
            numPartitions=self.connections,
        )

    def _reader(self) -> DataFrameReader:
        return (
            self.spark.read.format("jdbc")
            .options(url=self.url, fetchsize=_ROWS_PER_BATCH)
            .options(**self.options)
        )

    def _writer(self, df: DataFrame, table_name: str) -> DataFrameWriter:
        defaults = {
            "url": self.url,
            "dbtable": table_name,
            "batchsize": _ROWS_PER_BATCH,
            "numPartitions": self.connections,
        }
        return df.write.format("jdbc").options(**defaults).options(**self.options)

    def _execute(self, *statements: str) -> None:
        """Execute SQL statements directly, for operations that Spark's JDBC writer does not support."""
        jvm = self.spark._jvm
        options = jvm.PythonUtils.toScalaMap(
            {**self.options, "url": self.url, "dbtable": "unused"}
        )
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            options
        )
        dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        connection = dialect.createConnectionFactory(options).apply(-1)
        try:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
        finally:
            connection.close()


def _embedded_url(spark: SparkSession) -> str:
    """Return the URL of a new embedded Derby database. Derby ships with Spark, but only one process can open it."""
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CONF_PREFIX}url to a database that every executor can reach"
        )
    scratch_dir = hadoop_path(spark, create_scratch_dir(spark))[1].toUri().getPath()
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{scratch_dir}/derby.log"
    )
    return f"jdbc:derby:{scratch_dir}/payments;create=true"
