"""Catalog tables of the raw, clean and serving layers.

A :class:`Store` is one catalog database holding a pipeline's tables.  Every
write is a full overwrite, so a rerun, or a rerun after a stop part way,
ends with the same contents and never doubles rows.  Each table lives at a
fixed folder inside the database's location, so a table whose catalog entry
was lost (a new metastore over the same storage) is simply overwritten, and
the metrics table is re-attached with its stored rows.  The metrics table is
partitioned by model label so that storing one model's row replaces only
that label's partition.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_FORMAT = "parquet"
METRICS_TABLE = "model_metrics"
METRICS_COLUMNS = "train_rows BIGINT, test_rows BIGINT, train_mean DOUBLE, rmse DOUBLE, model STRING"

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _check_ident(name: str) -> str:
    if not _IDENT.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


@dataclass(frozen=True)
class Store:
    """One catalog database of layer tables.

    ``location`` optionally pins the database folder; by default the
    session's warehouse decides, which on a cluster is shared storage.
    """

    spark: SparkSession
    database: str
    table_format: str = DEFAULT_FORMAT
    location: str | None = None

    def __post_init__(self) -> None:
        _check_ident(self.database)
        ddl = f"CREATE DATABASE IF NOT EXISTS `{self.database}`"
        if self.location:
            ddl += f" LOCATION '{self.location}'"
        self.spark.sql(ddl)

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{_check_ident(table)}`"

    def table_path(self, table: str) -> str:
        """The table's folder inside the database location."""
        root = self.spark.catalog.getDatabase(self.database).locationUri.rstrip("/")
        return f"{root}/{_check_ident(table)}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{_check_ident(table)}")

    def read(self, table: str) -> DataFrame:
        return read_table(self.spark, self.name(table))

    def write(self, df: DataFrame, table: str) -> DataFrame:
        """Overwrite ``table`` with ``df`` (data and schema); returns the table."""
        write_table(df, self.name(table), self.table_format, self.table_path(table))
        return self.read(table)

    def recreate(self, df: DataFrame, table: str) -> DataFrame:
        """Drop ``table`` if it exists, then write it afresh."""
        recreate_table(df, self.name(table), self.table_format, self.table_path(table))
        return self.read(table)

    def replace(self, df: DataFrame, table: str) -> DataFrame:
        """Overwrite both the data and the schema of ``table``."""
        replace_table(df, self.name(table), self.table_format, self.table_path(table))
        return self.read(table)

    def rewrite(self, df: DataFrame, table: str) -> DataFrame:
        """Replace ``table`` by ``df``, which may read it; a stop part way loses nothing.

        The new rows are first written beside the table.  If a stop leaves the
        table itself incomplete, :meth:`restore` finishes from that copy.  The copy
        is emptied at the end.
        """
        copy = self._copy_path(table)
        df.write.mode("overwrite").parquet(copy)
        written = self.write(self.spark.read.parquet(copy), table)
        self.spark.createDataFrame([], written.schema).write.mode("overwrite").parquet(copy)
        return written

    def restore(self, table: str) -> None:
        """Finish a rewrite of ``table`` that stopped after its rows were complete beside it."""
        whole, copied = (path_exists(self.spark, f"{path}/_SUCCESS") for path in (self.table_path(table), self._copy_path(table)))
        if copied and not whole:
            self.write(self.spark.read.parquet(self._copy_path(table)), table)

    def _copy_path(self, table: str) -> str:
        return self.table_path(f"{table}_rewrite")

    def store_metric(self, model: str, row: DataFrame) -> DataFrame:
        """Store ``model``'s one-row metrics, replacing that model's earlier row.

        Only that label's partition is overwritten; other models' rows stay.
        Returns the stored row.
        """
        store_metric(self.spark, self.name(METRICS_TABLE), model, row, self.table_path(METRICS_TABLE))
        return self.read(METRICS_TABLE).where(F.col("model") == F.lit(model))

    def metrics(self) -> DataFrame | None:
        return self.read(METRICS_TABLE) if self.exists(METRICS_TABLE) else None


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a catalog table by short or qualified name."""
    return spark.table(name)


def write_table(df: DataFrame, name: str, table_format: str = DEFAULT_FORMAT, path: str | None = None) -> None:
    """Overwrite a catalog table with ``df``, at ``path`` when given."""
    writer = df.write.mode("overwrite").format(table_format)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def recreate_table(df: DataFrame, name: str, table_format: str = DEFAULT_FORMAT, path: str | None = None) -> None:
    """``DROP TABLE IF EXISTS`` then write, so no earlier layout survives."""
    df.sparkSession.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", args={"name": name.replace("`", "")})
    write_table(df, name, table_format, path)


def replace_table(df: DataFrame, name: str, table_format: str = DEFAULT_FORMAT, path: str | None = None) -> None:
    """Overwrite data and schema; Delta needs ``overwriteSchema`` for that."""
    writer = df.write.mode("overwrite").format(table_format)
    if table_format == "delta":
        writer = writer.option("overwriteSchema", "true")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def read_table_or_parquet(spark: SparkSession, name: str, path: str) -> DataFrame:
    """The table's rows when it exists, else the Parquet files under ``path``.

    Only a missing table triggers the fallback; any other failure reading the
    table propagates.  If neither exists the error names both.
    """
    if spark.catalog.tableExists(name.replace("`", "")):
        return spark.table(name)
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(
                f"neither table {name!r} nor Parquet folder {path!r} exists"
            ) from err
        raise


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, found by a file listing only."""
    try:
        spark.read.format("binaryFile").load(path).schema
        return True
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def store_metric(spark: SparkSession, table: str, model: str, row: DataFrame, path: str | None = None) -> None:
    """Overwrite the ``model`` partition of the metrics table with ``row``.

    Missing metric columns are stored as null.  A static partition spec makes
    the overwrite touch that one label only.  A table created over an existing
    folder gets its stored partitions back.
    """
    if not spark.catalog.tableExists(table.replace("`", "")):
        located = f" LOCATION '{path}'" if path else ""
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({METRICS_COLUMNS}) "
            f"USING {DEFAULT_FORMAT} PARTITIONED BY (model){located}"
        )
        if path and path_exists(spark, path):
            spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    view = "_metric_row_" + re.sub(r"[^A-Za-z0-9_]", "_", model)
    cols = set(row.columns)
    row.select(
        *[
            (F.col(c) if c in cols else F.lit(None)).cast(t).alias(c)
            for c, t in (("train_rows", "bigint"), ("test_rows", "bigint"), ("train_mean", "double"), ("rmse", "double"))
        ]
    ).createOrReplaceTempView(view)
    label = model.replace("\\", "\\\\").replace("'", "\\'")
    try:
        spark.sql(
            f"INSERT OVERWRITE TABLE {table} PARTITION (model = '{label}') "
            f"SELECT train_rows, test_rows, train_mean, rmse FROM {view}"
        )
    finally:
        spark.catalog.dropTempView(view)
