"""Writing stored tables and loading them into the catalog.

Every write goes to a new folder, and the table's catalog name points there
only after the Spark job finished, so a failed or interrupted write never
replaces good data, and a reader never sees a half-written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import region_label
from ..sources.store import publish
from ..sources.tables import read_table, require_inputs

STORED = ("players", "matches", "participants")

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Rows in one exported file at most.
CSV_FILE_ROWS = 1_000_000

# Stands for a quoted empty string while reading CSV back.
EMPTY_MARK = "\u0000"


def write_parquet_table(df: DataFrame, database: str, name: str, folder: str) -> DataFrame:
    """Replace the rows of a stored table with ``df`` and return what reads back."""
    return publish(df.sparkSession, database, {name: df}, folder)[name]


def write_csv_table(df: DataFrame, folder: str) -> DataFrame:
    """Export ``df`` to ``folder`` as CSV files with a header; read back with ``df``'s schema.

    Quotes are doubled inside quoted fields, fields holding the delimiter,
    quotes or line breaks are quoted, and an empty field reads back as NULL.
    """
    # Fields may hold line breaks, so a file cannot be split when it is read.
    df.write.options(maxRecordsPerFile=CSV_FILE_ROWS, **CSV_OPTIONS).csv(folder)
    # The writer quotes an empty string ("") and leaves NULL as an empty
    # field; reading quoted empties as a marker keeps the two apart.
    reader = df.sparkSession.read.schema(df.schema).options(multiLine="true", emptyValue=EMPTY_MARK, **CSV_OPTIONS)
    return reader.csv(folder).select(
        [
            F.when(F.col(f.name) == EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if f.dataType.typeName() == "string"
            else F.col(f.name)
            for f in df.schema
        ]
    )


def with_region(participants: DataFrame) -> DataFrame:
    return participants.withColumn("region", region_label("match_id"))


def write_partitioned_participants(participants: DataFrame, database: str, folder: str) -> DataFrame:
    """Write participants partitioned by region; a region filter then prunes folders.

    There is no shuffle before the write: with four region values each task
    writes at most four files, and a region holding most rows is still
    written by every task in parallel instead of by one.
    """
    tables = {"participants_by_region": with_region(participants)}
    return publish(participants.sparkSession, database, tables, folder, ("region",))["participants_by_region"]


def _ensure_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def _counts(spark: SparkSession, database: str, names) -> DataFrame:
    frames = [
        spark.table(f"`{database}`.`{n}`").agg(F.count(F.lit(1)).alias("rows_count")).select(
            F.lit(n).alias("table_name"), "rows_count"
        )
        for n in names
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _create_table(spark: SparkSession, database: str, name: str, df: DataFrame, base: str) -> None:
    df.write.parquet(f"{base}/{name}")
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
    spark.catalog.createTable(f"`{database}`.`{name}`", path=f"{base}/{name}", source="parquet")


def load_tables(spark: SparkSession, root: str, database: str, base: str) -> DataFrame:
    """Full refresh of players, matches and participants into ``database``.

    All inputs are checked first; each table's data is written under
    ``base``, a new folder for each call, before its catalog entry is dropped
    and recreated on it. Returns each table's row count.
    """
    require_inputs(spark, root, STORED)
    _ensure_database(spark, database, f"{base}/_catalog")
    for name in STORED:
        _create_table(spark, database, name, read_table(spark, root, name), base)
    return _counts(spark, database, STORED)


def load_tables_if_absent(spark: SparkSession, root: str, database: str, base: str) -> DataFrame:
    """Create only the catalog tables that do not exist yet; existing ones stay as they are."""
    require_inputs(spark, root, STORED)
    _ensure_database(spark, database, f"{base}/_catalog")
    for name in STORED:
        if not spark.catalog.tableExists(f"`{database}`.`{name}`"):
            _create_table(spark, database, name, read_table(spark, root, name), base)
    return _counts(spark, database, STORED)
