"""Create and seed the warehouse tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from ledgermart.operators.sets import union_all
from ledgermart.session import run_concurrently
from ledgermart.sources.catalog import Catalog
from ledgermart.sources.feeds import FEEDS
from ledgermart.sources.storage import StoragePath
from ledgermart.sources.tables import (
    AUDIT_LOG,
    BALANCE,
    REPORT,
    TURNOVER,
    Table,
    get_extract_path,
    read_extract,
)
from ledgermart.sources.warehouse import Warehouse

RAW_TABLES = tuple(feed.raw for feed in FEEDS)
DETAIL_TABLES = tuple(feed.detail for feed in FEEDS)
TABLES = (*RAW_TABLES, *DETAIL_TABLES, TURNOVER, BALANCE, REPORT, AUDIT_LOG)


def create_tables(warehouse: Warehouse) -> None:
    """Create the four layers and their sixteen tables if missing, preserving existing data."""
    run_concurrently(warehouse.spark, warehouse.create, TABLES)


def take_over(warehouse: Warehouse, folder: str) -> None:
    """Seed the detail tables and the audit log from the extracts in `folder`.

    Non-empty tables are skipped, so a rerun never overwrites later loads.
    """
    spark = warehouse.spark

    def seed_table(table: Table) -> None:
        has_extract = StoragePath(spark, get_extract_path(folder, table)).exists()
        if has_extract and warehouse.read(table).isEmpty():
            warehouse.replace(table, read_extract(spark, folder, table))

    run_concurrently(spark, seed_table, (*DETAIL_TABLES, AUDIT_LOG))


def build_table_inventory(catalog: Catalog) -> DataFrame:
    """Return each table's column names and row count, as exposed by the SQL catalog."""

    def describe_table(table: Table) -> DataFrame:
        table_df = catalog.spark.table(catalog.name(table))
        return table_df.select(
            lit(table.layer).alias("layer"),
            lit(table.name).alias("table_name"),
            lit(",".join(sorted(table_df.columns))).alias("column_names"),
            count("*").alias("row_count"),
        )

    return union_all(map(describe_table, TABLES))
