"""Registration of warehouse tables in the Spark catalog for SQL access."""

import threading

from pyspark.sql import SparkSession

from ledgermart.sources.tables import Table

_FOLDER_PROPERTY = "ledgermart.folder"


class Catalog:
    """Manages `<prefix><layer>` databases of external tables, which do not own their data files."""

    def __init__(self, spark: SparkSession, prefix: str = "") -> None:
        self.spark = spark
        self.prefix = prefix
        self._layers: set[str] = set()
        self._changing = threading.Lock()

    def name(self, table: Table) -> str:
        """Return the table's qualified name in the catalog."""
        return f"{self.prefix}{table.layer}.{table.name}"

    def create_layer(self, layer: str, location: str) -> None:
        """Create the layer's database if it does not exist."""
        with self._changing:
            if layer not in self._layers:
                database = self.prefix + layer
                self.spark.sql(
                    f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location!r}"
                )
                self._layers.add(layer)

    def publish(self, table: Table, location: str) -> None:
        """Register or refresh the table so that it reflects the current data at `location`."""
        name = self.name(table)
        with self._changing:
            current_location = self._folder_of(name)
            if current_location not in (None, location):
                self.spark.sql(f"DROP TABLE {name}")
            if current_location != location:
                partition_clause = (
                    f"PARTITIONED BY ({table.partition})" if table.partition else ""
                )
                self.spark.sql(
                    f"CREATE TABLE IF NOT EXISTS {name} ({table.schema}) USING parquet {partition_clause} "
                    f"LOCATION {location!r} TBLPROPERTIES ({_FOLDER_PROPERTY!r} = {location!r})"
                )
        if table.partition:
            self.spark.catalog.recoverPartitions(name)
        elif current_location == location:
            self.spark.catalog.refreshTable(name)

    def _folder_of(self, name: str) -> str | None:
        if not self.spark.catalog.tableExists(name):
            return None
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
        if _FOLDER_PROPERTY not in properties:
            raise ValueError(
                f"{name} belongs to someone else; choose another catalog prefix"
            )
        return properties[_FOLDER_PROPERTY]
