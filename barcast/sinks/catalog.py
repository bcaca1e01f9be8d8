"""External Parquet tables registered in the session catalog so that the query planner can use their layout."""

import hashlib
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from barcast import files


@dataclass(frozen=True)
class CatalogTable:
    """An external Parquet table whose ``layout`` is a PARTITIONED BY or CLUSTERED BY clause.

    The files are the source of truth and the catalog entry is only metadata, so a session without a
    persistent metastore simply registers the table again.
    """

    spark: SparkSession
    path: str
    schema: str
    layout: str

    @property
    def name(self) -> str:
        """The SQL table name, built from the directory name and a hash of its qualified path."""
        location = files.qualify_path(self.spark, self.path)
        stem = re.sub("[^a-z0-9]", "_", location.rpartition("/")[2].lower())
        return f"{stem}_{hashlib.sha256(location.encode()).hexdigest()[:16]}"

    def read(self) -> DataFrame:
        if not self.spark.catalog.tableExists(self.name):
            self.refresh()
        return self.spark.table(self.name)

    def append(self, df: DataFrame) -> None:
        df.select(*self.read().columns).write.insertInto(self.name)

    def refresh(self) -> None:
        """Register the table if needed and refresh its metadata to pick up writes from other sessions."""
        files.make_directory(self.spark, self.path)
        location = re.sub(
            r"([\\'])", r"\\\1", files.qualify_path(self.spark, self.path)
        )
        definition = (
            f"({self.schema}) USING parquet {self.layout} LOCATION '{location}'"
        )
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} {definition}")
        if self.layout.startswith("PARTITIONED"):
            self.spark.catalog.recoverPartitions(self.name)
        self.spark.catalog.refreshTable(self.name)
