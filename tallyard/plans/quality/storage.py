"""Maintenance for incrementally updated tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.sources.readers import literal_table
from tallyard.sources.tables import StoredTable


def expirable_folders(spark: SparkSession, table_path: str) -> DataFrame:
    """List a stored table's unreferenced folders so that the storage layer can expire them.

    Run this only while no job is writing to the table. The library never deletes data from
    earlier runs.
    """
    folders = StoredTable.open(spark, table_path).unlisted_folders()
    return literal_table(spark, "folder string", [(folder,) for folder in folders])
