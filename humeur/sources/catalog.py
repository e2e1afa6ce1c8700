"""Scored posts in a named catalog table, which dashboards query with SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame

from humeur.sources.stores import new_records


def append_records(df: DataFrame, table: str, location: str | None = None) -> None:
    """Append the rows whose (topic, partition, offset) the table does not hold yet.

    The table is created on first use, at ``location`` or in the warehouse.
    ``df`` is read twice: pass it cached.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(table, path=location, source="parquet", schema=df.schema)
    rows = new_records(df, spark.table(table))
    if rows is not None:
        rows.write.mode("append").saveAsTable(table)
