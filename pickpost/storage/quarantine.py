"""Quarantine tables that store rejected input rows for inspection."""

from pyspark.sql import DataFrame, SparkSession

from pickpost.storage.table import VERSION, VersionedTable

_ROW_JSON_EXPR = "to_json(struct(*), map('timestampFormat', 'yyyyMMddHHmmssSSSSSS', 'timeZone', 'UTC'))"


def quarantine(rejected_df: DataFrame, path: str, tag: str | None = None) -> None:
    """Upsert rejected rows into a quarantine table, deduplicating by row hash."""
    hashed_df = rejected_df.distinct().selectExpr(
        "*", f"sha2({_ROW_JSON_EXPR}, 256) AS fingerprint"
    )
    VersionedTable(
        rejected_df.sparkSession, path, hashed_df.schema, ["fingerprint"]
    ).upsert(hashed_df, tag)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Read all quarantined rows with their rejection ``reason``."""
    schema = (
        spark.read.parquet(f"{path}/v*", recursiveFileLookup=True).drop(VERSION).schema
    )
    return (
        VersionedTable(spark, path, schema, ["fingerprint"]).read().drop("fingerprint")
    )
