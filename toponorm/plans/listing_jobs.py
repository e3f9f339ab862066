"""Jobs that audit repeated listing ids in an export: current versions, exact re-exports,
late rows and ids whose city changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from toponorm.operators import versions
from toponorm.sources import tables


def latest_listing_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of each listing id: latest ``updated_at``, then latest export."""
    return versions.latest_versions(tables.read_listings(spark, data_dir))


def repeated_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing records exported more than once unchanged (equal in every column but row_id)."""
    return versions.repeated_rows(tables.read_listings(spark, data_dir))


def out_of_order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing versions exported after another version of the same id with a later change time."""
    return versions.late_versions(tables.read_listings(spark, data_dir))


def id_city_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing ids whose rows disagree on the raw city value."""
    return versions.id_value_conflicts(tables.read_listings(spark, data_dir), "cidade")
