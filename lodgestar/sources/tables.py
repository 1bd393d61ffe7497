"""The five raw sources as Parquet tables in one folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

SOURCE_TABLES = ("listings", "listings_details", "calendar", "neighbourhoods", "neighbourhood_shapes")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Sources:
    """The raw inputs of one refresh."""

    listings: DataFrame
    listings_details: DataFrame
    calendar: DataFrame
    neighbourhoods: DataFrame
    neighbourhood_shapes: DataFrame | None = None


def read_sources(spark: SparkSession, folder: str, with_shapes: bool = True) -> Sources:
    """Read the five sources of one refresh from a folder of Parquet tables."""
    return Sources(
        listings=read_table(spark, folder, "listings"),
        listings_details=read_table(spark, folder, "listings_details"),
        calendar=read_table(spark, folder, "calendar"),
        neighbourhoods=read_table(spark, folder, "neighbourhoods"),
        neighbourhood_shapes=read_table(spark, folder, "neighbourhood_shapes") if with_shapes else None,
    )


# Declared schemas of the five sources: column names and Spark SQL types.
SOURCE_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "listings": [
        ("line_no", "bigint"), ("id", "bigint"), ("name", "string"), ("host_id", "bigint"),
        ("host_name", "string"), ("neighbourhood", "string"), ("latitude", "double"),
        ("longitude", "double"), ("room_type", "string"), ("price", "bigint"),
        ("minimum_nights", "int"), ("number_of_reviews", "int"), ("last_review", "string"),
        ("reviews_per_month", "double"), ("license", "string"), ("last_scraped", "timestamp_ntz"),
    ],
    "listings_details": [
        ("line_no", "bigint"), ("id", "bigint"), ("listing_url", "string"), ("name", "string"),
        ("description", "string"), ("neighborhood_overview", "string"),
        ("neighbourhood_cleansed", "string"), ("city", "string"), ("property_type", "string"),
        ("room_type", "string"), ("accommodates", "int"), ("bedrooms", "int"),
        ("amenities", "array<string>"), ("price", "string"), ("host_id", "bigint"),
        ("host_name", "string"), ("host_since", "string"), ("host_is_superhost", "string"),
        ("host_about", "string"), ("review_scores_rating", "double"), ("instant_bookable", "string"),
        ("last_scraped", "timestamp_ntz"),
    ],
    "calendar": [
        ("listing_id", "bigint"), ("date", "string"), ("available", "string"), ("price", "string"),
        ("adjusted_price", "string"), ("minimum_nights", "int"), ("maximum_nights", "int"),
        ("scraped_at", "timestamp_ntz"),
    ],
    "neighbourhoods": [
        ("line_no", "bigint"), ("neighbourhood_group", "string"), ("neighbourhood", "string"),
    ],
    "neighbourhood_shapes": [
        ("feature_no", "bigint"), ("feature", "string"),
    ],
}
