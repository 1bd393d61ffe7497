"""Clusters of listings linked through shared hosts or shared exact coordinates (connected components).

Each listing is linked with the smallest listing of its host and of its exact
point, so a host with many listings adds one link a listing, not one a pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgestar.operators.components import connected_components


def host_location_components(listings: DataFrame) -> DataFrame:
    """listing_id, component_id (smallest id in the component) and component_size."""
    listings = listings.where("id IS NOT NULL")
    links = None
    for keys in (["host_id"], ["latitude", "longitude"]):
        members = listings.select("id", *keys).dropna(subset=keys)
        own = members.join(members.groupBy(*keys).agg(F.min("id").alias("first")), keys).select("id", "first")
        links = own if links is None else links.unionByName(own)
    found = connected_components(links).select(F.col("node").alias("id"), "component")
    labels = (listings.select("id").distinct().join(found, "id", "left")
              .select("id", F.coalesce("component", "id").alias("label")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("component_size"))
    return labels.join(sizes, "label").select(F.col("id").alias("listing_id"),
                                              F.col("label").alias("component_id"), "component_size")


HOST_LOCATION_COMPONENTS_SQL = """
WITH RECURSIVE
members AS (SELECT DISTINCT id, 'h' || CAST(host_id AS VARCHAR) AS g FROM listings WHERE host_id IS NOT NULL
            UNION SELECT DISTINCT id, 'p' || CAST(latitude AS VARCHAR) || ',' || CAST(longitude AS VARCHAR)
            FROM listings WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
edges AS (SELECT DISTINCT a.id AS a, b.id AS b FROM members a JOIN members b ON a.g = b.g),
reach(a, b) AS (SELECT DISTINCT id, id FROM listings UNION SELECT r.a, e.b FROM reach r JOIN edges e ON r.b = e.a)
SELECT a AS listing_id, min(b) AS component_id, count(*) AS component_size FROM reach GROUP BY a"""
