"""Residents linked through the dwellings they dealt in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.components import connected_components
from ledgerlake.plans._common import table


def linked_residents(deals: DataFrame) -> DataFrame:
    """Connected components of the graph whose edges are ``(resident_id, property_id)``: per
    resident, the smallest resident id of its component and the component's size."""
    # Residents sort before properties, so the smallest member of a component is a resident.
    ends = deals.where("resident_id is not null and property_id is not null").select(
        F.struct(F.lit(0).alias("side"), F.col("resident_id").alias("id")).alias("a"),
        F.struct(F.lit(1).alias("side"), F.col("property_id").alias("id")).alias("b"))
    members = connected_components(ends, "a", "b").select("node.side", "node.id", F.col("component.id").alias("component_id"))
    sizes = members.groupBy("component_id").agg(
        F.count_if(F.col("side") == 0).alias("component_residents"), F.count_if(F.col("side") == 1).alias("component_properties"))
    return members.where("side = 0").join(sizes, "component_id").select(
        F.col("id").alias("resident_id"), "component_id", "component_residents", "component_properties")


def resident_property_components(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Residents clustered by the dwellings they have in common."""
    return linked_residents(table(spark, lake_dir, "property_transactions"))
