"""Landing JSON responses with whatever keys they hold as typed columns.

Bodies are parsed once into VARIANT values.  One aggregation over all objects finds every
key and the narrowest type that fits its values; the objects are then written with these
columns.  A new key needs no change to the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import config
from ledgerlake.plans._common import table

OBJECT = "map<string,variant>"


def json_objects(responses: DataFrame) -> DataFrame:
    """``responses`` with ``objects``: the JSON objects of a body with status 200 that is one
    object or an array (other elements of it give none); null where the request failed or the
    body is no valid JSON.  A body that names one key twice in an object counts as invalid."""
    # A second value after the body makes any text that doesn't end with it invalid or longer.
    whole = responses.withColumn("_v", F.when(F.col("status") == 200, F.expr("try_parse_json(concat('[', body, ',0]'))"))).withColumn(
        "_v", F.expr("if(size(try_variant_get(_v, '$', 'array<variant>')) = 2, variant_get(_v, '$[0]', 'variant'), null)"))
    several = "coalesce(try_variant_get(_v, '$', 'array<variant>'), array(_v))"
    return whole.withColumn("objects", F.expr(
        f"if(_v is null, null, filter(transform({several}, x -> try_variant_get(x, '$', '{OBJECT}')), x -> x is not null))")).drop("_v")


def column_types(objects: DataFrame) -> DataFrame:
    """Every top-level key of ``object`` maps: ``column_name``, its narrowest ``data_type`` and
    in how many objects it is ``filled``."""
    values = objects.select(F.explode("object").alias("column_name", "value")).withColumn("kind", F.expr("schema_of_variant(value)"))
    count = lambda condition: F.count(F.when(F.expr(condition), 1))
    found = values.groupBy("column_name").agg(
        count("kind != 'VOID'").alias("filled"), count("kind = 'BOOLEAN'").alias("booleans"), count("kind = 'BIGINT'").alias("integers"),
        count("kind = 'DOUBLE' or kind like 'DECIMAL%'").alias("others"))
    kind = F.when(F.col("filled") == 0, "string").when(F.col("booleans") == F.col("filled"), "boolean").when(
        F.col("integers") == F.col("filled"), "bigint").when(F.col("integers") + F.col("others") == F.col("filled"), "double").otherwise("string")
    return found.select("column_name", kind.alias("data_type"), "filled")


def land_any_json(responses: DataFrame, root: str) -> DataFrame:
    """Append the objects of ``responses`` to ``root/objects`` and the responses that failed or
    did not decode to ``root/failures``; returns the columns found.

    Text lands decoded in a string column, any other value there as its JSON text.
    """
    spark = responses.sparkSession
    decoded = json_objects(responses)
    decoded.where("objects is null").drop("objects").write.mode("append").parquet(f"{root}/failures")
    objects = decoded.select(F.explode("objects").alias("object"))
    report = config.work_dir(spark, "json-columns")
    column_types(objects).write.parquet(report)
    found = spark.read.schema("column_name string, data_type string, filled long").parquet(report)
    columns = sorted((r.column_name, r.data_type) for r in found.collect())  # one per key, not per object
    if columns:
        before = spark.conf.get("spark.sql.caseSensitive")
        spark.conf.set("spark.sql.caseSensitive", "true")  # keys may differ in case alone
        try:
            objects.select(*(F.try_variant_get(F.try_element_at("object", F.lit(name)), "$", kind).alias(name) for name, kind in columns)).write.mode(
                "append").parquet(f"{root}/objects")
        finally:
            spark.conf.set("spark.sql.caseSensitive", before)
    return found


def api_any_json_landing(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Land the ticket API's objects under the keys that they hold; returns these columns."""
    return land_any_json(table(spark, lake_dir, "api_responses"), config.work_dir(spark, "api_any_json_landing"))
