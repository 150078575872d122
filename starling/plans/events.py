"""Which properties events carry: a catalog of fields, types and times, without a declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.session import Tables


def json_type(value: Column) -> Column:
    """The JSON type of a variant value."""
    kind = F.lower(F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0))
    return F.when(kind == "void", "null").when(kind.isin("string", "boolean", "object", "array"), kind).otherwise("number")


def whole_json(text: Column) -> Column:
    """The text as a variant; NULL unless all of it is one JSON value, whose objects name no field twice.

    The parser ignores what follows a value.  No text but a value fits into both a list
    and an object.
    """
    in_object = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    in_list = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    return F.when(in_list.isNotNull(), F.try_variant_get(in_object, "$.value", "variant"))


def event_property_catalog(events: DataFrame) -> DataFrame:
    """Count the (event_type, property, value_type) of all events, with their first and last time.

    ``props`` holds JSON text.  Rows where it is no object are reported with a NULL
    property, as ``missing``, ``not_object`` or ``malformed``; empty objects give no row.
    """
    parsed = events.select("event_type", "ts", "props", whole_json(F.col("props")).alias("value"))
    parsed = parsed.withColumn("kind", F.when(F.col("value").isNotNull(), json_type(F.col("value"))))
    fields = F.expr("map_entries(CAST(value AS map<string, variant>))")
    objects = parsed.where("kind = 'object'").select("event_type", "ts", F.explode(fields).alias("field"))
    # A field that is null has no variant value.
    value_type = F.coalesce(json_type(F.col("field.value")), F.lit("null"))
    found = objects.select("event_type", "ts", F.col("field.key").alias("property"), value_type.alias("value_type"))
    problem = F.when(F.col("props").isNull(), "missing").when(F.col("value").isNull(), "malformed").otherwise("not_object")
    others = parsed.where("kind IS NULL OR kind <> 'object'").select("event_type", "ts", F.lit(None).cast("string"), problem)
    return found.union(others).groupBy("event_type", "property", "value_type").agg(
        F.count("*").alias("event_rows"), F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
    )


def event_property_catalog_query(spark: SparkSession, root: str) -> DataFrame:
    return event_property_catalog(Tables(spark, root)["events"])
