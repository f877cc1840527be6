"""Schema drift in the provider's listings, which ingestion ignores or turns into nulls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinassay.functions.numbers import total
from coinassay.functions.times import day_of
from coinassay.operators.payloads import (
    ACCEPTED,
    JSON_STRING_PATTERN,
    STRICT_JSON_OPTIONS,
    parse_array_elements,
    validate_payloads,
)
from coinassay.schemas import LISTING_RECORD
from coinassay.sources.scratch import materialize

_JSON_TYPES = ("null", "number", "string", "boolean", "nested")


def schema_drift(payloads: DataFrame) -> DataFrame:
    """Count, per day and top-level key, the objects where the key is missing or has each JSON type.

    `payloads` must be deduplicated. Keys that ingestion reads are always included. Objects are
    pre-aggregated by schema before the shuffle, and a provider sends few distinct schemas.
    """
    # "1" and 1 are identical once parsed as text, so prefix every string, including keys, with `s`.
    marked_body = F.regexp_replace("body", JSON_STRING_PATTERN, '"s$1"')
    validated_payloads = validate_payloads(payloads.withColumn("marked", marked_body))
    raw_elements = F.when(F.col("verdict") == ACCEPTED, parse_array_elements("marked"))
    elements = validated_payloads.select(
        day_of(F.col("fetched_at")).alias("day"),
        F.explode_outer(raw_elements).alias("element"),
    )
    objects = elements.filter(F.col("element").startswith("{")).select(
        "day",
        F.from_json("element", "map<string,string>", STRICT_JSON_OPTIONS).alias(
            "object"
        ),
    )
    observed_schemas = objects.groupBy(
        "day",
        F.reverse(F.map_keys("object")).alias("keys"),
        F.reverse(F.transform(F.map_values("object"), _json_type)).alias("kinds"),
    )
    observed_schemas = materialize(observed_schemas.count())

    # The keys are reversed, so a duplicate key resolves to its last occurrence in the object.
    observed_fields = observed_schemas.select(
        "*", F.explode(F.array_distinct("keys")).alias("key")
    ).select(
        "day",
        F.substr("key", F.lit(2)).alias("field"),
        F.col("kinds")[F.array_position("keys", F.col("key")) - 1].alias("kind"),
        "count",
    )
    daily_totals = observed_schemas.groupBy("day").agg(
        F.sum("count").alias("n_objects")
    )
    expected_fields = daily_totals.select(
        "day", F.explode(F.lit(LISTING_RECORD.names)).alias("field")
    )
    type_counts = {
        f"n_{json_type}": F.when(F.col("kind") == json_type, F.col("count"))
        for json_type in _JSON_TYPES
    }
    field_stats = (
        observed_fields.unionByName(expected_fields, allowMissingColumns=True).groupBy(
            "day", "field"
        )
    ).agg(
        total("count").alias("n_present"),
        *(total(count).alias(name) for name, count in type_counts.items()),
    )
    return field_stats.join(daily_totals, "day").select(
        "day",
        "field",
        F.col("field").isin(LISTING_RECORD.names).alias("expected"),
        "n_objects",
        (F.col("n_objects") - F.col("n_present")).alias("n_missing"),
        *type_counts,
    )


def _json_type(marked_value: Column) -> Column:
    first_char = F.left(marked_value, F.lit(1))
    return (
        F.when(marked_value.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char.isin("[", "{"), "nested")
        .otherwise("number")
    )
