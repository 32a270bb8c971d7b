"""Strict JSON decoding with built-in expressions.

Payloads are parsed into variants, which preserve distinctions that ``from_json`` loses: a missing field
versus a null one, and ``"7"`` versus ``7`` versus ``7.0``.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_QUOTED_INTEGER = r"\A *([+-]?\d+) *\z"
_TWO_TO_THE_63 = float(2**63)


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. By default, Spark rejects such documents."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_guarded_json(text: Column) -> Column:
    """Parse ``text`` wrapped as ``[text, hash of text]`` so that trailing content can be detected.

    Spark's parser stops after the first value and ignores anything that follows. Inside the array,
    trailing content either causes a syntax error or displaces the hash from the second position.
    """
    wrapped = F.concat(
        F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")
    )
    return F.when(F.is_valid_utf8(text), F.try_parse_json(wrapped))


def top_level_fields(document: Column, text: Column) -> Column:
    """Return the fields of a ``parse_guarded_json`` result, or null unless ``text`` is exactly one JSON object."""
    hash_matches = F.try_variant_get(document, "$[1]", "bigint") == F.xxhash64(text)
    return F.when(
        hash_matches, F.try_variant_get(document, "$[0]", "map<string,variant>")
    )


def type_name(value: Column) -> Column:
    """Return the Spark type name of a variant: VOID, BOOLEAN, BIGINT, STRING, DECIMAL(3,1), ..."""
    return F.schema_of_variant(value)


def json_type(value: Column) -> Column:
    """Return the JSON type name of a variant."""
    spark_type = F.substring_index(type_name(value), "<", 1)
    non_numeric = {
        "VOID": "null",
        "BOOLEAN": "boolean",
        "STRING": "string",
        "OBJECT": "object",
        "ARRAY": "array",
    }
    type_map = F.create_map(
        *[F.lit(name) for pair in non_numeric.items() for name in pair]
    )
    return F.coalesce(F.try_element_at(type_map, spark_type), F.lit("number"))


def as_type(value: Column, sql_type: str) -> Column:
    """Return a variant's value if its type is exactly ``sql_type``, otherwise null. No coercion is applied."""
    return F.when(
        type_name(value) == sql_type.upper(), F.try_variant_get(value, "$", sql_type)
    )


def as_long(value: Column) -> Column:
    """Cast a JSON number (truncated toward zero) or quoted integer to bigint; null for other values or on overflow."""
    spark_type = type_name(value)
    number = F.try_variant_get(value, "$", "bigint")
    quoted_integer = F.regexp_extract(
        F.try_variant_get(value, "$", "string"), _QUOTED_INTEGER, 1
    )
    return (
        F.when((spark_type == "BIGINT") | spark_type.startswith("DECIMAL"), number)
        .when(spark_type == "STRING", quoted_integer.try_cast("bigint"))
        .when(
            (spark_type == "DOUBLE")
            & (F.try_variant_get(value, "$", "double") < _TWO_TO_THE_63),
            number,
        )
    )
