"""Strict validation and parsing of JSON bodies."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(content: Column) -> Column:
    """Check whether the bytes are valid UTF-8 containing exactly one complete JSON object.

    Spark's parser stops after the first value and ignores trailing content. The body is therefore
    parsed as the first element of an array, followed by a sentinel that the parser must reach.
    """
    sentinel = F.xxhash64(content)
    wrapped = F.concat(
        F.lit('{"items":['),
        F.try_validate_utf8(content.cast("string")),
        F.lit(',{"_body_seal":'),
        sentinel.cast("string"),
        F.lit("}]}"),
    )
    schema = "items array<struct<_body_seal bigint>>, error string"
    parsed = F.from_json(
        wrapped, schema, {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "error"}
    )
    items = (
        F.struct(value.alias("_body_seal"))
        for value in (F.lit(None).cast("bigint"), sentinel)
    )
    expected = F.struct(
        F.array(*items).alias("items"), F.lit(None).cast("string").alias("error")
    )
    return parsed.eqNullSafe(expected)


def parse_fields(content: Column, schema: str) -> Column:
    """Parse a body that passes `is_json_object`. Missing or mistyped fields become null."""
    return F.from_json(content.cast("string"), schema, _STRICT_JSON_OPTIONS)


def parse_array_field(content: Column, field_name: str, item_type: str) -> Column:
    """Parse an array field of a valid body. Mistyped elements become null; the rest are kept."""
    variants = parse_fields(content, f"{field_name} array<variant>")[field_name]
    # Variants distinguish strings from nested JSON, but cannot hold objects with duplicate keys.
    items = F.coalesce(
        F.transform(variants, lambda item: F.to_json(item)),
        parse_fields(content, f"{field_name} array<string>")[field_name],
    )

    def parse_item(item: Column) -> Column:
        return parse_fields(
            F.concat(F.lit('{"item":'), item, F.lit("}")), f"item {item_type}"
        ).item

    return F.transform(items, parse_item)
