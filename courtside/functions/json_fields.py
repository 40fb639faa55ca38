"""Typed access to JSON fields held as Spark VARIANT values.

Records are parsed once with ``from_json`` into a struct of VARIANT fields,
which keeps the JSON type of each value. That lets ingest tell a quoted number
from a number, an absent key from a JSON null, and a string from an array, all
with built-in JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql.types import BooleanType, DataType, DecimalType, IntegerType, LongType, StringType, VariantType

# Variant type names of JSON values.
INTEGER_TAG = "BIGINT"
STRING_TAG = "STRING"
BOOLEAN_TAG = "BOOLEAN"
NULL_TAG = "VOID"


def utf8_text(value_col: str = "value") -> Column:
    """``value`` (BINARY) decoded as UTF-8 text; NULL when NULL or not valid UTF-8."""
    text = F.col(value_col).cast("string")
    return F.when(F.is_valid_utf8(text), text)


def type_tag(field_variant: Column) -> Column:
    """The JSON type of a field value: BIGINT, STRING, BOOLEAN, DECIMAL(p,s), DOUBLE, VOID, ARRAY<..>, OBJECT<..>."""
    return F.schema_of_variant(field_variant)


def repaired_field(field_variant: Column, data_type: DataType, name: str) -> Column:
    """The field with the two faults mended that have only one meaning: spaces around an event
    type or capital letters in it, and an integer sent as a string. Other values stay as they are."""
    text = F.when(type_tag(field_variant) == STRING_TAG, F.try_variant_get(field_variant, "$", "string"))
    if name == "eventType":
        capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
        mended = F.translate(F.trim(text), capitals, capitals.lower())
    elif isinstance(data_type, (LongType, IntegerType)):
        mended = F.when(text.rlike(r"\A-?[0-9]+\z"), text).try_cast("bigint")
    else:
        return field_variant
    return F.coalesce(mended.cast(VariantType()), field_variant)


def is_number_tag(tag: Column) -> Column:
    return (tag == INTEGER_TAG) | tag.startswith("DECIMAL") | (tag == "DOUBLE") | (tag == "FLOAT")


def fits_type(tag: Column, data_type: DataType, name: str) -> Column:
    """Whether a present, non-null JSON value has the JSON type the column needs.

    Integers must be unquoted integers, booleans true/false, text a string,
    distances any number; ``losingTeam`` may also be an array.
    """
    if isinstance(data_type, (LongType, IntegerType)):
        return tag == INTEGER_TAG
    if isinstance(data_type, BooleanType):
        return tag == BOOLEAN_TAG
    if isinstance(data_type, DecimalType):
        return is_number_tag(tag)
    if isinstance(data_type, StringType) and name == "losingTeam":
        return (tag == STRING_TAG) | tag.startswith("ARRAY")
    return tag == STRING_TAG


def typed_value(field_variant: Column, tag: Column, data_type: DataType, name: str) -> Column:
    """The field as ``data_type`` when its JSON type fits, else NULL.

    Decimals are rounded half up to the column's scale and are NULL when they
    overflow its precision. An array ``losingTeam`` is kept as compact JSON text.
    """
    fits = fits_type(tag, data_type, name)
    if isinstance(data_type, StringType) and name == "losingTeam":
        value = F.when(tag == STRING_TAG, F.try_variant_get(field_variant, "$", "string")).otherwise(
            F.to_json(field_variant)
        )
    else:
        value = F.try_variant_get(field_variant, "$", data_type.simpleString())
    return F.when(fits, value)
