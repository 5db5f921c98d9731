"""JSON decoding on top of Spark's VARIANT type.

Bodies are parsed once with ``try_parse_json``; fields are then read with
``try_variant_get`` so that malformed text, missing keys and JSON nulls stay
distinguishable without a Python UDF.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Spark type names that ``schema_of_variant`` reports for JSON numbers.
_NUMBER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
_INTEGER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT)$"

_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


@contextmanager
def last_key_wins(spark: SparkSession):
    """Parse JSON objects with repeated keys, keeping the last value of each key.

    Spark fixes this choice when a ``parse_json`` expression is analysed, so the
    setting only needs to hold while the parsing DataFrame is being built; the
    session's own value is restored afterwards.
    """
    previous = spark.conf.get(_DUPLICATE_KEYS_CONF, "false")
    spark.conf.set(_DUPLICATE_KEYS_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_DUPLICATE_KEYS_CONF, previous)


def parse(text: Column | str) -> Column:
    """Text to VARIANT; NULL for NULL or malformed (including truncated) text."""
    return F.try_parse_json(text)


def json_type(v: Column) -> Column:
    """Spark type name of a VARIANT value (``OBJECT<...>``, ``ARRAY<...>``, ``STRING`` ...)."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    """True for a JSON object. Casting to an empty struct succeeds only for objects and,
    unlike ``schema_of_variant``, does not walk the whole value."""
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def is_array(v: Column) -> Column:
    """True for a JSON array."""
    return F.try_variant_get(v, "$", "array<variant>").isNotNull()


def scalar_kind(v: Column) -> Column:
    """'number', 'boolean', 'string', 'null', 'object' or 'array' from the value's JSON text.

    Meant for scalar values (e.g. map entries): the first character of a JSON
    value determines its kind.
    """
    first = F.substring(F.to_json(v), 1, 1)
    return (F.when(first.rlike("[-0-9]"), F.lit("number"))
            .when(first.isin("t", "f"), F.lit("boolean"))
            .when(first == '"', F.lit("string"))
            .when(first == "n", F.lit("null"))
            .when(first == "{", F.lit("object"))
            .when(first == "[", F.lit("array")))


def is_number(v: Column) -> Column:
    return F.coalesce(json_type(v).rlike(_NUMBER_TYPE), F.lit(False))


def is_integer(v: Column) -> Column:
    return F.coalesce(json_type(v).rlike(_INTEGER_TYPE), F.lit(False))


def is_boolean(v: Column) -> Column:
    return F.coalesce(json_type(v) == "BOOLEAN", F.lit(False))


def get(v: Column, path: str, type_: str | None = None) -> Column:
    """Value at ``path``; SQL NULL when the key is absent, JSON null stays a VARIANT null."""
    return F.try_variant_get(v, path, type_ or "variant")


def text(v: Column) -> Column:
    """A scalar as text exactly as written for strings; NULL for absent or JSON null."""
    return F.when(~F.is_variant_null(v), F.try_variant_get(v, "$", "string"))


def text_or_empty(v: Column) -> Column:
    """Like :func:`text`, but an absent key (SQL NULL) reads as ``''``; JSON null stays NULL."""
    return F.when(v.isNull(), F.lit("")).otherwise(text(v))


def exact_number(v: Column, scale: int, number: Column | None = None) -> Column:
    """A JSON number as written, rounded half-up to ``scale`` places, as decimal(38, scale).

    Non-numbers give NULL. Numbers too wide for 38 digits give NULL here; use
    :func:`approx_number` to test their magnitude.
    """
    wide = F.try_variant_get(v, "$", "decimal(38,18)")
    fallback = F.try_variant_get(v, "$", f"decimal(38,{scale})")
    value = F.coalesce(F.round(wide, scale), fallback)
    return F.when(is_number(v) if number is None else number, value.cast(f"decimal(38,{scale})"))


def approx_number(v: Column, number: Column | None = None) -> Column:
    """A JSON number as a double (NULL for non-numbers)."""
    return F.when(is_number(v) if number is None else number, F.try_variant_get(v, "$", "double"))
