"""JSON-lines records held one per row in a text column.

Malformed lines (empty, truncated, not an object, or a value that does not fit
its declared type) are set aside with their key instead of failing the job.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, DataType, DecimalType, DoubleType, FloatType, NullType, StringType, StructField, StructType, VariantType

CORRUPT = "_corrupt_record"


def with_corrupt_field(schema: StructType) -> StructType:
    return StructType([f for f in schema.fields if f.name != CORRUPT] + [StructField(CORRUPT, StringType())])


def parsed_array(text: Column) -> Column:
    """A text in brackets as one parsed value, or null if it is no JSON.

    A text that is exactly one JSON object gives an array with that one element;
    parsed alone, it could be followed by others.  A text in which an object
    repeats a key has no one meaning, and counts as broken.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))


def is_one_object(elements: Column) -> Column:
    """Whether a parsed array holds one JSON object and nothing else."""
    first, second = (F.try_variant_get(elements, f"$[{i}]", "variant") for i in (0, 1))
    return F.coalesce(F.schema_of_variant(first).startswith("OBJECT") & second.isNull(), F.lit(False))


def parse_lines(lines: DataFrame, key: str, text: str, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """Parse each text as one JSON object under ``schema``.

    Returns ``(records, rejects)``: records carry the key and the schema's
    fields; rejects carry the key and the raw text of malformed lines.
    """
    full = with_corrupt_field(schema)
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
    # Numbered, as names that differ in case only could not be told apart below.
    places = StructType([StructField(f"_{i}", f.dataType) for i, f in enumerate(full.fields)])
    parsed = lines.select(F.col(key), F.col(text), is_one_object(parsed_array(F.col(text))).alias("_whole"), F.from_json(F.col(text), full, options).cast(places).alias("_j"))
    bad = ~F.col("_whole") | F.col("_j").isNull() | F.col(f"_j._{len(schema.fields)}").isNotNull()
    records = parsed.where(~bad).select(key, *[F.col(f"_j._{i}").alias(f.name) for i, f in enumerate(schema.fields)])
    rejects = parsed.where(bad).select(key, F.col(text).alias("raw"))
    return records, rejects


def infer_schema(lines: DataFrame, text: str) -> StructType:
    """The keys of all whole JSON objects with their types, sorted by name; keys that differ in case are two.

    One aggregate merges the types.  Integers are bigint and other numbers double; a key
    with values of several kinds, or only nulls, is text.
    """
    elements = lines.select(F.inline(F.array(F.struct(parsed_array(F.col(text)).alias("v")))))
    objects = elements.where(is_one_object(F.col("v"))).select(F.try_variant_get("v", "$[0]", "variant").alias("v"))
    merged = objects.agg(F.schema_of_variant_agg("v")).first()[0]
    if not merged.startswith("OBJECT<"):
        return StructType([])
    found = DataType.fromDDL(re.sub(r"`(?:[^`]|``)*`|OBJECT<", lambda m: "STRUCT<" if m[0] == "OBJECT<" else m[0], merged))
    return _plain_type(found)


def _plain_type(kind: DataType) -> DataType:
    if isinstance(kind, StructType):
        return StructType([StructField(f.name, _plain_type(f.dataType)) for f in sorted(kind.fields, key=lambda f: f.name)])
    if isinstance(kind, ArrayType):
        return ArrayType(_plain_type(kind.elementType))
    if isinstance(kind, (DecimalType, FloatType)):
        return DoubleType()
    return StringType() if isinstance(kind, (NullType, VariantType)) else kind
