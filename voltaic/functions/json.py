"""JSON text as variants: whole objects, and the schema that many documents have in common."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A field's name with its colon, or a type, in the text form of a variant's schema.
_PART = re.compile(r"(?:`(?:[^`]|``)*`|[^\s<>,:`]+): |DECIMAL\(\d+,(\d+)\)|[A-Z_]+")
_TYPES = {"OBJECT": "struct", "ARRAY": "array", "BOOLEAN": "boolean", "BIGINT": "bigint", "DOUBLE": "double", "FLOAT": "double"}


def json_object(text: Column) -> Column:
    """``text`` as a variant if it is one JSON object and nothing else, otherwise null."""
    # As the first of two array elements, a document cannot have text after its end.
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]")))
    part = lambda i: F.variant_get(pair, f"$[{i}]", "variant")
    return F.when(part(1).isNotNull() & part(2).isNull() & F.schema_of_variant(part(0)).startswith("OBJECT<"), part(0))


def _spark_type(part: re.Match) -> str:
    if part[0].endswith(": "):
        return part[0]
    if part[1]:
        return "double" if int(part[1]) else "bigint"
    # Values of several kinds, and fields that are always null, are text.
    return _TYPES.get(part[0], "string")


def infer_schema(df: DataFrame, col: str) -> tuple[T.StructType, int]:
    """The schema of all JSON objects in a text column, and how many rows hold none.

    One aggregate merges the schemas where the documents are.  Fields are
    sorted by name.  Whole numbers are ``bigint``, others ``double``, and a field
    with values of different kinds is text.
    """
    documents = df.select(json_object(F.col(col)).alias("v"))
    found, invalid = documents.agg(F.schema_of_variant_agg("v"), F.count_if(F.col("v").isNull())).first()
    if not found or not found.startswith("OBJECT<"):
        return T.StructType(), invalid
    return T.DataType.fromDDL(_PART.sub(_spark_type, found)), invalid
