"""Driver documents: raw JSON text parsed into typed, strictly checked columns.

Each document is parsed once into a ``VARIANT`` so that every field can be
checked against its JSON type: a quoted age is text, not an integer, and
gives null; a number where a name is expected gives null.  Parsing is a
JVM-side expression, so it runs in generated code on every partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import decimal_text

PEOPLE_COLUMNS = ["name", "age", "salary", "city", "state", "valid"]

_NUMBER = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def parse_people(docs: DataFrame, col: str = "doc", keep: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """One row per document: name, age, salary, city, state and ``valid``.

    ``valid`` is true when the text is one JSON object.  A field missing, JSON
    null or of the wrong JSON type is null; ``age`` must be a JSON integer and
    ``salary`` any JSON number.  Invalid documents give nulls elsewhere.  The
    columns ``keep`` of ``docs`` come first.
    """
    # As the first of two array elements, a document cannot have text after its end.
    pair = docs.select(*keep, F.try_parse_json(F.concat(F.lit("["), F.col(col), F.lit(",0]"))).alias("__pair"))
    alone = F.expr("variant_get(__pair, '$[1]') IS NOT NULL AND variant_get(__pair, '$[2]') IS NULL")
    parsed = pair.select(*keep, F.when(alone, F.expr("variant_get(__pair, '$[0]')")).alias("__v"))
    valid = F.coalesce(F.expr("schema_of_variant(__v)").startswith("OBJECT<"), F.lit(False))

    def typed(path: str, json_type: str | None, sql_type: str, pattern: str | None = None) -> Column:
        t = F.expr(f"schema_of_variant(variant_get(__v, '{path}'))")
        ok = t == json_type if pattern is None else t.rlike(pattern)
        return F.when(valid & ok, F.expr(f"try_variant_get(__v, '{path}', '{sql_type}')"))

    return parsed.select(
        *keep,
        typed("$.name", "STRING", "string").alias("name"),
        typed("$.age", "BIGINT", "bigint").alias("age"),
        typed("$.salary", None, "double", _NUMBER).alias("salary"),
        typed("$.address.city", "STRING", "string").alias("city"),
        typed("$.address.state", "STRING", "string").alias("state"),
        valid.alias("valid"))


def people_as_maps(people: DataFrame) -> DataFrame:
    """Each valid record as a map from field name to its value as text."""
    fields = F.create_map(F.lit("name"), F.col("name"),
                          F.lit("age"), F.col("age").cast("string"),
                          F.lit("salary"), decimal_text(F.col("salary")))
    return people.where("valid").select(fields.alias("fields"))


def schema_paths(schema, prefix: str = ""):
    """(path, SQL type) for every field of a schema, nested struct fields included."""
    from pyspark.sql.types import StructType
    out = []
    for f in schema.fields:
        path = prefix + f.name
        out.append((path, f.dataType.simpleString()))
        if isinstance(f.dataType, StructType):
            out.extend(schema_paths(f.dataType, path + "."))
    return out
