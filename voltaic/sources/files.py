"""File sources and sinks: Parquet, JSON, CSV, delimited text, LIBSVM.

Thin by design: Spark's readers already push filters and column selections
into the scan.  What this module adds is the few conventions the fleet jobs
rely on (fail-if-present writes, ``key=value`` folders, SQL on a file path).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.json import infer_schema
from ..functions.text import strip_space


def write_parquet(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write Parquet; ``mode="error"`` fails when ``path`` exists, ``"overwrite"`` replaces it."""
    df.write.mode(mode).parquet(path)


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], mode: str = "error") -> None:
    """Write one ``key=value`` folder per distinct value of ``by``.

    Rows are first brought together by folder.  Files are sized by their data:
    a small folder gets one, a large one as many as it needs.
    """
    df.hint("rebalance", *by).write.mode(mode).partitionBy(*by).parquet(path)


def write_single_file(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write exactly one part file.  Opt-in only: it funnels all rows through one task."""
    df.repartition(1).write.mode(mode).parquet(path)


def read_merged(spark: SparkSession, root: str) -> DataFrame:
    """Read Parquet folders with differing schemas as one table.

    Absent columns are null; ``key=value`` folder names become columns.
    """
    return spark.read.option("mergeSchema", "true").parquet(root)


def sql_on_path(spark: SparkSession, query_template: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Run SQL that names a file directly; ``{table}`` in the template marks where."""
    relation = f"{fmt}.`{path}`"
    return spark.sql(query_template.format(table=relation))


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read JSON lines, inferring the schema unless one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def parse_json_strings(df: DataFrame, col: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Parse a column of JSON text into a struct column ``parsed``.

    Without ``schema``, the schemas of all documents are merged, so a field that
    only one of them has is kept; invalid documents give a null-filled struct.
    """
    if schema is None:
        schema, _ = infer_schema(df, col)
    return df.withColumn("parsed", F.from_json(F.col(col), schema))


#: Every field is quoted and quotes are doubled, so any text comes back as it was; U+0001 alone stands for null.
CSV_FORMAT = {"header": True, "quoteAll": True, "escape": '"', "nullValue": "\x01", "lineSep": "\n",
              "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write CSV with a header, from which ``read_csv`` restores every value exactly."""
    df.write.mode(mode).options(**CSV_FORMAT).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read what ``write_csv`` wrote.  Texts may hold line breaks, so a file is read by one task."""
    return spark.read.schema(schema).options(**CSV_FORMAT, multiLine=True).csv(path)


def read_delimited(spark: SparkSession, path: str, names: Sequence[str],
                   types: Sequence[str] | None = None, sep: str = ",", rest: str | None = None) -> DataFrame:
    """Split text lines into trimmed fields named ``names``, cast to ``types``.

    Without ``types`` every field is a nullable string.  A field that does not
    cast is null.  Further fields go into an array named ``rest``, if given.
    """
    lines = spark.read.text(path)
    parts = F.split(F.col("value"), sep, -1)
    cols = []
    for i, name in enumerate(names):
        field = strip_space(F.get(parts, i))
        if types is not None and types[i] != "string":
            field = field.try_cast(types[i])
        cols.append(field.alias(name))
    if rest:
        cols.append(F.slice(parts, len(names) + 1, F.greatest(F.size(parts) - len(names), F.lit(0))).alias(rest))
    return lines.select(*cols)


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """Read LIBSVM text (1-based indices) into ``label`` and a sparse ``features`` vector."""
    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", str(num_features))
    return reader.load(path)


def convert_format(spark: SparkSession, src: str, fmt: str, cols: Sequence[str], dst: str,
                   mode: str = "error") -> DataFrame:
    """Load ``src`` in ``fmt`` (json, parquet, csv...), keep ``cols``, save as Parquet at ``dst``."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    reader.load(src).select(*cols).write.mode(mode).parquet(dst)
    return spark.read.parquet(dst)


def sql_with_views(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Register each keyword argument as a temporary view of that name, then run ``query``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def share_global_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a global view and read it back from a new session of the application.

    Global views live in the ``global_temp`` database and are visible to
    every session until the application stops.
    """
    df.createOrReplaceGlobalTempView(name)
    return df.sparkSession.newSession().table(f"global_temp.{name}")


def describe_schema(df: DataFrame) -> DataFrame:
    """List a table's columns: 1-based position, name, SQL type, nullability.

    Built from the schema alone, so no data is read.
    """
    spark = df.sparkSession
    rows = [(i + 1, f.name, f.dataType.simpleString(), bool(f.nullable))
            for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, name string, type string, nullable boolean")
