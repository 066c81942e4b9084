"""File, SQL, document and profiling jobs on the fleet tables.

Query functions take ``(spark, tables_dir)``; anything they write goes to a
fresh folder below the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json import infer_schema
from ..functions.text import parse_decimal, parse_integer, space_tokens, strip_space
from ..functions.time import utc_date, utc_month
from ..operators import aggregates, profile, reshape
from ..operators.telemetry import WIDE_SIGNALS
from ..session import materialise, read_table, run_folder, table_path
from ..sources import files
from ..sources.people import parse_people, people_as_maps as _as_maps, schema_paths

# ---------------------------------------------------------------- schema, SQL, folders


def describe_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of the long telemetry table: position, name, SQL type, nullability."""
    return files.describe_schema(read_table(spark, tables_dir, "signal_readings"))


SIGNAL_COUNTS_ON_PATH = "SELECT SignalName, count(*) AS n FROM {table} GROUP BY SignalName"


def sql_on_parquet_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per signal name, by SQL that names the Parquet file itself."""
    return files.sql_on_path(spark, SIGNAL_COUNTS_ON_PATH, table_path(tables_dir, "signal_readings"))


def partitioned_roundtrip(spark: SparkSession, source: DataFrame, root: str) -> DataFrame:
    """Write readings into one ``day=YYYY-MM-DD`` folder per UTC date, then read the root.

    Partition discovery recovers ``day`` as a date, so a filter on it only
    opens the matching folders.
    """
    dated = source.withColumn("day", utc_date(F.col("CurrentTime")))
    files.write_partitioned(dated, root, ["day"])
    return spark.read.parquet(root)


def partitioned_signals_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long readings written per day and read back with the day column."""
    root = f"{run_folder(spark, 'partitioned_signals')}/by_day"
    return partitioned_roundtrip(spark, read_table(spark, tables_dir, "signal_readings"), root)


def merged_schema_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month folders written with differing column sets, read back as one table.

    March gets (SystemNo, CurrentTime, BMS_SOC); other months also carry
    Motor_Temperature, which the merged read fills with null for March.
    """
    root = f"{run_folder(spark, 'merged_schema')}/by_month"
    samples = read_table(spark, tables_dir, "vehicle_samples") \
        .withColumn("month", utc_month(F.col("CurrentTime")))
    narrow = ["SystemNo", "CurrentTime", "BMS_SOC"]
    files.write_partitioned(samples.where("month = 3").select(*narrow, "month"), root, ["month"])
    files.write_partitioned(samples.where("month <> 3").select(*narrow, "Motor_Temperature", "month"),
                            root, ["month"], mode="append")
    # With the full schema given, a column that no folder has is null as well.
    full = samples.select(*narrow, "Motor_Temperature", F.col("month").cast("int")).schema
    merged = spark.read.schema(full).parquet(root)
    return merged.select(*narrow, "Motor_Temperature", F.col("month").cast("int").alias("month"))


# ---------------------------------------------------------------- driver documents


def _people(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_people(read_table(spark, tables_dir, "person_docs"))


def people_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every driver document as typed columns plus a validity flag."""
    return _people(spark, tables_dir)


def adults_over_21(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names and ages of drivers older than 21, read from a view that all sessions of the application share."""
    return files.share_global_view(_people(spark, tables_dir), "drivers").where("age > 21").select("name", "age")


def teenagers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names and ages of drivers aged 13 to 19, by SQL over a temporary view."""
    _people(spark, tables_dir).createOrReplaceTempView("people")
    return spark.sql("SELECT name, age FROM people WHERE age BETWEEN 13 AND 19")


def age_group_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents per age; missing and unreadable ages form one null group."""
    return _people(spark, tables_dir).groupBy("age").agg(F.count(F.lit(1)).alias("n"))


def city_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid documents per (city, state) of the nested address."""
    return _people(spark, tables_dir).where("valid").groupBy("city", "state") \
        .agg(F.count(F.lit(1)).alias("n"))


def people_as_maps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid record as a name-to-text map of name, age and salary."""
    return _as_maps(_people(spark, tables_dir))


def json_to_parquet_job(spark: SparkSession, docs_path: str, output_path: str,
                        overwrite: bool = False) -> DataFrame:
    """Parse driver JSON, keep name and age of valid documents, save as Parquet.

    Fails when ``output_path`` exists unless ``overwrite`` is asked.
    """
    people = parse_people(spark.read.parquet(docs_path)).where("valid").select("name", "age")
    files.write_parquet(people, output_path, mode="overwrite" if overwrite else "error")
    return spark.read.parquet(output_path)


def json_to_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names and ages of valid driver documents, written and read back."""
    out = f"{run_folder(spark, 'json_to_parquet')}/people"
    return json_to_parquet_job(spark, table_path(tables_dir, "person_docs"), out)


def people_inferred_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field paths and types of the driver documents, merged over all of them.

    Nested struct fields are listed under their dotted path.  A
    ``_corrupt_record`` field appears when some document is not a JSON object.
    """
    schema, invalid = infer_schema(read_table(spark, tables_dir, "person_docs"), "doc")
    fields = schema_paths(schema)
    if invalid:
        fields = sorted([*fields, ("_corrupt_record", "string")])
    return spark.createDataFrame(fields, "path string, type string")


def mean_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean salary through a named SQL aggregate, skipping missing salaries.

    Built-in ``sum``/``count`` reduce each hash bucket of the table with
    map-side combining.  The registered aggregate then merges at most 256
    buffers, so no task ever holds the whole column.
    """
    mean, count = aggregates.register_mean_of_partials(spark)
    _people(spark, tables_dir).createOrReplaceTempView("people")
    return spark.sql(f"""
        SELECT {mean}(partial_sum, partial_count) AS mean_salary,
               {count}(partial_count) AS n
        FROM (SELECT sum(salary) AS partial_sum, count(salary) AS partial_count
              FROM people GROUP BY pmod(xxhash64(name, age, salary, city, state), 256)
              UNION ALL SELECT 0D, 0L)""")


def _salary_buffers(pdf):
    s = pdf["salary"]
    return pdf.head(1)[["state"]].assign(total=float(s.sum()), n=int(s.count()))


def _salary_merge(pdf):
    return pdf.head(1)[["state"]].assign(total=float(pdf["total"].sum()), n=int(pdf["n"].sum()))


def _salary_mean(pdf):
    n = int(pdf["n"].sum())
    mean = float(pdf["total"].sum() / n) if n else None
    return pdf.head(1)[["state"]].assign(mean_salary=mean, n=n)


def mean_salary_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean salary per address state by a two-phase aggregate over whole records."""
    valid = _people(spark, tables_dir).where("valid").select("state", "salary")
    return aggregates.mergeable_aggregate(
        valid, ["state"], "state string, total double, n long", _salary_buffers, _salary_merge,
        _salary_mean, "state string, mean_salary double, n long")


# ---------------------------------------------------------------- ratings


def parse_ratings(lines: DataFrame, col: str = "line") -> DataFrame:
    """Split ``user::item::rating::epoch`` lines; add ``valid`` and keep the text.

    A line is valid with exactly four fields where, after trimming white
    space, user and item are 32-bit integers, rating a decimal number and the
    time an integer.
    """
    parts = F.split(F.col(col), "::", -1)
    field = [strip_space(F.get(parts, i)) for i in range(4)]
    user, item = parse_integer(field[0], "int"), parse_integer(field[1], "int")
    rating = parse_decimal(field[2]).cast("float")
    rated = parse_integer(field[3], "bigint")
    valid = (F.size(parts) == 4) & user.isNotNull() & item.isNotNull() & rating.isNotNull() \
        & rated.isNotNull()
    return lines.select(user.alias("user_id"), item.alias("item_id"), rating.alias("rating"),
                        rated.alias("rated_at"), F.col(col).alias("line"),
                        F.coalesce(valid, F.lit(False)).alias("valid"))


def ratings_parse_job(spark: SparkSession, lines_path: str, output_root: str) -> DataFrame:
    """Parse rating lines; valid rows and quarantined lines are written in one pass.

    One write partitioned by outcome puts parsed rows under
    ``outcome=parsed`` and the raw text of rejected lines under
    ``outcome=quarantined``.  The quarantined count is printed, and the
    parsed rows are returned.
    """
    parsed = parse_ratings(spark.read.parquet(lines_path))
    outcome = F.when(F.col("valid"), F.lit("parsed")).otherwise(F.lit("quarantined"))
    files.write_partitioned(parsed.withColumn("outcome", outcome).drop("valid"), output_root,
                            ["outcome"])
    table = spark.read.parquet(output_root)
    quarantined = table.where(F.col("outcome") == "quarantined").count()
    print(f"quarantined rating lines: {quarantined}")
    return table.where(F.col("outcome") == "parsed") \
                .select("user_id", "item_id", "rating", "rated_at")


def ratings_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed ratings from the raw rating lines, malformed lines quarantined."""
    out = f"{run_folder(spark, 'ratings_parse')}/ratings"
    return ratings_parse_job(spark, table_path(tables_dir, "rating_lines"), out)


def sets_liked_together(ratings: DataFrame, least: float = 4.0, share: float = 0.1) -> DataFrame:
    """Sets of two or more items that at least a ``share`` of the users like as a whole.

    A user likes an item if the latest rating of it, ties going to the higher
    one, is at least ``least``.  Users who like nothing do not count.  Returns
    ``items`` (ascending), ``freq``, and ``lift``: how much more often the set is
    liked than if its items were liked independently.
    """
    latest = ratings.groupBy("user_id", "item_id").agg(F.max(F.struct("rated_at", "rating")).alias("last"))
    baskets = materialise(latest.where(F.col("last.rating") >= least).groupBy("user_id").agg(F.collect_list("item_id").alias("items")))
    users = baskets.count()
    if not users:
        return baskets.select("items", F.lit(0).cast("long").alias("freq"), F.lit(0.0).alias("lift"))
    # A shade below the share, so that rounding never drops a set right at it.
    mined = FPGrowth(itemsCol="items", minSupport=share * (1 - 1e-9)).fit(baskets).freqItemsets
    sets = materialise(mined.select(F.array_sort("items").alias("items"), "freq"))
    single = sets.where("size(items) = 1").select(F.col("items")[0].alias("item"), (F.col("freq") / users).alias("liked"))
    return sets.where("size(items) > 1").withColumn("item", F.explode("items")).join(single, on="item") \
        .groupBy("items", "freq").agg((F.col("freq") / users / F.product("liked")).alias("lift"))


def items_liked_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of items that at least a tenth of the users like together."""
    return sets_liked_together(parse_ratings(read_table(spark, tables_dir, "rating_lines")).where("valid"))


# ---------------------------------------------------------------- profiles and reshaping


def profile_soc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extremes and moments of battery state of charge over all samples."""
    return profile.profile_column(read_table(spark, tables_dir, "vehicle_samples"), "BMS_SOC")


def profile_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The column profile of every double and string column, in one scan."""
    return profile.profile_table(read_table(spark, tables_dir, "vehicle_samples"))


def monthly_summary(samples: DataFrame) -> DataFrame:
    """Per UTC month, such as ``2024-03``: sample count and the mean of every wide signal."""
    return samples.groupBy(F.substring(utc_date(F.col("CurrentTime")).cast("string"), 1, 7).alias("month")).agg(
        F.count(F.lit(1)).cast("double").alias("samples"),
        *[F.avg(s).alias(s) for s in WIDE_SIGNALS])


def transpose_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly fleet summary transposed: one column per month, one row per measure."""
    summary = monthly_summary(read_table(spark, tables_dir, "vehicle_samples"))
    return reshape.transpose(summary, "month", label="vals")


# ---------------------------------------------------------------- itemsets and words


def association_rules(itemsets: DataFrame, min_confidence: float = 0.8) -> DataFrame:
    """Rules ``S - {y} => y`` from given frequent itemsets.

    A set is the sorted distinct items of a row; a set listed twice keeps its
    larger frequency.  A rule is kept when freq(S) / freq(S - {y}) reaches
    ``min_confidence`` and the antecedent is itself listed.
    """
    sets = itemsets.select(F.array_sort(F.array_distinct("items")).alias("items"), "freq") \
                   .groupBy("items").agg(F.max("freq").alias("freq"))
    rules = sets.where(F.size("items") >= 2) \
                .select("items", "freq", F.explode("items").alias("consequent")) \
                .select(F.array_remove("items", F.col("consequent")).alias("antecedent"),
                        "consequent", F.col("freq").alias("set_freq"))
    support = sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("ante_freq"))
    joined = rules.join(support, on="antecedent", how="inner")
    confidence = F.col("set_freq") / F.col("ante_freq")
    return joined.select("antecedent", "consequent", confidence.alias("confidence")) \
                 .where(F.col("confidence") >= min_confidence)


def fault_association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules with confidence of at least 0.8 from the fault-code itemsets."""
    return association_rules(read_table(spark, tables_dir, "fault_itemsets"))


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): re-captured records count once."""
    return messages.dropDuplicates(["topic", "partition", "offset"])


def word_counts(lines: DataFrame, col: str = "value") -> DataFrame:
    """Occurrences of every space-separated token; map-side combining absorbs hot words."""
    return lines.select(F.explode(space_tokens(F.col(col))).alias("word")) \
                .groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def batch_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts over the whole message log, each captured record once."""
    return word_counts(distinct_messages(read_table(spark, tables_dir, "stream_messages")))
