"""Table-style jobs: score CSV tables, SQL over them, changelogs, simple stream maps.

Score lines are headerless CSV ``id,name,score``.  Fields are split at commas
with nothing trimmed; a missing, empty or non-numeric field becomes null and the
row is kept, fields after the third are ignored and empty lines are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.text import split_dropping_trailing, strict_double, strict_int
from eventflow.operators.routing import with_route
from eventflow.session import scratch_path
from eventflow.sources.files import watch_table_files
from eventflow.sources.tables import read_table

# Score table parsed from its lines.
SCORES_SQL = """
WITH f AS (
  SELECT line_no,
         CASE WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ','), ',') END AS f
  FROM score_lines WHERE line <> '')
SELECT line_no,
       CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS id,
       nullif(f[2], '') AS name,
       CASE WHEN regexp_full_match(f[3], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(f[3] AS DOUBLE) END AS score
FROM f
"""


def parse_score_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``id int, name string, score double`` from CSV lines (empty lines skipped)."""
    f = split_dropping_trailing(F.col(line_col), ",")
    staged = lines.where(F.col(line_col) != "").withColumn("_f", f)
    return staged.withColumns({
        "id": strict_int(F.get(F.col("_f"), 0)),
        "name": F.nullif(F.get(F.col("_f"), 1), F.lit("")),
        "score": strict_double(F.get(F.col("_f"), 2)),
    }).drop("_f")


def read_score_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless score CSV files with the fixed schema, keeping rows with bad fields.

    Malformed fields become null (permissive mode) and surplus fields are ignored.
    """
    return (spark.read.schema("id INT, name STRING, score DOUBLE")
            .option("header", "false").option("mode", "PERMISSIVE").csv(path))


def score_table(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = read_table(spark, base_dir, "score_lines")
    return parse_score_lines(lines).select("line_no", "id", "name", "score")


SCORE_CSV_TABLE_SQL = SCORES_SQL


def score_csv_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The score table registered as view ``scores``: ``line_no, id, name, score``."""
    scores = score_table(spark, base_dir)
    scores.createOrReplaceTempView("scores")
    return spark.table("scores")


SCORE_SQL_SELECT_SQL = f"SELECT true AS is_add, * FROM ({SCORES_SQL})"

# The query the job runs over the registered table.
SELECT_ALL_SCORES = "select * from scores"


def score_sql_select(spark: SparkSession, base_dir: str) -> DataFrame:
    """``select * from scores`` as SQL, emitted as a retract changelog.

    The result is append-only, so every row is an addition (``is_add`` true).
    """
    score_table(spark, base_dir).createOrReplaceTempView("scores")
    result = spark.sql(SELECT_ALL_SCORES)
    return result.select(F.lit(True).alias("is_add"), *result.columns)


SCORE_STREAM_TABLE_SQL = f"""
SELECT line_no, id AS p_id, name AS p_name, score AS p_score FROM ({SCORES_SQL})
"""


def score_fields(lines: DataFrame) -> DataFrame:
    """Name the parsed fields ``p_id, p_name, p_score``; works on batch and streaming lines."""
    return parse_score_lines(lines).select(
        "line_no", F.col("id").alias("p_id"), F.col("name").alias("p_name"),
        F.col("score").alias("p_score"))


def score_stream_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """A stream of score lines turned into a table with fields ``p_id, p_name, p_score``."""
    root = scratch_path(spark, "score-table")
    fields = score_fields(watch_table_files(spark, base_dir, "score_lines"))
    (fields.writeStream.format("parquet").option("path", f"{root}/scores").option("checkpointLocation", f"{root}/progress")
     .trigger(availableNow=True).start().awaitTermination())
    return spark.read.schema(fields.schema).parquet(f"{root}/scores")


# ---------------------------------------------------------------- simple stream maps
SIDE_OUTPUT_PARITY_SQL = """
SELECT line_no, CASE WHEN line_no % 2 = 0 THEN 'main' ELSE 'side' END AS route FROM text_lines
"""


def side_output_parity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Even line numbers to route ``main``, odd ones to ``side``: ``line_no, route``.

    Use :func:`eventflow.operators.routing.route_of` or ``write_routes`` to deliver
    the two routes as separate outputs.
    """
    lines = read_table(spark, base_dir, "text_lines").select("line_no")
    return with_route(lines, F.pmod(F.col("line_no"), F.lit(2)) == 0, "main", "side")


SUFFIX_AND_EXCLUDE_SQL = """
SELECT line_no, CAST(line_no AS VARCHAR) || '***' AS value FROM text_lines
WHERE NOT contains(CAST(line_no AS VARCHAR) || '***', '1')
"""


def suffix_and_exclude(spark: SparkSession, base_dir: str, suffix: str = "***",
                       excluded: str = "1") -> DataFrame:
    """Each number as text with ``suffix``, dropping values that contain ``excluded``."""
    lines = read_table(spark, base_dir, "text_lines").select("line_no")
    value = F.concat(F.col("line_no").cast("string"), F.lit(suffix))
    return (lines.withColumn("value", value)
            .where(~F.col("value").contains(excluded)))
