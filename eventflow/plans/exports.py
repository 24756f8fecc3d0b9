"""Camera export files: load them into a traffic table by day and report on each city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.functions.text import exact_time_ms, split_dropping_trailing
from eventflow.operators.lookups import lookup
from eventflow.plans.traffic import EXPORT_HEADER_FIELD, SPEEDING_KMH, UNREAD_PLATE


def read_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name, line_no, line`` of all text files below ``folder``; lines end at ``\\n`` only.

    The file name is taken from a folder ``file_name=...`` where there is one.  Large files are read in
    several splits.  Lines are numbered from their place in the split and the sizes of the splits before.
    """
    text = spark.read.text(folder, lineSep="\n")
    if "file_name" in text.columns:
        # Names that look like numbers would lose their leading zeros.
        text = spark.read.schema("value string, file_name string").text(folder, lineSep="\n")
    name = F.col("file_name") if "file_name" in text.columns else F.col("_metadata.file_name")
    lines = text.select(name.cast("string").alias("file_name"), F.col("value").alias("line"),
                        F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_start"),
                        F.monotonically_increasing_id().alias("_id"))
    before = Window.partitionBy("_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = (lines.groupBy("_path", "_start").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"))
              .withColumn("_before", F.coalesce(F.sum("_lines").over(before), F.lit(0))))
    return lines.join(splits, ["_path", "_start"]).select(
        "file_name", (F.col("_before") + F.col("_id") - F.col("_first") + 1).alias("line_no"), "line")


def parse_exports(lines: DataFrame) -> DataFrame:
    """Add ``car_pass`` (null for a rejected line) to export lines; empty lines and headers are left out.

    A usable line has eight fields or more, a valid time in field 4 and a speed of up to nine digits in field 6.
    """
    raw = split_dropping_trailing(F.regexp_replace("line", r"\r\z", ""), ",")
    staged = (lines.withColumn("_raw", raw)
              .where(~F.col("line").isin("", "\r") & ~F.get("_raw", F.lit(0)).eqNullSafe(F.lit(EXPORT_HEADER_FIELD)))
              .withColumn("_f", F.transform("_raw", lambda x: F.replace(x, F.lit("'"), F.lit("")))))
    field = lambda i: F.get("_f", F.lit(i))
    time, speed = exact_time_ms(field(4)), F.trim(field(6))
    usable = (F.size("_f") >= 8) & time.isNotNull() & speed.rlike(r"^[0-9]{1,9}\z")
    car_pass = F.struct(field(0).alias("monitor_id"), field(2).alias("car_id"), time.alias("t"),
                        speed.try_cast("long").alias("speed"), field(7).alias("city_id"))
    return staged.withColumn("car_pass", F.when(usable, car_pass)).drop("_raw", "_f")


def load_exports(lines: DataFrame, folder: str) -> tuple[str, str]:
    """Write usable passes to ``<folder>/passes``, partitioned by day, and the other lines to ``<folder>/rejected``.

    Returns both paths.  Each (file_name, line_no) should come once.
    """
    parsed = parse_exports(lines)
    day = F.date_from_unix_date(F.floor(F.col("t") / 86_400_000).cast("int"))
    usable = parsed.where("car_pass is not null").select("car_pass.*").withColumn("day", day)
    # Rebalancing keeps files per day large and splits a busy day over several tasks.
    usable.hint("rebalance", "day").write.partitionBy("day").parquet(f"{folder}/passes")
    parsed.where("car_pass is null").select("file_name", "line_no", "line").write.parquet(f"{folder}/rejected")
    return f"{folder}/passes", f"{folder}/rejected"


def daily_city_report(passes: DataFrame, cities: DataFrame) -> DataFrame:
    """Passes, vehicles and speeds per city and day, with the name from ``cities`` (city_id, city)."""
    daily = passes.groupBy("city_id", "day").agg(
        F.count(F.lit(1)).alias("passes"),
        F.count_distinct(F.when(F.col("car_id") != UNREAD_PLATE, F.col("car_id"))).alias("vehicles"),
        F.count_if(F.col("speed") > SPEEDING_KMH).alias("speeding"), F.avg("speed").alias("avg_speed"))
    return lookup(daily, cities, "city_id", "city").select(
        "city_id", "day", "city", "passes", "vehicles", "speeding", "avg_speed")
