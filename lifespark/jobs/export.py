"""Text export jobs."""

from pyspark.sql import DataFrame, SparkSession

from lifespark.functions.delimiters import delimiter_code
from lifespark.session import work_path
from lifespark.sinks.text import export_text
from lifespark.sources import tables as tb


def export_profiles_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player profiles, nested columns included, written with the default
    tab delimiter; returns the bytes of each line."""
    profiles = tb.read_table(spark, data_dir, tb.PLAYER_PROFILES)
    return export_text(profiles, work_path(spark, "profiles_text"), None)


def parse_delimiter_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delimiter argument decoded to its byte, or marked invalid."""
    specs = tb.read_table(spark, data_dir, tb.DELIMITER_SPECS)
    code = delimiter_code("spec")
    return specs.select("spec_id", code.alias("delimiter"), code.isNotNull().alias("valid"))


PARSE_DELIMITER_SPECS_SQL = """
WITH v AS (
  SELECT spec_id,
    CASE WHEN spec IS NULL THEN 9
         WHEN length(spec) = 1 THEN unicode(spec)
         WHEN spec = '\\t' THEN 9
         WHEN regexp_full_match(spec, '\\\\x[0-9A-Fa-f]+') THEN
              TRY_CAST(('0x' || substr(spec, 3)) AS HUGEINT)
         WHEN regexp_full_match(spec, '\\\\u[0-9]+') THEN TRY_CAST(substr(spec, 3) AS HUGEINT) END AS v
  FROM delimiter_specs)
SELECT spec_id, CASE WHEN v <= 127 THEN CAST(v AS INTEGER) END AS delimiter, coalesce(v <= 127, false) AS valid FROM v
"""
