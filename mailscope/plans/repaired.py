"""District figures after mending the spelling of ZIP codes, district names and rural flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailscope.functions.spellings import mended_flag, mended_text, mended_zip
from mailscope.operators.aggregates import measure_state, rollup_state, state_mean
from mailscope.operators.classify import KEY, zip_key_stats
from mailscope.operators.quality import has_score, known_origin, within_margin
from mailscope.session import new_run_dir
from mailscope.sources.extracts import normalize_lines
from mailscope.sources.tables import TableSet

FLAG = "forhp_rural_approximation"


def repaired_figures(lines: DataFrame, zips: DataFrame) -> DataFrame:
    """Records, mean score and mean days per district and class, whatever their spelling.

    Names equal in lower case are one district, shown as most of its lines
    spell it. A ZIP has a class if all its listings agree on one, and never
    multiplies lines. Lines are summed per spelling first, so each spelling is
    mended once and the rest works on groups.
    """
    listed = zips.select(mended_zip("zip_code").alias("zip_code"), mended_flag(FLAG).alias(FLAG))
    classes = zip_key_stats(listed).select(F.col(KEY).alias("orgn_zip_5"), F.col("consensus_flag").alias("rural_urban"))
    spelled = measure_state(normalize_lines(lines.where(has_score() & within_margin())), ["orgn_zip_5", "orgn_dist_name"])
    mended = spelled.withColumns({"orgn_zip_5": mended_zip("orgn_zip_5"), "name": mended_text("orgn_dist_name")})
    named = rollup_state(mended.where(known_origin()).join(classes, "orgn_zip_5", "left"), ["name", "rural_urban"])

    together = F.lower("name")
    frequent = F.struct(-F.sum("records").over(Window.partitionBy("name")), F.col("name").alias("district"))
    ranked = named.withColumn("_rank", frequent)
    shown = ranked.withColumn("district", F.min("_rank").over(Window.partitionBy(together))["district"])
    return rollup_state(shown, ["district", "rural_urban"]).select(
        "district", "rural_urban", "records", state_mean("score").alias("avg_score"),
        state_mean("avg_days_to_delr").alias("avg_days"))


def mended_spellings(lines: DataFrame, zips: DataFrame, districts: DataFrame) -> DataFrame:
    """Every text that mending changes: ``column, spelling, mended, records``, over all rows of both tables.

    ``districts`` holds each district's shown name in ``district``.
    """
    text = ["orgn_zip_5", "dest_zip_5", "orgn_dist_name", "prodt"]

    def spellings(rows: DataFrame, columns: list[str]) -> DataFrame:
        cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("spelling")) for c in columns]))
        return rows.select(cells.alias("cell")).select("cell.*").groupBy("column", "spelling").agg(F.count(F.lit(1)).alias("records"))

    found = spellings(lines, text).unionByName(spellings(zips, ["zip_code", FLAG]))
    shown = districts.where("district IS NOT NULL").select(
        F.lit("orgn_dist_name").alias("column"), F.lower("district").alias("_name"), "district").distinct()
    named = found.withColumn("_name", F.lower(mended_text("spelling"))).join(shown, ["column", "_name"], "left")
    mended = (
        F.when(F.col("column").isin("orgn_zip_5", "dest_zip_5", "zip_code"), mended_zip("spelling"))
        .when(F.col("column") == FLAG, mended_flag("spelling"))
        .otherwise(F.coalesce("district", mended_text("spelling")))
    )
    return named.select("column", "spelling", mended.alias("mended"), "records").where(
        ~F.col("spelling").eqNullSafe(F.col("mended")))


def repaired_analysis(lines: DataFrame, zips: DataFrame, out: str) -> DataFrame:
    """Write the repaired figures and the list of mended spellings below ``out``, a new folder; return the figures."""
    repaired_figures(lines, zips).write.parquet(f"{out}/figures")
    figures = lines.sparkSession.read.parquet(f"{out}/figures")
    mended_spellings(lines, zips, figures).write.parquet(f"{out}/mended_spellings")
    return figures


REPAIRED_FIGURES_SQL = r"""
WITH blanks AS (SELECT ' ' || chr(160) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) AS b),
listed AS (
  SELECT regexp_replace(trim(zip_code, b), '^(\d{5})-\d{4}$', '\1') AS zip, lower(trim(forhp_rural_approximation, b)) AS flag
  FROM zip_classes, blanks
),
classes AS (
  SELECT CASE WHEN regexp_full_match(zip, '\d{1,5}') THEN lpad(zip, 5, '0') ELSE zip END AS zip,
         CASE WHEN bool_and(coalesce(flag = 'yes', false)) THEN 'Yes'
              WHEN bool_and(coalesce(flag = 'no', false)) THEN 'No' END AS rural_urban
  FROM listed GROUP BY 1
),
trimmed AS (
  SELECT regexp_replace(trim(orgn_zip_5, b), '^(\d{5})-\d{4}$', '\1') AS zip, nullif(trim(orgn_dist_name, b), '') AS name,
         score, CASE WHEN NOT isnan(avg_days_to_delr) THEN avg_days_to_delr END AS days
  FROM measurements, blanks WHERE NOT isnan(score) AND overall_moe <= 0.05
),
kept AS (
  SELECT t.name, t.score, t.days, c.rural_urban
  FROM trimmed t LEFT JOIN classes c
    ON c.zip = CASE WHEN regexp_full_match(t.zip, '\d{1,5}') THEN lpad(t.zip, 5, '0') ELSE t.zip END
  WHERE t.zip NOT IN ('', '-1')
),
names AS (
  SELECT lower(name) AS folded, name FROM kept GROUP BY name
  QUALIFY row_number() OVER (PARTITION BY lower(name) ORDER BY count(*) DESC, name) = 1
)
SELECT n.name AS district, k.rural_urban, count(*) AS records, avg(k.score) AS avg_score, avg(k.days) AS avg_days
FROM kept k LEFT JOIN names n ON n.folded = lower(k.name)
GROUP BY n.name, k.rural_urban
"""


def repaired_analysis_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    t = TableSet(spark, folder)
    return repaired_analysis(t.measurements, t.zip_classes, new_run_dir(spark, "repaired"))
