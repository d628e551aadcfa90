"""The cleaned, classified rows stated in SQL, shared by the report oracles.

Each report's SQL text below is an independent statement of what the report
returns, runnable on DuckDB over the same tables; the test suite compares the
Spark plans with it. This prefix defines ``clean`` (reliable lines, NaN
measures as NULL, padded ZIP keys), ``zip_list`` (the list with its key),
``zip_consensus`` (one flag per key, NULL on conflict) and ``enriched`` (each
clean line paired with every listing of its origin ZIP).
"""

ENRICHED_ROWS_SQL = """
WITH clean AS (
  SELECT source_file, orgn_zip_5, dest_zip_5, orgn_dist_name, prodt, score,
         CASE WHEN isnan(score_plus_1) THEN NULL ELSE score_plus_1 END AS score_plus_1,
         CASE WHEN isnan(avg_days_to_delr) THEN NULL ELSE avg_days_to_delr END AS avg_days_to_delr,
         overall_moe,
         CASE WHEN regexp_full_match(orgn_zip_5, '[0-9]{1,5}') THEN lpad(orgn_zip_5, 5, '0')
              ELSE orgn_zip_5 END AS orgn_key,
         CASE WHEN regexp_full_match(dest_zip_5, '[0-9]{1,5}') THEN lpad(dest_zip_5, 5, '0')
              ELSE dest_zip_5 END AS dest_key
  FROM measurements
  WHERE orgn_zip_5 IS NOT NULL AND orgn_zip_5 <> '-1'
    AND score IS NOT NULL AND NOT isnan(score)
    AND overall_moe IS NOT NULL AND overall_moe <= 0.05
),
zip_list AS (
  SELECT CASE WHEN regexp_full_match(zip_code, '[0-9]{1,5}') THEN lpad(zip_code, 5, '0')
              ELSE zip_code END AS zip_key,
         zip_code, forhp_rural_approximation AS flag
  FROM zip_classes
),
zip_consensus AS (
  SELECT zip_key,
         CASE WHEN count(DISTINCT flag) = 1 AND count(flag) = count(*) THEN max(flag) END AS flag
  FROM zip_list GROUP BY zip_key
),
enriched AS (
  SELECT c.*, z.zip_code, z.flag AS rural_urban
  FROM clean c LEFT JOIN zip_list z ON c.orgn_key = z.zip_key
),
enriched_lanes AS (
  SELECT e.*, d.flag AS dest_class
  FROM enriched e LEFT JOIN zip_consensus d ON e.dest_key = d.zip_key
)
"""
