"""Column names, schemas and fixed values shared by every job.

Values here are fixed by the format of the measurement extracts, the ZIP
list and the dashboard's labels, so they are stated once, in plain text.
"""

from __future__ import annotations

# Columns of an extract file's header line, in file order.
EXTRACT_HEADER = (
    "orgn_zip_5",
    "dest_zip_5",
    "orgn_dist_name",
    "prodt",
    "score",
    "score_plus_1",
    "avg_days_to_delr",
    "overall_moe",
)

# Numeric columns of an extract; everything else is read as a string.
MEASURE_COLUMNS = ("score", "score_plus_1", "avg_days_to_delr", "overall_moe")

# A measurement line: the file it came from, then the header columns.
LINE_COLUMNS = ("source_file",) + EXTRACT_HEADER

# The enriched table: a line plus the matched ZIP list entry.
ENRICHED_COLUMNS = LINE_COLUMNS + ("zip_code", "rural_urban")

ZIP_LIST_COLUMNS = ("zip_code", "forhp_rural_approximation")

CLASS_SUMMARY_SCHEMA = (
    "rural_urban string, total_records bigint, avg_score double, "
    "avg_days double, avg_score_plus_1 double"
)
DISTRICT_SUMMARY_SCHEMA = (
    "orgn_dist_name string, rural_urban string, records bigint, "
    "avg_score double, avg_days double"
)
PRODUCT_SUMMARY_SCHEMA = "prodt string, rural_urban string, records bigint, avg_score double"
LISTING_SCHEMA = "path string, size_bytes bigint, modified_at timestamp"
LEDGER_SCHEMA = "entry_no bigint, path string"

# Rural/urban flag values as the ZIP list writes them.
RURAL = "Yes"
URBAN = "No"

# Display labels used by the dashboard.
RURAL_LABEL = "Rural"
URBAN_LABEL = "Urban"
SENDING_LABEL = "Sending (Origin)"
RECEIVING_LABEL = "Receiving (Destination)"
RURAL_HIGHER = "Rural higher"
URBAN_HIGHER = "Urban higher"

# Quality rules: origin ZIP sentinel for "unknown" and the largest margin of
# error a measurement may carry and still count.
SENTINEL_ZIP = "-1"
MAX_MOE = 0.05

# On-time target, in percent.
TARGET_PCT = 89.0

# Product names are shortened to these many characters for display and
# for de-duplicating near-identical product variants.
SHORT_NAME_CHARS = 45
DEDUPE_PREFIX_CHARS = 50
