"""DataFrame-to-DataFrame building blocks of every job."""

from mailscope.operators.aggregates import (
    class_summary,
    class_summary_from_state,
    district_summary,
    district_summary_from_state,
    measure_state,
    product_summary,
    product_summary_from_state,
    rollup_state,
    rural_district_summary,
    summarize,
)
from mailscope.operators.classify import (
    classify_destination,
    classify_origin,
    enrich,
    lookup_join,
    with_key_stats,
    zip_dimension,
    zip_key_stats,
)
from mailscope.operators.filesets import extract_files, line_counts, ordered_backlog, unseen_files
from mailscope.operators.merge import merge_exact, merge_pairwise, replay_pairwise
from mailscope.operators.quality import (
    drop_impossible_rates,
    drop_unclassified,
    drop_unscored_groups,
    keep_reliable,
    only_class,
    reliable,
)
from mailscope.operators.rankings import first_per_key, lowest_n, with_global_rank

__all__ = [
    "class_summary",
    "class_summary_from_state",
    "classify_destination",
    "classify_origin",
    "district_summary",
    "district_summary_from_state",
    "drop_impossible_rates",
    "drop_unclassified",
    "drop_unscored_groups",
    "enrich",
    "extract_files",
    "first_per_key",
    "keep_reliable",
    "line_counts",
    "lookup_join",
    "lowest_n",
    "measure_state",
    "merge_exact",
    "merge_pairwise",
    "only_class",
    "ordered_backlog",
    "product_summary",
    "product_summary_from_state",
    "reliable",
    "replay_pairwise",
    "rollup_state",
    "rural_district_summary",
    "summarize",
    "unseen_files",
    "with_global_rank",
    "with_key_stats",
    "zip_dimension",
    "zip_key_stats",
]
