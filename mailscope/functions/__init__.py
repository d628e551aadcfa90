"""Column expressions: pure, JVM-side, usable in batch and streaming plans."""

from mailscope.functions.display import (
    caption_text,
    format_fixed,
    format_grouped,
)
from mailscope.functions.files import file_number, file_uri, is_extract_name
from mailscope.functions.labels import (
    as_percent,
    class_gap,
    class_label,
    delta_vs_target,
    gap_leader,
    name_prefix,
)
from mailscope.functions.zips import nan_to_null, zip_key

__all__ = [
    "as_percent",
    "caption_text",
    "class_gap",
    "class_label",
    "delta_vs_target",
    "file_number",
    "file_uri",
    "format_fixed",
    "format_grouped",
    "gap_leader",
    "is_extract_name",
    "name_prefix",
    "nan_to_null",
    "zip_key",
]
