"""Files followed from publication to the summaries. All names are made up for the tests."""

from __future__ import annotations

import json

from mailscope.plans.ingest import file_reconciliation
from mailscope.sources.files import scan_ledger, scan_manifest

# path: published, fetched, landed, processed, then awaits_fetch, awaits_refresh, lost
WANT = {
    "extract1.gz": (1, 1, True, 1, False, False, False),
    "extract2.gz": (2, 0, False, 0, True, False, False),
    "extract3.gz": (1, 2, False, 0, False, False, True),
    "extract4.gz": (0, 1, True, 0, False, True, False),
    "extract5.gz": (1, 0, True, 0, True, True, False),
    "Extract5.GZ": (0, 0, False, 2, False, False, False),
    " extract1.gz": (0, 1, False, 0, False, False, True),
    "notes.txt": (0, 1, True, 0, False, False, False),
    "extracts/extract1.gz": (0, 0, True, 1, False, False, False),
    "extract6.gz": (0, 0, True, 0, False, True, False),
}
ONLY_LANDED = ["readme.md", "extracts/extract2.gz", "extract7.gz.tmp"]


def test_every_state_of_a_file(spark, tmp_path):
    def entries(place):
        return [path for path, states in WANT.items() for _ in range(states[place])]

    (tmp_path / "manifest.json").write_text(json.dumps([{"path": p, "size": 1} for p in entries(0)]))
    (tmp_path / "fetched.txt").write_text("\n".join([*entries(1), "", ""]))
    (tmp_path / "ledger.json").write_text(json.dumps(entries(3)))
    listing = spark.createDataFrame([(p,) for p in [*entries(2), *ONLY_LANDED]], "path string")
    found = file_reconciliation(
        scan_manifest(spark, str(tmp_path / "manifest.json")), scan_ledger(spark, str(tmp_path / "fetched.txt"), "lines"),
        listing, scan_ledger(spark, str(tmp_path / "ledger.json")))
    assert {r.path: tuple(r)[1:] for r in found.collect()} == WANT
