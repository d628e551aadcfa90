"""The helpers that the text operators share."""

from __future__ import annotations

import pandas as pd

from mailscope.llm.common import rows_for_ids, saved


def test_rows_for_ids_are_found_by_spark_alone(spark, capsys):
    rows = spark.createDataFrame([(i, i) for i in (1, 1, 2, 3, -5, None)], "doc_id long, _word long")
    found = rows_for_ids(rows, spark.createDataFrame([(1,), (-5,), (-5,), (9,)], "id long"))
    assert sorted(tuple(r) for r in found.collect()) == [(-5, -5), (1, 1), (1, 1)]
    found.explain()
    assert "Python" not in capsys.readouterr().out  # no worker per task beside the one that reads the rows


def test_saved_steps_bound_what_python_gets_at_once(spark):
    rows = spark.range(0, 2000, 1, 1).selectExpr("id", "repeat('x', 1000) AS text")

    def sizes(frames):
        for frame in frames:
            yield pd.DataFrame({"n": [len(frame)]})

    found = [r.n for r in saved(rows.mapInPandas(sizes, "n long"), "sizes", 100_000).collect()]
    assert sum(found) == 2000 and max(found) <= 200
    assert [r.n for r in saved(rows.mapInPandas(sizes, "n long"), "sizes").collect()] == [2000]
