"""Writing several independent tables at once."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame


def write_parquet_tables(tables: dict[str, DataFrame], mode: str = "overwrite") -> None:
    """Write each DataFrame to its path as Parquet, as concurrent Spark jobs.

    The writes are independent, so they are submitted together and the
    scheduler interleaves their tasks; the call returns once all have
    succeeded and raises the first failure otherwise.
    """
    if len(tables) <= 1:
        for path, df in tables.items():
            df.write.mode(mode).parquet(path)
        return
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        futures = [pool.submit(df.write.mode(mode).parquet, path) for path, df in tables.items()]
        for future in futures:
            future.result()
