"""Text and per-run outputs."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame


def write_single_text_file(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a one-column string frame as a single text file in folder ``path``.

    The rows are gathered into one partition only at the write, after all
    aggregation, so this suits reports whose size is bounded (thresholded totals).
    """
    df.repartition(1).write.mode(mode).text(path)


def run_output_path(prefix: str, run_time_ms: int | None = None) -> str:
    """``prefix`` suffixed with the run time in epoch ms, as one output folder per run."""
    return f"{prefix}{run_time_ms if run_time_ms is not None else int(time.time() * 1000)}"


def write_run_output(df: DataFrame, prefix: str, run_time_ms: int | None = None) -> str:
    """Write ``df`` as Parquet to a new folder named with the run time; fail if it exists."""
    path = run_output_path(prefix, run_time_ms)
    df.write.mode("errorifexists").parquet(path)
    return path
