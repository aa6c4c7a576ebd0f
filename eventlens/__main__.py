"""Run one job from the command line and save its result as Parquet.

    spark-submit --py-files eventlens.zip eventlens/__main__.py windowed_word_freq /data/feeds /out/word_freq
    python -m eventlens --list

The job reads the raw tables in the data folder and writes its result to the output
folder (which must not exist).  Jobs that keep state or archives put them under the
folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from eventlens.plans import archive, archive_upkeep, corpus, feed, pairs, search, sequences, social, users, words
from eventlens.session import build_session
from eventlens.streaming import jobs as streams

MODULES = (words, feed, search, pairs, corpus, archive, sequences, streams, archive_upkeep, social, users)


def jobs() -> dict:
    """Every public job of (spark, data_dir) in the plans and streaming modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            returns_frame = sig.return_annotation in ("DataFrame", "pyspark.sql.DataFrame")
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and returns_frame:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="eventlens", description="Run one eventlens job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the raw tables")
    parser.add_argument("output", nargs="?", help="new folder for the result (Parquet)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", default=None, help="Spark master when not set by spark-submit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available or not args.data_dir or not args.output:
        parser.error("give a known job, a data folder and an output folder")
    spark = build_session(args.master, app_name=f"eventlens-{args.job}")
    available[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
