"""eventlens: event-time windows, log and text analytics, and salted bulk archives on Spark.

The package is a library of DataFrame-to-DataFrame functions built from Spark's
built-in expressions, grouped as:

* ``eventlens.sources``   -- readers that turn raw lines (JSON feed, GBK click log,
  value-time pairs, text files) into typed records plus a rejects frame;
* ``eventlens.functions`` -- column builders (space tokenizer, line splitter, clock
  parsing, salted row keys, region lookup);
* ``eventlens.operators`` -- window assignment (tumbling, sliding, gapped, scoped,
  closed-left/both/right, stop-at-first-empty), pane-based sliding aggregates, spans,
  approximate aggregates;
* ``eventlens.sinks``     -- single-file text output, per-run output folders, staged
  region-partitioned bulk loads;
* ``eventlens.plans``     -- the end-to-end jobs, each a function of ``(spark, data_dir)``;
* ``eventlens.streaming`` -- Structured Streaming versions of the feed, click-log and
  pair jobs with exactly-once, restartable output.
"""

__version__ = "0.1.0"
