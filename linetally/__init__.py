"""linetally: line-oriented text analytics on Spark.

Word counts, sums by key, top-N distinct integers, distinct-line unions, raw
text ingest and export, and file inventories, all written as Spark DataFrame
jobs so that the same code runs on a laptop or a cluster.

* ``linetally.functions`` — column expressions (tokens, strict integers, paths);
* ``linetally.operators`` — DataFrame-in, DataFrame-out operators;
* ``linetally.sources`` — line scans, raw text sinks, tables and inventories;
* ``linetally.plans`` — one function per query, and the file-to-file jobs;
* ``linetally.streaming`` — Structured Streaming versions of the jobs;
* ``linetally.cli`` — the command line (also ``python -m linetally``).
"""

__version__ = "0.1.0"
