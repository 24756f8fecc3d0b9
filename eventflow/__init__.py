"""eventflow: event-stream analytics as plain functions over Spark DataFrames.

The package turns raw event feeds (traffic-camera passes, order and login events,
free text and timed text lines, dimension files and topics) into the results that
streaming jobs produce: word counts, running per-key aggregates, time, count and
session windows, watermark-driven lateness routing, dimension lookups, timeouts and
pattern matches.  Every operator is a ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so Catalyst plans it and the work spreads over the cluster.

Sub-packages
------------
``functions``  column expressions (splitting, strict parsing, message building)
``operators``  reusable operators (ordered scans, windows, lookups, patterns, layout)
``sources``    readers for tables, text files, CSV, topics and custom splits
``streaming``  Structured Streaming jobs and idempotent sinks
``plans``      the named analytics jobs, each a function of (spark, base_dir)
"""

__version__ = "0.1.0"
