"""tidepool: market series, text and log analytics, tabular reports, ingest/export
and streaming word counts, written as Spark DataFrame jobs.

Sub-packages:

* ``sources``   - readers, parsers and writers (text lines, raw price files, keyed tables, sinks)
* ``functions`` - column expressions shared by batch and streaming jobs (tokenizers, parsing)
* ``operators`` - DataFrame-in / DataFrame-out building blocks (joins, windows, aggregates)
* ``plans``     - whole jobs over a folder of tables, plus standalone command-line entry points
* ``streaming`` - Structured Streaming versions of the sentence jobs
"""

__version__ = "0.1.0"
