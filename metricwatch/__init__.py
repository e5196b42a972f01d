"""Rule-driven threshold alerting on host metrics, built on Spark DataFrames.

The package turns raw metric messages and agent sample archives into long
time series, matches them against an operator-written rule file and emits
alerts.  The same DataFrame operators serve batch history and Structured
Streaming sources.

Layout:

* ``sources``    - reading the rule file, the schema registry export, framed
  metric messages and sample tables.
* ``functions``  - column expressions (time conversion, frame headers) and the
  columnar Avro codec used inside Arrow-batched tasks.
* ``operators``  - DataFrame -> DataFrame building blocks: normalising,
  rule matching, classification, alert formatting, statistics and data
  quality reports.
* ``plans``      - whole batch jobs and named queries over a table folder.
* ``streaming``  - the same jobs as Structured Streaming queries.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
