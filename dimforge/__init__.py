"""dimforge: load and maintain a dimensional pharmaceutical sales warehouse on Apache Spark.

The package is a set of plain ``DataFrame -> DataFrame`` functions with input and output at the
edges:

* ``functions``  column expressions: row fingerprints, text cleaning, date parsing, labels.
* ``operators``  table operators: change detection, dimension sync, surrogate keys, activity
  spans, reconciliation.
* ``sources``    scans and sinks: table folders, the warehouse layers, JDBC, file listings,
  bulk ingest, promotion and archiving.
* ``plans``      the warehouse builds: dimensions, prescriber summaries, reporting, fact quality,
  load audit and the daily load.
* ``streaming``  Structured Streaming versions of the summary, audit and landing-feed builds.
"""

from dimforge.context import RunContext

__all__ = ["RunContext"]
