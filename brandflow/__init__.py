"""brandflow: batch and streaming jobs for brand-catalog events on Spark.

The package turns the four tables of a brand-catalog event system (publish API
requests, the inbound topic, snapshots of the document collection and the
collection's change-capture topic) into receipts, stored documents, change
events, rejects and reports.  Every transform is a plain function of
DataFrames built from Spark's own expressions, so the same code runs on a
static table and on a stream.

Layout:

* ``functions``  - column expressions: UTF-8 decoding, the JSON gates, event
  times, canonical event JSON.
* ``operators``  - DataFrame-in, DataFrame-out steps grouped by subject.
* ``sources``    - reading and appending topics, collections and side tables.
* ``streaming``  - checkpointed Structured Streaming versions of the jobs.
* ``plans``      - the end-to-end jobs and the named queries over a folder of
  tables.
"""

from brandflow.session import configure, run_dir

__all__ = ["configure", "run_dir"]
