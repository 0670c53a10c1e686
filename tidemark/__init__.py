"""tidemark: turn landed order-event topics into tables, audits and revenue metrics on Spark.

Modules:

* ``tidemark.sources``   - read topics (batch or stream), saved offsets and order tables.
* ``tidemark.functions`` - column expressions: lenient JSON decoding, event-time parsing,
  message encoding and table naming.
* ``tidemark.operators`` - DataFrame -> DataFrame jobs: revenue, lateness, audits, offsets, keys.
* ``tidemark.plans``     - composed batch jobs over whole tables (materialize, forward, metrics).
* ``tidemark.streaming`` - Structured Streaming jobs: incremental ingest, live revenue, dedupe,
  order state and per-registration ingest.
* ``tidemark.jobs``      - the named jobs over a folder of landed tables; also runnable as
  ``python -m tidemark JOB FOLDER``.
"""

from tidemark.session import configure_session, work_dir

__all__ = ["configure_session", "work_dir"]
