"""lyricguard: a PySpark engine for classifying song lyrics as explicit or clean.

The package is organised by what each layer does:

* ``functions``  – Column expressions (text cleaning, label spellings, hash
  buckets, score parsing, metric formulas).  They stay JVM-side so Catalyst
  can fuse them into whole-stage code.
* ``operators``  – ``DataFrame -> DataFrame`` building blocks: corpus
  preparation, sampling, features, decisions, metrics, models, inference.
* ``sources``    – readers and sinks: tables, CSV bodies, metrics JSON,
  partitioned writes, previews and the job workspace.
* ``plans``      – end-to-end jobs that read a folder of tables and return a
  result DataFrame (the corpus job, model jobs, evaluation jobs, ...).
* ``streaming``  – Structured Streaming versions of the ingest and decision
  jobs, with checkpointed progress and idempotent sinks.
"""

__version__ = "0.1.0"
