"""ledgerflow: Spark jobs for e-commerce payment data.

The package ingests keyed JSON payment messages, reads daily landing files,
enriches batches with tax and high-value columns, computes revenue and payment
metrics, applies data-quality rules and routes each daily batch to a warehouse
load or an alert. Every operator is a function from DataFrame to DataFrame
built from Spark's own expressions, so one job handles any number of daily
batches and Catalyst plans the work.

Layout:

* ``constants``  thresholds, accepted values, route names and message texts
* ``functions``  column expressions (rounding, amounts, time parsing, text)
* ``sources``    table, message, landing-file and CSV/JSON readers and writers
* ``operators``  enrichment, metrics, quality rules, routing, topic reports
* ``plans``      end-to-end jobs over a folder of tables
* ``streaming``  Structured Streaming ingest and running totals
* ``llm``        jobs on text corpora (optional)

Run jobs from Python or with ``python -m ledgerflow`` (see the README).
"""

from ledgerflow.session import build_session, scratch_root

__all__ = ["build_session", "scratch_root"]
