"""Snapshot reconciliation and worklists on Spark.

Keeps operational worklists (past-due invoices, open quotes, upcoming
equipment tests) in step with periodic full exports of another system,
while preserving the notes and follow-up dates that staff add.
"""

__version__ = "0.1.0"
