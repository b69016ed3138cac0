"""storebridge: keep a retail ERP and its web shop consistent, as Spark jobs.

The package turns signed order webhooks into tax-split quotation documents,
derives change events from ERP snapshots, compacts those events, reconciles
them against the shop catalogue into minimal create and update batches, and
serves the related reports.  Every operator is a function from DataFrames to
a DataFrame, so the same code runs in batch and under Structured Streaming.
"""

from storebridge.config import SyncConfig

__all__ = ["SyncConfig"]
