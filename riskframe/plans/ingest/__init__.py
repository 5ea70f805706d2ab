"""Jobs for data ingestion, incremental updates and publishing."""

from riskframe.plans.ingest.deliveries import append_transfer_batches
from riskframe.plans.ingest.files import (
    load_message_exports,
    read_message_files,
    read_transfer_files,
)
from riskframe.plans.ingest.updates import (
    duplicate_transfer_keys,
    rewrite_changed_days,
    upsert_transfers,
)

__all__ = [
    "append_transfer_batches",
    "duplicate_transfer_keys",
    "load_message_exports",
    "read_message_files",
    "read_transfer_files",
    "rewrite_changed_days",
    "upsert_transfers",
]
