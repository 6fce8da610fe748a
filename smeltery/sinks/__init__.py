"""Table storage, the progress ledger and the CSV export. All writes are idempotent."""
