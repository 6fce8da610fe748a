"""Data quality and reconciliation audits for each layer from raw to gold."""
