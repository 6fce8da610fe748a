"""Business reports on sales facts, sales line items and source rows."""
