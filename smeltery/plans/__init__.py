"""Batch jobs. Each finds its pending work, processes all of it in one run and is safe to rerun."""
