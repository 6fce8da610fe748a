"""A landing directory that tests write typed Parquet input files to."""

import uuid
from pathlib import Path

import pyarrow.parquet as pq

from smeltery.sources.deliveries import delivery_path
from tests.awkward_data import arrow_table
from tests.rows import rows_by_table


class Inbox:
    def __init__(self, folder):
        self.path = str(folder)
        self.deliver(rows_by_table())

    def deliver(self, *datasets):
        """Write one file per table for each dataset built with :func:`tests.rows.rows_by_table`."""
        for dataset in datasets:
            for table, rows in dataset.items():
                folder = Path(delivery_path(self.path, table))
                if rows or not folder.exists():
                    folder.mkdir(parents=True, exist_ok=True)
                    temp_file = folder / ".draft"
                    pq.write_table(arrow_table(table.delivered_types, rows), temp_file)
                    temp_file.rename(folder / f"{uuid.uuid4().hex}.parquet")
