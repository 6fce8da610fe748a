"""Named queries. Each is a function of the session and of where its input is.

``data_dir`` is a folder of Parquet tables: the typed deliveries (``raw_orders.parquet`` and so on),
the stores' CSV files (``raw_csv_files.parquet``) and a listing of the object store
(``bucket_objects.parquet``). ``data`` is such a folder or the JSON settings file of a lake, whose
stored layers are then read. A query that stores anything does so in a new scratch folder and never
writes to its input.
"""
