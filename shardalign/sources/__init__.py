"""Readers that load URLs and folders of ``.npy``, Parquet, tar and CSV files into DataFrames.

A *file list* is a DataFrame with one row per file and at least the columns ``path`` and ``n_bytes``. Readers
take file lists, so files excluded by a filter or limit on the list are never opened.
"""
