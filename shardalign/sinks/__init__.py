"""Writers for explicitly named files: aligned shards, row-aligned pairs, Parquet sidecars and tar archives.

Each sink shuffles its rows once, streams every file through a single task and commits it
atomically. Sinks run eagerly and return a manifest with one row per written file.
"""
