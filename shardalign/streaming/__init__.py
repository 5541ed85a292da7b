"""Structured Streaming jobs for incoming files and the feed of late-arriving vectors.

An *arrivals* stream contains file arrival events: ``path, n_bytes, modified_at``. A *feed*
follows :data:`shardalign.operators.deliveries.FEED_SCHEMA`. Both may contain duplicates. Jobs never
drop late data, and they resume from their state folder after a restart.
"""
