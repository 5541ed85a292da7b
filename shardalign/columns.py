"""Source and target key columns shared by all tables."""

# Source position written by inference: file id and row index within the file.
POSITION_COLUMNS = ["file_id", "row_pos"]

# Target slot: image shard id and row index within the shard.
SLOT_COLUMNS = ["img_shard", "img_index"]
