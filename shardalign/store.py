"""Storage for aligned embeddings: one ``img_emb_<shard>.npy`` per image shard, where row i holds image index i."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardalign.columns import SLOT_COLUMNS
from shardalign.errors import OutputExistsError
from shardalign.formats.npy import parse_float_dtype
from shardalign.functions.paths import (
    OUTPUT_SHARD_WIDTH,
    SHARD_PREFIX,
    parse_file_number,
    join_path,
    shard_file_name,
)
from shardalign.operators.placement import (
    fill_gaps,
    repartition_by_block,
    compute_shard_layout,
)
from shardalign.runtime.tasks import task_count
from shardalign.runtime.workspace import checkpoint, qualify_path
from shardalign.sinks.npy import write_npy_shards
from shardalign.sources.listing import (
    find_file,
    list_files_with_total_size,
    list_files,
    filter_numbered_files,
)
from shardalign.sources.npy import read_headers, read_rows, scan_npy


class ShardStore:
    """Reads and writes the shard files in ``folder``, whose numbers are padded to ``shard_width`` digits."""

    def __init__(
        self, spark: SparkSession, folder: str, shard_width: int = OUTPUT_SHARD_WIDTH
    ) -> None:
        self.spark = spark
        self.folder = qualify_path(spark, folder)
        self.shard_width = shard_width
        self._is_checked = self._is_vacant = False

    @property
    def file_name(self) -> Column:
        """Column expression for the file name of ``img_shard``."""
        return shard_file_name("img_shard", self.shard_width)

    def files(self) -> DataFrame:
        """Return a snapshot of the shard files as ``img_shard, name, path, n_bytes``."""
        listing = list_files(self.spark, self.folder, missing_ok=True)
        shards = filter_numbered_files(listing, ".npy", SHARD_PREFIX)
        return shards.select(
            F.col("file_id").alias("img_shard"), "name", "path", "n_bytes"
        )

    def headers(self) -> DataFrame:
        """Return a snapshot of :meth:`files` with each file's row count, row shape, dtype and ``status``."""
        return checkpoint(read_headers(self.files()))

    def inventory(self, *, integers: bool = False) -> DataFrame:
        """Like :meth:`headers`, but accept any ``*_N.npy`` or ``N.npy`` file, for folders written by other tools.

        Files with the same shard number get the status ``duplicate``. Set ``integers`` to accept quantised files.
        """
        files = filter_numbered_files(
            list_files(self.spark, self.folder, missing_ok=True), ".npy", bare=True
        )
        files = files.select(
            F.col("file_id").alias("img_shard"), "name", "path", "n_bytes"
        )
        is_duplicate = F.count("*").over(Window.partitionBy("img_shard")) > 1
        status = F.when(is_duplicate, "duplicate").otherwise(F.col("status"))
        return read_headers(files, integers=integers).withColumn("status", status)

    def scan(
        self,
        files: DataFrame | None = None,
        *,
        keep: Sequence[str] = (),
        element_type: str = "float",
    ) -> DataFrame:
        """Read every slot in ``files`` (all shards by default) as ``img_shard, img_index, embedding``."""
        files = self.files() if files is None else files
        vectors = scan_npy(files, keep=["img_shard", *keep], element_type=element_type)
        return vectors.withColumnRenamed("row_pos", "img_index")

    def read_slots(self, slots: DataFrame) -> DataFrame:
        """Add the stored ``embedding`` to ``slots``, repartitioning so that adjacent rows are read together."""
        return self.attach_vectors(
            repartition_by_block(slots, *SLOT_COLUMNS, self._n_bytes()), F.lit(True)
        )

    def read_aligned(
        self,
        placements: DataFrame,
        shard_size: int | None = None,
        *,
        element_type: str = "float",
        n_bytes: int | None = None,
    ) -> DataFrame:
        """Fill the index gaps in ``placements`` and add the stored ``embedding`` to every slot.

        Pass the estimated read size as ``n_bytes`` to avoid listing the folder.
        """
        n_tasks = task_count(
            self.spark, self._n_bytes() if n_bytes is None else n_bytes
        )
        slots = fill_gaps(placements.repartition(n_tasks, "img_shard"), shard_size)
        return self.attach_vectors(slots, F.lit(True), element_type)

    def attach_vectors(
        self, df: DataFrame, is_stored: Column, element_type: str = "float"
    ) -> DataFrame:
        """Like :meth:`read_slots`, but without shuffling ``df``. The embedding is null unless ``is_stored`` is true."""
        path = F.when(is_stored, join_path(self.folder, self.file_name))
        return read_rows(
            df.withColumn("_path", path),
            "_path",
            "img_index",
            element_type=element_type,
        )

    def check_writable(self, overwrite: bool) -> None:
        """Raise :class:`OutputExistsError` if shards exist, unless ``overwrite`` is set and their shard width matches.

        A successful check is cached, so a streaming job lists the folder only once.
        """
        if self._is_vacant or (overwrite and self._is_checked):
            return
        shard = parse_file_number("name", ".npy", SHARD_PREFIX)
        is_conflict = (
            F.col("name") != shard_file_name(shard, self.shard_width)
            if overwrite
            else shard.isNotNull()
        )
        name = find_file(self.spark, self.folder, where=is_conflict)
        if name is not None and overwrite:
            raise OutputExistsError(f"{name} in {self.folder} has another shard width")
        if name is not None:
            raise OutputExistsError(
                f"{self.folder} already holds {name}; set overwrite"
            )
        self._is_checked, self._is_vacant = True, not overwrite

    def write(
        self,
        vectors: DataFrame,
        *,
        layout: DataFrame | None = None,
        dtype: str | None = "float32",
        homes: DataFrame | None = None,
        n_bytes: int | None = None,
        overwrite: bool = False,
    ) -> DataFrame:
        """Write ``vectors`` to shard files, zero-filling any gaps, and return the manifest.

        ``layout`` specifies, per ``img_shard``, the length ``n_slots`` (by default the highest index plus 1), the
        ``dtype`` if that argument is None, and optionally the ``row_shape``. See :func:`write_npy_shards` for
        ``homes`` and ``n_bytes``. ``overwrite`` replaces only the shards being written; other files are untouched.
        """
        self.check_writable(overwrite)
        self._is_vacant = False
        return write_npy_shards(
            self._targets(vectors, layout, dtype), vectors, homes=homes, n_bytes=n_bytes
        )

    def patch(
        self,
        vectors: DataFrame,
        *,
        layout: DataFrame | None = None,
        dtype: str | None = "float32",
    ) -> DataFrame:
        """Upsert ``vectors``: like :meth:`write`, but slots without a new vector keep their existing value.

        Only ``vectors`` is shuffled; the task that rewrites a shard copies the other rows from the existing file.
        """
        self.check_writable(overwrite=True)
        self._is_vacant = False
        return write_npy_shards(
            self._targets(vectors, layout, dtype), vectors, patch=True
        )

    def _n_bytes(self) -> int:
        return list_files_with_total_size(
            self.spark, self.folder, suffix=".npy", missing_ok=True
        )[1]

    def _targets(
        self, vectors: DataFrame, layout: DataFrame | None, dtype: str | None
    ) -> DataFrame:
        columns = {
            "file_name": self.file_name,
            "path": join_path(self.folder, self.file_name),
        }
        if dtype is not None:
            columns["dtype"] = F.lit(parse_float_dtype(dtype).name)
        return (
            compute_shard_layout(vectors) if layout is None else layout
        ).withColumns(columns)
