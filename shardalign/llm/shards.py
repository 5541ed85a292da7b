"""Store a corpus as shards of dictionary-encoded words in shared storage, for multi-pass operators.

Texts are tokenized once, by the task that reads them, and are never shuffled. Later stages group rows
by shard, and the task that processes a group loads the corresponding shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from shardalign.llm.batches import (
    MAX_CHUNK_BYTES,
    TokenizedTexts,
    to_list_array,
    chunk_slices,
)
from shardalign.llm.columns import text_or_empty
from shardalign.runtime import storage
from shardalign.runtime.tasks import (
    Columns,
    map_groups,
    map_partitions,
    make_single_row,
    task_count,
)
from shardalign.runtime.workspace import Workspace

# Target text size per shard, roughly one million words.
SHARD_BYTES = MAX_CHUNK_BYTES
SHARDS_PER_TASK = 4


@dataclass(frozen=True)
class Shard:
    """A batch of tokenized documents, sorted by ``doc_ids`` ascending with nulls last."""

    number: int
    doc_ids: pa.Array
    words: TokenizedTexts

    @cached_property
    def ranks(self) -> np.ndarray:
        """Document ids as sort keys, with nulls replaced by the maximum int64 value."""
        return self.doc_ids.fill_null(np.iinfo(np.int64).max).to_numpy()

    def save(self, folder: str) -> None:
        """Publish the shard as a single-row Arrow file. Symbols are split into byte planes to improve compression."""
        vocabulary = self.words.vocabulary
        columns = {
            "doc_ids": to_list_array([0, len(self.doc_ids)], self.doc_ids),
            "offsets": [self.words.offsets],
            "symbols": [
                self.words.symbols.astype("<i4")
                .view(np.uint8)
                .reshape(-1, 4)
                .T.tobytes()
            ],
            "vocabulary": pc.binary_join(
                to_list_array([0, len(vocabulary)], vocabulary), " "
            ),
        }
        batch = pa.record_batch(columns)
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with (
            storage.publish(_path(folder, self.number)) as file,
            pa.ipc.new_file(file, batch.schema, options=options) as writer,
        ):
            writer.write(batch)

    @classmethod
    def load(cls, folder: str, number: int) -> Shard:
        """Load a shard written by :meth:`save`."""
        with storage.open_file(_path(folder, number)) as file:
            batch = pa.ipc.open_file(
                file, options=pa.ipc.IpcReadOptions(use_threads=False)
            ).get_batch(0)
        byte_planes = np.frombuffer(batch["symbols"][0].as_buffer(), np.uint8).reshape(
            4, -1
        )
        symbols = np.stack(byte_planes, axis=1).view("<i4").ravel()
        vocabulary = pc.split_pattern(batch["vocabulary"], " ").flatten()
        return cls(
            number,
            batch["doc_ids"].flatten(),
            TokenizedTexts(batch["offsets"].flatten().to_numpy(), symbols, vocabulary),
        )


class ShardedCorpus:
    """A corpus of ``documents`` written as shards to ``workspace``. ``fold_case`` lower-cases ASCII letters.

    Each task attempt uses its own shard numbers, and ``catalogue`` lists only the shards from attempts
    that Spark committed, so executor loss cannot drop or duplicate a document.
    """

    def __init__(
        self, documents: DataFrame, workspace: Workspace, *, fold_case: bool = False
    ) -> None:
        folder = workspace.path("shards")
        shard_bytes = SHARD_BYTES

        def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            chunks = (
                batch[row_slice].sort_by("doc_id")
                for batch in batches
                for row_slice in chunk_slices(batch["text"], shard_bytes)
            )
            for shard_number, chunk in enumerate(
                chunks, TaskContext.get().taskAttemptId() << 20
            ):
                words = TokenizedTexts.of(
                    pc.ascii_lower(chunk["text"]) if fold_case else chunk["text"]
                )
                Shard(shard_number, chunk["doc_id"], words).save(folder)
                yield make_single_row(shard=shard_number, n_words=len(words.symbols))

        texts_df = documents.select(
            documents["doc_id"].cast("bigint").alias("doc_id"),
            text_or_empty().alias("text"),
        )
        catalogue_df = workspace.save(
            "catalogue",
            map_partitions(texts_df, write_shards, "shard bigint, n_words bigint"),
        )
        n_shards, self.n_words = catalogue_df.selectExpr(
            "count(*)", "coalesce(sum(n_words), 0)"
        ).first()
        self.catalogue = catalogue_df.select("shard")
        self.n_tasks = max(
            1,
            n_shards // SHARDS_PER_TASK,
            min(2 * n_shards, task_count(documents.sparkSession)),
        )
        self._folder = folder

    def visit(
        self,
        df: DataFrame,
        func: Callable[[Shard, pa.RecordBatch], Iterable[Columns]],
        schema: str,
        *extra_keys: str,
    ) -> DataFrame:
        """Group ``df`` by ``shard`` and ``extra_keys``, then apply ``func`` to each group's loaded shard and rows."""
        folder = self._folder

        def process_group(rows: pa.RecordBatch) -> Iterable[Columns]:
            return func(Shard.load(folder, rows["shard"][0].as_py()), rows)

        return map_groups(
            df, ["shard", *extra_keys], process_group, schema, self.n_tasks
        )


def _path(folder: str, number: int) -> str:
    return storage.join(folder, f"{number}.arrow")
