"""Property-based tests for invariants that hold regardless of row order or distribution across files."""

from collections import defaultdict

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from shardalign import reorder_folder, verify_folder
from tests.support.files import load_arrays, write_delivery

# (file_id, shard, index) tuples in storage order; duplicate (shard, index) slots are allowed.
DELIVERIES = st.lists(
    st.tuples(st.integers(0, 2), st.integers(0, 3), st.integers(0, 5)),
    min_size=12,
    max_size=40,
)


@settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
@given(DELIVERIES)
def test_keeps_first_row_per_slot_and_only_dropped_duplicates_fail_verification(
    spark, tmp_path_factory, records
):
    pairs = defaultdict(list)
    positions_by_slot = defaultdict(list)
    for file_id, shard, index in records:
        position = [file_id, len(pairs[file_id])]
        pairs[file_id].append((f"{shard:05d}{index}", [*position, 1]))
        positions_by_slot[shard, index].append(position)
    expected = defaultdict(list)
    for (shard, index), positions in sorted(positions_by_slot.items()):
        shard_rows = expected[f"img_emb_{shard:06d}.npy"]
        shard_rows += [[0, 0, 0]] * (index - len(shard_rows)) + [[*min(positions), 1]]

    folder = tmp_path_factory.mktemp("delivery")
    folders = (*write_delivery(folder, pairs), str(folder / "aligned"))
    reorder_folder(spark, *folders, index_width=1)
    assert load_arrays(folder / "aligned") == expected
    errors = (
        verify_folder(spark, *folders).errors.select("file_id", "row_pos").collect()
    )
    assert sorted(map(list, errors)) == sorted(
        dup for group in positions_by_slot.values() for dup in sorted(group)[1:]
    )
