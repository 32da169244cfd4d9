import pyarrow as pa

from skytally.llm.batches import split_by_bytes, rebatch_by_key


def test_rebatch_by_key_emits_whole_groups_as_soon_as_complete():
    batches = (
        pa.record_batch({"key": keys}) for keys in ([1], [1], [2], [2, 3, 4], [4], [5])
    )
    assert [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")] == [
        [1, 1],
        [2, 2, 3],
        [4, 4],
        [5],
    ]


def test_split_by_bytes_keeps_strings_intact():
    chunks = split_by_bytes(pa.array(["ab", None, "c", "d" * 9, "", "e"]), n_bytes=3)
    assert [chunk.to_pylist() for chunk in chunks] == [
        ["ab", None, "c"],
        ["d" * 9],
        ["", "e"],
    ]
