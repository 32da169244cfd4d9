import pytest
from pyspark.sql import functions as F

from skytally.llm.syncmers import (
    format_fingerprint,
    fingerprint,
    fingerprint_similarity,
    find_matching_anchors,
    with_fingerprints,
)
from tests.helpers import make_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    documents,
    prose,
    with_conflicting_columns,
)


def sliding_window_hashes(hash_function, window_size):
    data = "binary(nvl(text, ''))"
    starts = f"if(length({data}) < {window_size}, array(), sequence(1, length({data}) - {window_size} + 1))"
    hashes = (
        f"transform({starts}, i -> {hash_function}(substr(data, i, {window_size})))"
    )
    return F.expr(f"transform(array({data}), data -> {hashes})[0]")


@pytest.mark.parametrize(("k", "s"), [(48, 8), (7, 2), (4, 3)])
def test_anchors_are_exactly_the_closed_syncmers(spark, k, s):
    rows = [
        *EDGE_CASE_ROWS,
        *((None, prose(length)[:length], None) for length in range(2, 100)),
    ]
    hash_columns = {
        "inner": sliding_window_hashes("hash", s),
        "kmers": sliding_window_hashes("xxhash64", k),
        "whole": F.expr("xxhash64(binary(nvl(text, '')))"),
    }
    results = (
        with_fingerprints(with_conflicting_columns(documents(spark, rows)), k, s)
        .withColumns(hash_columns)
        .toArrow()
        .to_pylist()
    )
    assert_conflicting_columns_preserved(results)
    assert len(results) == len(rows)
    for row in results:
        anchors = {}
        for start, kmer_hash in enumerate(row["kmers"]):
            smer_hashes = row["inner"][start : start + k - s + 1]
            if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1]):
                anchors.setdefault(kmer_hash % 2**32, start)
        expected = anchors or {row["whole"] % 2**32: 0}
        assert sorted(
            divmod(anchor % 2**64, 2**32) for anchor in row["fingerprint"]
        ) == sorted(expected.items())


def test_copied_passage_has_matching_anchors_at_any_offset(spark):
    text = prose(1, 400)
    other = prose(2, 400)
    passage = prose(3).encode("ascii", "ignore")[:87].decode()
    pairs = {
        "equal": (text, text),
        "empty": (None, ""),
        "unrelated": (text, other),
        "moved": (text, f"12345{text}"),
        "half": (text, text[: len(text) // 2] + other[: len(text) // 2]),
        "shortest passage": (f"{text}{passage}{text}", f"{other}{passage}{other}"),
    }
    pairs_df = make_df(
        spark,
        [(name, *pair) for name, pair in pairs.items()],
        "name string, a string, b string",
    )
    pairs_df = pairs_df.repartition(1).select(
        "name", fingerprint("a").alias("one"), fingerprint("b").alias("other")
    )
    comparison_df = pairs_df.select(
        "name",
        fingerprint_similarity("one", "other"),
        find_matching_anchors("one", "other"),
        format_fingerprint("one"),
    )
    assert_no_python_udfs(comparison_df)
    names, similarities, matches, formatted = zip(*comparison_df.collect())
    similarities, matches, formatted = (
        dict(zip(names, values)) for values in (similarities, matches, formatted)
    )
    assert (
        similarities["equal"] == similarities["empty"] == 1
        and similarities["unrelated"] == 0
    )
    assert similarities["moved"] > 0.97 and 0.25 < similarities["half"] < 0.4
    assert {match.other_position - match.position for match in matches["moved"]} == {5}
    assert matches["shortest passage"] and not matches["unrelated"]
    positions = [int(anchor.split(":")[1]) for anchor in formatted["equal"].split()]
    assert positions == [match.position for match in matches["equal"]]


def test_empty_table(spark):
    assert with_fingerprints(documents(spark, [])).collect() == []
