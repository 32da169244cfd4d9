from skytally.llm import line_dedup
from skytally.operators.joins import join_lookup
from tests.helpers import collect_tuples
from tests.llm.corpus import documents, prose, replace_random_words


def test_broadcastable_lookups_use_at_most_16_bytes_per_line(spark, monkeypatch):
    lookup_sizes = []

    def join_lookup_spy(fact_df, lookup_df, *args):
        lookup_sizes.append(lookup_df.toArrow().nbytes)
        return join_lookup(fact_df, lookup_df, *args)

    monkeypatch.setattr(line_dedup, "join_lookup", join_lookup_spy)
    # The lines and their variants are synthetic test data.
    originals = [prose(i, 40, 40) for i in range(100)]
    variants = [replace_random_words(text, text, 1) for text in originals]
    deduped_df = line_dedup.dedup_lines(
        documents(spark, enumerate(map("\n".join, (originals, variants))))
    )
    assert sorted(collect_tuples(deduped_df.select("doc_id", "text"))) == [
        (0, "\n".join(originals)),
        (1, ""),
    ]
    assert 0 < max(lookup_sizes) <= 16 * len(originals + variants)
