"""Synthetic test documents: random prose and edge-case rows that every operator must handle."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.helpers import make_df

SCHEMA = "doc_id bigint, text string, source string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu ré ñö".split()

# Names that collide with the operators' temporary columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    *"row result node label bucket part block weight offset identity key place value tie axis cut position".split(),
    "odd.name",
)


def words(seed, n_words):
    rng = random.Random(seed)
    return [
        (
            rng.choice(["the", "of", "and", "to"])
            if rng.random() < 0.25
            else "".join(rng.choices(SYLLABLES, k=3))
        )
        for _ in range(n_words)
    ]


def prose(seed, n_words=120, words_per_line=30):
    tokens = words(seed, n_words)
    return "\n".join(
        " ".join(tokens[start : start + words_per_line]) + "."
        for start in range(0, n_words, words_per_line)
    )


def replace_random_words(text, seed, n_replacements):
    """Return ``text`` with ``n_replacements`` randomly chosen words replaced."""
    tokens, rng = text.split(" "), random.Random(seed)
    for i in rng.sample(range(len(tokens)), n_replacements):
        tokens[i] = "".join(rng.choices(SYLLABLES, k=3))
    return " ".join(tokens)


EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "a",
    "\n\nend\n",
    "no\u00a0break\u2003em \x1c \x85 \x00 nul  two   three ",
    "日本語の文章には空白がない。" * 9,
    "Ünïcödé İß ﬁ 😀🧮 it's <|endoftext|> <s> 12345",
    "z" * 3000,
    prose("long", 40_000, 4000),
)

# The texts above, plus null IDs, a duplicate row, an ID with two texts, a text with two IDs, and min/max IDs.
EDGE_CASE_ROWS = (
    *(
        (i, text, None if i % 3 == 0 else "odd")
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ),
    (None, prose("no id"), "odd"),
    (None, None, None),
    (50, prose("twice"), "é"),
    (50, prose("twice"), "é"),
    (50, prose("same id"), ""),
    (-(2**63), prose("shared"), "Z"),
    (2**63 - 1, prose("shared"), "Z"),
)


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    return make_df(spark, [(*row, "web")[:3] for row in rows], SCHEMA)


def with_conflicting_columns(df):
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(rows):
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def read_documents(data_dir):
    return pq.read_table(f"{data_dir}/documents.parquet").to_pylist()


def brute_force_components(nodes, are_linked):
    """Find connected components by pairwise comparison."""
    components = []
    for node in nodes:
        adjacent = [
            component
            for component in components
            if any(are_linked(node, other) for other in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [frozenset([node]).union(*adjacent)]
    return set(components)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df):
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(df))
