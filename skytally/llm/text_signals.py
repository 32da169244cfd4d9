"""Word and line counts used as input signals for text quality rules."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from skytally.llm.batches import (
    WordBatch,
    hash_integers,
    apply_batch_udf,
    find_run_starts,
)
from skytally.llm.frames import with_struct_fields

SIGNALS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a run of eight that the text holds more than once, its first place included",
    "n_lines": "lines with a word",
    "n_prose_words": "words of letters and ordinary punctuation that differ from the word before",
    "n_stop_words": "common function words",
    "n_letterless_words": "words without a letter",
    "n_capital_words": "words wholly in capitals",
    "n_loud_words": "words with a run of exclamation marks, question marks or symbols",
    "n_echo_words": "words that equal the word before",
}
REPEAT_WINDOW = 8
PLAIN_WORD_PATTERN = r"""^[("'«„“¿¡]?\pL[\pL\pM'’-]*[)"»“”]?[.,;:!?]?[)"»“”]?$"""

# The most common function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that it for with as was on be",
    "der die das und zu den von mit ist nicht ein eine für im sich",
    "le la les de des du et un une est en que pour dans pas",
    "el los las y del se por con para no una es su",
)


def with_signals(docs: DataFrame) -> DataFrame:
    """Add the ``SIGNALS`` columns, computed over each full ``text``. All signals are 0 for null or empty text."""
    schema = ", ".join(f"{name} bigint" for name in SIGNALS)
    return with_struct_fields(
        docs, apply_batch_udf(docs.sparkSession, lambda: measure, "text", schema)
    )


def measure(texts: pa.Array) -> pa.StructArray:
    """Compute the signals for a batch of texts. Patterns are matched once per distinct word."""
    words = WordBatch.of(texts)
    vocabulary = words.distinct
    n_lines, n_distinct_lines = _count_lines(texts)
    is_consecutive_repeat = np.ones(len(words.ids), bool)
    is_consecutive_repeat[find_run_starts(words.owners << 32 | words.ids)] = False
    is_plain_word = pc.match_substring_regex(vocabulary, PLAIN_WORD_PATTERN).to_numpy(
        zero_copy_only=False
    )[words.ids]
    signals = {
        "n_words": np.diff(words.bounds),
        "word_chars": words.total(pc.utf8_length(vocabulary)),
        "n_symbols": words.total(pc.count_substring_regex(vocabulary, "[#*$%&|<>]")),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": words.per_text(_repeated_window_mask(words)),
        "n_lines": n_lines,
        "n_prose_words": words.per_text(is_plain_word & ~is_consecutive_repeat),
        "n_stop_words": words.total(
            pc.is_in(vocabulary, pa.array(" ".join(STOP_WORDS).split()))
        ),
        "n_letterless_words": words.total(
            pc.invert(pc.match_substring_regex(vocabulary, r"\pL"))
        ),
        "n_capital_words": words.total(pc.utf8_is_upper(vocabulary)),
        "n_loud_words": words.total(
            pc.match_substring_regex(vocabulary, "[!?#*$%&|<>]{2}")
        ),
        "n_echo_words": words.per_text(is_consecutive_repeat),
    }
    return pa.StructArray.from_arrays(
        [pa.array(signals[name], pa.int64()) for name in SIGNALS], list(SIGNALS)
    )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines = WordBatch.from_lists(pc.split_pattern(texts.fill_null(""), "\n"))
    has_word = ~pc.ascii_is_space(lines.distinct).to_numpy(zero_copy_only=False)[
        lines.ids
    ]
    distinct_keys = np.unique((lines.owners << 32 | lines.ids)[has_word])
    return lines.per_text(has_word), np.bincount(
        distinct_keys >> 32, minlength=len(texts)
    )


def _repeated_window_mask(words: WordBatch) -> np.ndarray:
    """Return a mask of words in windows that repeat within the same text. Windows are compared by 64-bit hash."""
    starts, hashes = words.windows(
        hash_integers(words.owners << 32 | words.ids), REPEAT_WINDOW
    )
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = pa.array(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    )
    starts = starts[
        pc.is_in(pa.array(hashes), duplicate_hashes).to_numpy(zero_copy_only=False)
    ]
    mask = np.zeros(len(words.ids), bool)
    for offset in range(REPEAT_WINDOW):
        mask[starts + offset] = True
    return mask
