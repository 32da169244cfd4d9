"""Detect licence notices and SPDX tags in text and score how restrictive their terms are.

A single Aho-Corasick automaton matches any number of phrases in one pass over the text. The text after a tag is parsed
as an SPDX expression. Prose notices also form expressions, as in "the MIT license or the Apache license".
"""

from __future__ import annotations

import re
import string
from collections.abc import Mapping
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from skytally.llm import licence_expressions as expressions
from skytally.llm.batches import apply_batch_udf
from skytally.llm.frames import with_struct_fields

SPDX_TAG = "spdx"

# Maps common notice phrases, in lowercase, to their licence family.
LICENCE_PHRASES = {
    "spdx license identifier": SPDX_TAG,
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "apache license": "apache",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "cc0": "cc0",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "released into the public domain": "unlicense",
    "all rights reserved": "all-rights-reserved",
    "classpath exception": "classpath-exception",
}

SCHEMA = """
    n_words bigint,
    notices array<struct<phrase string, label string, word bigint, start bigint, end bigint>>,
    licences array<string>,
    expression string,
    restriction double
"""

# A word is a run of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(SEPARATORS),
)
TAG_SEPARATOR_PATTERN = re.compile(r"[ \t:=\"']*")
CONJUNCTION_PATTERN = re.compile(
    r"(?:(?:version|v?\d+|license) )*(and|or|with)(?: (?:at your option|under|the|a|an))*"
)


class Notice(NamedTuple):
    """A phrase match, with the index of its first ``word`` and its span in code points."""

    phrase: str
    label: str
    word: int
    start: int
    end: int


def scan_licences(
    docs: DataFrame, phrases: Mapping[str, str] = LICENCE_PHRASES
) -> DataFrame:
    """Scan the full ``text`` of each row and add licence columns. Requires no shuffle.

    * ``n_words``: the word count, splitting on ASCII whitespace and punctuation.
    * ``notices``: all phrase matches, including overlapping ones. Matching is case-insensitive for A-Z.
    * ``licences``: the sorted licence families found in notices and tags.
    * ``expression``: all licence statements joined by AND, or null if there are none.
    * ``restriction``: the expression's score, from 0 (no terms found) to 1 (no use granted).

    A tag with a malformed expression is treated as the licence ``unknown``. Null and empty texts have no words or
    notices. Rows are scanned independently, so IDs and duplicate rows do not affect the result.
    """
    phrases = {
        _normalize_text(phrase).strip(" "): label for phrase, label in phrases.items()
    }
    if not phrases or "" in phrases:
        raise ValueError("give at least one phrase, each with at least one word")
    result_type = to_arrow_type(StructType.fromDDL(SCHEMA))

    def build_scanner():
        automaton = ahocorasick.Automaton()
        for phrase, label in phrases.items():
            automaton.add_word(
                f" {phrase} ",
                (len(phrase) + 1, phrase.encode("latin-1").decode(), label),
            )
        automaton.make_automaton()
        return lambda texts: pa.array(
            [_scan(text or "", automaton) for text in texts.to_pylist()], result_type
        )

    return with_struct_fields(
        docs, apply_batch_udf(docs.sparkSession, build_scanner, "text", SCHEMA)
    )


def _normalize_text(text: str) -> str:
    """Lowercase ASCII letters and surround words with single spaces. The result has one character per UTF-8 byte."""
    return b" ".join(
        [b"", *text.encode().translate(NORMALIZATION_TABLE).split(), b""]
    ).decode("latin-1")


def _scan(text: str, automaton: ahocorasick.Automaton) -> tuple:
    normalized = _normalize_text(text)
    n_words = normalized.count(" ") - 1
    matches = sorted(
        (end - length, -length, phrase, label)
        for end, (length, phrase, label) in automaton.iter(normalized)
    )
    if not matches:
        return n_words, [], [], None, 0.0
    spans = [word.span() for word in WORD_PATTERN.finditer(text)]
    notices, word_index, prev_position = [], 0, 0
    for position, _, phrase, label in matches:
        word_index = word_index + normalized.count(" ", prev_position, position)
        prev_position = position
        notices.append(
            Notice(
                phrase,
                label,
                word_index,
                spans[word_index][0],
                spans[word_index + phrase.count(" ")][1],
            )
        )
    terms = expressions.combine_statements(
        [
            expressions.evaluate_or_unknown(tokens)
            for tokens in _extract_statements(text, notices)
        ]
    )
    licences = terms.families | {
        notice.label for notice in notices if notice.label != SPDX_TAG
    }
    return n_words, notices, sorted(licences), terms.text, terms.restriction


def _extract_statements(text: str, notices: list[Notice]) -> list[list[str]]:
    """Return a token list for each SPDX expression and each sequence of notices joined only by conjunctions."""
    statements: list[list[str]] = []
    cursor, in_prose = 0, False
    for notice in notices:
        if notice.start < cursor:
            continue
        if notice.label == SPDX_TAG:
            tokens, cursor = expressions.tokenize_expression(
                text, TAG_SEPARATOR_PATTERN.match(text, notice.end).end()
            )
            statements.append(tokens)
            in_prose = False
            continue
        conjunction = in_prose and CONJUNCTION_PATTERN.fullmatch(
            _normalize_text(text[cursor : notice.start]).strip()
        )
        if conjunction and (
            conjunction[1] != "with" or expressions.is_exception(notice.label)
        ):
            statements[-1] += [conjunction[1], notice.label]
        else:
            statements.append([notice.label])
        cursor, in_prose = notice.end, True
    return statements
