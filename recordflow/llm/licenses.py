"""License scans: identifier tags, notice phrases and license expressions in texts.

An Aho-Corasick automaton finds all notice phrases in a text's words at once,
another the tags that introduce a license expression. Expressions are parsed by
a shunting yard and evaluated: may a reader who accepts permissive terms only
use the text?
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.staging import in_small_batches

#: Phrases whose places and labels are always reported, as words.
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
#: Further notices, as words, and the license each names.
NOTICE_PHRASES = {
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
    "isc license": "isc",
    "boost software license": "bsl",
    "the unlicense": "unlicense",
    "released into the public domain": "public-domain",
    "cc0 1 0": "cc0",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "creative commons attribution": "cc-by",
    "all rights reserved": "proprietary",
}
#: What introduces a license expression, in lower case.
TAGS = ("spdx-license-identifier:", "license-expression:")
#: Identifiers of licenses that have neither a digit nor a hyphen in them.
PLAIN_IDENTIFIERS = {
    "curl", "hpnd", "icu", "ijg", "isc", "json", "libtiff", "mit", "ncsa", "openssl", "postgresql", "proprietary",
    "ruby", "tcl", "unlicense", "vim", "wtfpl", "zlib",
}
#: Families, by how an identifier starts, that allow any use with attribution at most.
PERMISSIVE = (
    "mit", "apache", "bsd", "isc", "bsl", "unlicense", "public-domain", "cc0", "0bsd", "zlib", "python", "cc-by",
)
#: Families, by how an identifier starts, that restrict use in spite of the list above.
RESTRICTED = ("cc-by-nc", "cc-by-nd", "cc-by-sa")

#: Confidence that a text carries a license, given one sign of each kind.
TAG_SCORE, PHRASE_SCORE = 0.95, 0.6

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
# Everything but digits, letters and non-ASCII bytes separates words.
_WORDS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in _LOWER)
_EXPRESSION = re.compile(r"[ \t]*([\w.+:() \t-]+)")
_TOKEN = re.compile(r"[()]|[^\s()]+")
_BINDING = {"with": 3, "and": 2, "or": 1}


def is_identifier(word: str) -> bool:
    """Whether a word in lower case can name a license, and is no common word of a text."""
    return word in PLAIN_IDENTIFIERS or re.fullmatch(r"[a-z0-9][a-z0-9.+]*(?:-[a-z0-9.+:]+)+|[a-z]*[0-9][a-z0-9.+]*", word) is not None


def parse_expression(text: str) -> list[str] | None:
    """The longest license expression that ``text`` starts with, in postfix order.

    WITH binds closest, then AND, then OR; parentheses group. Operators are
    recognised in any case. Returns None where no expression starts.
    """
    output, waiting = [], []
    whole, pending = 0, []  # the longest expression so far: a part of the output, and operators left
    operand_next = True
    depth = 0
    for found in _TOKEN.finditer(text):
        token = found[0]
        word = token.lower()
        if operand_next:
            if token == "(":
                waiting.append(token)
                depth += 1
                continue
            if token == ")" or word in _BINDING or not (waiting[-1:] == ["with"] or is_identifier(word)):
                break
            output.append(word)
            operand_next = False
        elif token == ")":
            if not depth:
                break
            while waiting[-1] != "(":
                output.append(waiting.pop())
            waiting.pop()
            depth -= 1
        elif word in _BINDING:
            while waiting and waiting[-1] != "(" and _BINDING[waiting[-1]] >= _BINDING[word]:
                output.append(waiting.pop())
            waiting.append(word)
            operand_next = True
        else:
            break
        if not depth and not operand_next:
            # Outside parentheses at most one operator of each kind is waiting.
            whole, pending = len(output), waiting[::-1]
    return output[:whole] + pending if whole else None


def is_permissive(license_id: str) -> bool:
    return license_id.startswith(PERMISSIVE) and not license_id.startswith(RESTRICTED)


def allows_use(postfix: list[str]) -> bool:
    """Whether permissive terms suffice: both sides of AND, either side of OR.

    An exception after WITH loosens its license but doesn't make it permissive.
    """
    values: list[bool] = []
    for token in postfix:
        if token in _BINDING:
            right, left = values.pop(), values.pop()
            values.append({"with": left, "and": left and right, "or": left or right}[token])
        else:
            values.append(is_permissive(token))
    return values[0]


def licenses_of(postfix: list[str]) -> set[str]:
    """The licenses that an expression names, without operators and exceptions."""
    # An exception comes right before its WITH.
    return {
        word for word, after in pairwise([*postfix, ""]) if word not in _BINDING and after != "with"
    }


def _automaton(patterns: dict[str, object]):
    from ahocorasick import Automaton

    automaton = Automaton()
    for pattern, value in patterns.items():
        automaton.add_word(pattern, (len(pattern), value))
    automaton.make_automaton()
    return automaton


class LicenseScanner:
    """Scans one text at a time; built once per task."""

    def __init__(self) -> None:
        phrases = {phrase: (label, False) for phrase, label in NOTICE_PHRASES.items()}
        phrases |= {phrase: (label, True) for phrase, label in BASE_PHRASES.items()}
        # Spaces around a phrase keep it from starting or ending inside a word.
        self._phrases = _automaton({f" {phrase} ": value for phrase, value in phrases.items()})
        self._tags = _automaton({tag: tag for tag in TAGS})

    def scan(self, text: str | None) -> tuple:
        raw = (text or "").encode("utf-8", "surrogatepass")
        words = raw.translate(_WORDS).split()
        line = b" ".join([b"", *words, b""]).decode("utf-8", "surrogatepass")
        starts, base, found = [], set(), []
        word = at = 0
        hits = sorted((end + 1 - size, size, *value) for end, (size, value) in self._phrases.iter(line))
        longest = {start: size for start, size, _, _ in hits}
        for start, size, label, is_base in hits:
            if size < longest[start] and not is_base:
                continue  # the beginning of a longer notice
            # The number of spaces before a phrase is the number of its first word.
            word += line.count(" ", at, start)
            at = start
            found.append(label)
            if is_base:
                starts.append(word)
                base.add(label)
        expressions = []
        lowered = raw.translate(_LOWER).decode("utf-8", "surrogatepass")
        tags = [(end + 1 - size, end + 1) for end, (size, _) in self._tags.iter(lowered)]
        for (_, start), (stop, _) in pairwise([*tags, (len(lowered), 0)]):
            match = _EXPRESSION.match(lowered, start, stop)
            postfix = parse_expression(match[1]) if match else None
            if postfix:
                expressions.append(postfix)
        labels = set(found).union(*map(licenses_of, expressions))
        score = 1 - (1 - TAG_SCORE) ** len(expressions) * (1 - PHRASE_SCORE) ** len(set(found))
        usable = None
        if labels:
            usable = all(map(allows_use, expressions)) and all(map(is_permissive, found))
        return (
            len(words), len(starts), starts[0] if starts else None, starts[-1] if starts else None,
            ",".join(sorted(base)), ",".join(sorted(labels)), score, usable,
            sorted({" ".join(postfix) for postfix in expressions}),
        )


RESULT_FIELDS = [
    ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
    ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()), ("permissive", pa.bool_()),
    ("expressions", pa.list_(pa.string())),
]
RESULT_SCHEMA = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
    "labels string, score double, permissive boolean, expressions array<string>"
)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Scans each whole text of ``docs`` (doc_id, text).

    Returns, per row: n_words; n_base, first_word and last_word, the number of
    places of base phrases and the first and last word at which one starts;
    base_labels and labels, the licenses found, sorted and comma-joined; score,
    how surely the text carries a license; permissive, whether all it names
    allow any use (null without a license); expressions in postfix order. A
    null text counts as empty. Repeated rows are scanned each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner()
        for batch in batches:
            rows = [scanner.scan(text) for text in batch.column("text").to_pylist()]
            columns = list(zip(*rows)) or [[]] * len(RESULT_FIELDS)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, kind) for c, (_, kind) in zip(columns, RESULT_FIELDS))],
                names=["doc_id", *(name for name, _ in RESULT_FIELDS)],
            )

    return in_small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, RESULT_SCHEMA)
