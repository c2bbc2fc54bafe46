"""Licence notices and identifier tags in texts."""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from edgeloom.sources.tables import read_table

# Phrases that name a licence, as lower-case words.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
MORE_PHRASES = {
    "bsd license": "bsd", "mozilla public license": "mpl", "cc by": "cc-by", "cc by nc": "cc-by-nc", "cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by", "creative commons zero": "cc0", "dedicated to the public domain": "cc0",
    "all rights reserved": "proprietary",
}
# How freely a text under each licence may be used: 1 for any use with a notice, 0 for none.
FREEDOM = {
    "mit": 1.0, "apache": 1.0, "bsd": 1.0, "isc": 1.0, "cc0": 1.0, "unlicense": 1.0, "cc-by": 0.9, "cc-by-sa": 0.6,
    "mpl": 0.6, "lgpl": 0.5, "gpl": 0.3, "agpl": 0.2, "cc-by-nc": 0.1, "proprietary": 0.0,
}
_TAG = "spdx license identifier"
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_EXPRESSION = re.compile(r"spdx-license-identifier[ \t]*:[ \t]*((?:(?!spdx-license-identifier)[^\r\n])*)")
_TOKEN = re.compile(r"\s*([()]|[a-z0-9.+:-]*[a-z0-9+])")
_RANK = {"or": 1, "and": 2, "with": 3}


def licence_family(identifier: str) -> str:
    """``apache`` for ``apache-2.0``, ``cc-by-nc`` for ``cc-by-nc-4.0``."""
    return re.sub(r"-?(\d.*|only|or-later)$", "", identifier.rstrip("+")) or identifier


def parse_expression(text: str) -> list[str] | None:
    """A lower-case licence expression in postfix order (shunting-yard), or None if it is not one.

    ``with`` binds tighter than ``and``, ``and`` tighter than ``or``. A comment end after the expression is ignored.
    """
    out: list[str] = []
    waiting: list[str] = []
    operand_next = True
    for token in _TOKEN.findall(re.sub(r"\*/|-->", " ", text)):
        if token == "(":
            if not operand_next:
                return None
            waiting.append(token)
        elif token == ")" or token in _RANK:
            if operand_next:
                return None
            while waiting and waiting[-1] != "(" and (token == ")" or _RANK[waiting[-1]] >= _RANK[token]):
                out.append(waiting.pop())
            if token == ")":
                if not waiting:
                    return None
                waiting.pop()
            else:
                waiting.append(token)
                operand_next = True
        else:
            if not operand_next:
                return None
            out.append(token)
            operand_next = False
    if operand_next or "(" in waiting:
        return None
    return out + waiting[::-1]


def leading_expression(line: str) -> str:
    """The longest licence expression, in lower case, at the start of a line on which other words may follow.

    An expression that the end of the line cuts short is returned as it is.
    """
    line = re.sub(r"\*/|-->", " ", line).rstrip()
    at, whole, depth, operand_next = 0, 0, 0, True
    while at < len(line):
        found = _TOKEN.match(line, at)
        token = found[1] if found else ""
        closes = token == ")" or token in _RANK
        if not token or closes == operand_next or token == ")" and not depth:
            return line[:whole]
        depth += (token == "(") - (token == ")")
        if token not in ("(", ")"):
            operand_next = closes
        at = found.end()
        if not operand_next and not depth:
            whole = at
    return line


def evaluate_expression(postfix: list[str]) -> tuple[set[str], float]:
    """The licences named and the freedom granted: the better of a choice, the worse of a conjunction.

    An exception after ``with`` halves what its licence withholds.
    """
    stack: list[tuple[set[str], float]] = []
    for token in postfix:
        if token in _RANK:
            (right, r), (left, l) = stack.pop(), stack.pop()
            stack.append((left, (1 + l) / 2) if token == "with" else (left | right, max(l, r) if token == "or" else min(l, r)))
        else:
            family = licence_family(token)
            stack.append(({family}, FREEDOM.get(family, 0.0)))
    return stack[0]


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in [*BASE_PHRASES, *MORE_PHRASES, _TAG]:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan_text(text: str | None, automaton: ahocorasick.Automaton) -> tuple:
    """``n_words, n_base, first_word, last_word, base_labels, labels, score`` of one whole text.

    The score is the freedom left when all notices and tags apply together, and 0 without any. Null is
    an empty text; tags that do not parse are ignored.
    """
    lowered = (text or "").encode().lower().decode()  # bytes lower A-Z alone
    words = _WORD.findall(lowered)
    line = f" {' '.join(words)} "
    base, starts, labels, scores, at, ended, tagged = set(), [], set(), [], 0, 0, False
    for end, phrase in automaton.iter(line):
        ended += line.count(" ", at, end)
        at = end
        if phrase == _TAG:
            tagged = True
        elif phrase in BASE_PHRASES:
            starts.append(ended - len(phrase.split()))
            base.add(BASE_PHRASES[phrase])
        else:
            labels.add(MORE_PHRASES[phrase])
    if "cc-by-nc" in labels or "cc-by-sa" in labels:
        labels.discard("cc-by")  # the longer notice names the licence
    scores = [FREEDOM[name] for name in base | labels]
    for expression in _EXPRESSION.findall(lowered) if tagged else ():
        if postfix := parse_expression(leading_expression(expression)):
            named, freedom = evaluate_expression(postfix)
            labels |= named
            scores.append(freedom)
    return (len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)),
            ",".join(sorted(base | labels)), min(scores, default=0.0))


_COLUMNS = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]


def scan_licences(docs: DataFrame) -> DataFrame:
    """One row per input row: its ``doc_id`` and what ``scan_text`` finds. No shuffle; any table size."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = _automaton()
        for batch in batches:
            found = pd.DataFrame([scan_text(t, automaton) for t in batch["text"]], columns=_COLUMNS)
            found = found.astype({"first_word": "Int64", "last_word": "Int64"})
            found.insert(0, "doc_id", batch["doc_id"].astype("Int64").to_numpy(dtype=object, na_value=None))
            yield found

    return docs.select(docs["doc_id"].cast("long"), "text").mapInPandas(
        scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return scan_licences(read_table(spark, data_dir, "documents"))
