"""Secrets in texts, found through an inverted index of character trigrams.

Each rule's regular expression implies a Boolean query: trigrams that any match must
contain.  Every slice of the documents gets an index of the trigrams that the rules ask
for; intersecting its postings leaves the few texts that can match, and only those are
searched with the expression.  A rule that implies no trigram is tried on every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from re import _constants as kinds
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakeward.llm import scan

_GAP = "\0"
_MOST_ALTERNATIVES = 64


@dataclass(frozen=True)
class SecretRule:
    """``pattern`` with the least length of a match, or of its group ``sized``.  ASCII letters
    match in either case with ``any_case``."""

    kind: str
    pattern: str
    least: int = 0
    sized: int = 0
    any_case: bool = False

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))


#: Assignments of passwords and keys, access key ids and long hexadecimal strings; then
#: published token formats of common services and private key headers.
RULES = (
    SecretRule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2, True),
    SecretRule("access", r"AKIA[A-Z0-9]+", 20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    SecretRule("private_key", r"-----BEGIN (?:RSA |EC |DSA |OPENSSH )?PRIVATE KEY-----"),
    SecretRule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)


def _alternatives(parsed) -> list[str]:
    """The literal texts that a match can consist of, with gaps for what is not fixed."""
    out = [""]
    for op, arg in parsed:
        if op is kinds.LITERAL:
            part = [chr(arg)]
        elif op is kinds.SUBPATTERN:
            part = _alternatives(arg[3])
        elif op is kinds.BRANCH:
            part = [x for branch in arg[1] for x in _alternatives(branch)]
        elif op in (kinds.MAX_REPEAT, kinds.MIN_REPEAT) and arg[:2] == (0, 1):
            part = ["", *_alternatives(arg[2])]
        elif op in (kinds.MAX_REPEAT, kinds.MIN_REPEAT) and arg[0] > 0:
            part = [x + _GAP for x in _alternatives(arg[2])]
        else:
            part = [_GAP]
        out = [a + b for a in out for b in part] if len(out) * len(part) <= _MOST_ALTERNATIVES else [a + _GAP for a in out]
    return out


def trigram_query(rule: SecretRule) -> list[frozenset[bytes]]:
    """Sets of trigrams, in lower case: a match contains all of at least one set.  Empty when
    some match need not contain any trigram."""
    sets = {frozenset(run[i : i + 3].lower().encode() for run in text.split(_GAP) for i in range(len(run) - 2))
            for text in _alternatives(parser.parse(rule.pattern))}
    if frozenset() in sets or any(len(t) != 3 for s in sets for t in s):
        return []
    return sorted((s for s in sets if not any(other < s for other in sets)), key=sorted)


def _code(trigram: bytes) -> int:
    return trigram[0] << 16 | trigram[1] << 8 | trigram[2]


def _postings(data: np.ndarray, offsets: np.ndarray, wanted: np.ndarray, fold: np.ndarray) -> dict[int, np.ndarray]:
    """The rows that contain each wanted trigram, sorted."""
    if len(data) < 3:
        return {}
    low = fold[data]
    codes = low[:-2] << 16 | low[1:-1] << 8 | low[2:]
    at = np.flatnonzero(wanted[codes])
    row = np.searchsorted(offsets, at, side="right") - 1
    inside = at + 3 <= offsets[row + 1]
    pairs = np.unique(codes[at[inside]].astype(np.int64) << 32 | row[inside])
    starts = np.flatnonzero(np.append(True, pairs[1:] >> 32 != pairs[:-1] >> 32)) if len(pairs) else []
    return {int(part[0] >> 32): part & 0xFFFFFFFF for part in np.split(pairs, starts[1:])} if len(pairs) else {}


def _find(rules: tuple):
    def run(batches):
        queries = [trigram_query(rule) for rule in rules]
        patterns = [rule.compiled() for rule in rules]
        wanted = np.zeros(1 << 24, bool)
        wanted[[_code(t) for query in queries for s in query for t in s]] = True
        fold = np.arange(256, dtype=np.int32)
        fold[65:91] += 32
        none = np.zeros(0, np.int64)
        for batch in batches:
            column = batch.column("text")
            spans: list[list] = [[] for _ in range(len(column))]
            for first, data, offsets in scan.text_slices(column):
                texts = column.slice(first, len(offsets) - 1).to_pylist()
                postings = _postings(data, offsets, wanted, fold)
                for order, (rule, query, pattern) in enumerate(zip(rules, queries, patterns, strict=True)):
                    rows = range(len(texts))
                    if query:
                        found = set()
                        for trigrams in query:
                            held = sorted((postings.get(_code(t), none) for t in trigrams), key=len)
                            some = held[0]
                            for other in held[1:]:
                                some = np.intersect1d(some, other, assume_unique=True)
                            found.update(some.tolist())
                        rows = sorted(found)
                    for k in rows:
                        for m in pattern.finditer(texts[k] or ""):
                            if len(m[rule.sized]) >= rule.least:
                                spans[first + k].append((m.start(), order, rule.kind, m.end()))
            rows = [[{"kind": kind, "start": start, "end": end} for start, _, kind, end in sorted(row)] for row in spans]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "spans": pa.array(rows, pa.list_(pa.struct(
                [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))})

    return run


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """``(doc_id, spans)`` for every row of ``docs`` (``doc_id``, ``text``): the places of its
    secrets as ``(kind, start, end)`` in characters, end exclusive, by start and then in the
    order of the rules.

    Matches of one rule do not overlap; those of different rules can.  Null and empty texts
    have no spans.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _find(tuple(rules)), "doc_id long, spans array<struct<kind: string, start: long, end: long>>")
