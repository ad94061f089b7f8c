"""Find credentials in texts with one automaton for all rules.

One pass over the bytes of a text, from its end to its start, marks every place
where a match of any rule begins.  Only there are matches measured: per rule the
leftmost match is followed to its longest end, and the search goes on behind it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.automaton import Automaton, compile_patterns


@dataclass(frozen=True)
class Rule:
    """``least`` is the shortest match that counts.

    With ``tail``, it is the shortest run of value characters at the match's end
    instead: the number of places where the match could have ended.  A match
    that is too short is dropped, but still uses up its text.  ``rest`` is an
    expression for what belongs to the secret behind the match, if it is there.
    """

    kind: str
    pattern: str
    least: int = 1
    tail: bool = False
    rest: bytes = b""


BASE_RULES = (
    Rule(
        "assign",
        r"([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]"
        r"|[Aa][Pp][Ii]_?[Kk][Ee][Yy])[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9+/_.=-]+",
        least=6,
        tail=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
_BREAK = rb"(?:\s|\\[rn])"  # line breaks are often written as \n, or lost
_CODE = rb"[A-Za-z0-9+/=]"
#: What follows the first line of a private key: two kinds of settings, long lines of code, a shorter one, the last line.
KEY_LINES = (
    rb"(?:" + _BREAK + rb"++(?:Proc-Type|DEK-Info): [\w, -]++)*+(?:(?:" + _BREAK + rb"++" + _CODE + rb"{16,}+)++"
    rb"(?:" + _BREAK + rb"++" + _CODE + rb"{1,15}+(?=" + _BREAK + rb"*+-----END|[\r\n]|\\[rn]|\Z))?+)?+"
    rb"(?:" + _BREAK + rb"*+-----END [A-Z ]*PRIVATE KEY-----)?+"
)
#: Credentials with a fixed, public prefix: signed web tokens, repository tokens and whole private keys.
MORE_RULES = (
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", least=40),
    Rule("repo", r"gh[oprsu]_[A-Za-z0-9]+", least=40),
    Rule("key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", rest=KEY_LINES),
)
RULES = BASE_RULES + MORE_RULES

Span = tuple[int, int, int]


class Scanner:
    """All rules as transition arrays."""

    def __init__(self, rules: tuple[Rule, ...] = RULES) -> None:
        self.rules = rules
        patterns = [rule.pattern for rule in rules]
        starts = compile_patterns(patterns, backwards=True, anywhere=True)
        self._classes = starts.byte_class.tobytes()
        self._rows = self._linked(starts)
        self._rests = [re.compile(rule.rest) for rule in rules]
        self._ends = [self._plain(compile_patterns([pattern])) for pattern in patterns]

    @staticmethod
    def _linked(automaton: Automaton) -> list[list]:
        """Each row holds the next rows themselves, and last the rules that begin there."""
        rows: list[list] = [[] for _ in automaton.table]
        for row, following, bits in zip(rows, automaton.table.tolist(), automaton.accepts.tolist(), strict=True):
            row += [rows[state] for state in following] + [bits]
        return rows

    @staticmethod
    def _plain(automaton: Automaton) -> tuple[bytes, list[list[int]], list[int], int]:
        """Transition array of one rule, its accepting states and the state without a way out."""
        table, accepts = automaton.table, automaton.accepts
        dead = [k for k, row in enumerate(table) if (row == k).all() and not accepts[k]]
        return automaton.byte_class.tobytes(), table.tolist(), accepts.tolist(), dead[0] if dead else -1

    def byte_spans(self, data: bytes) -> list[Span]:
        """(start, rule number, end) of all matches, in this order."""
        row, marks = self._rows[0], []
        at = len(data)
        for code in data.translate(self._classes)[::-1]:
            row = row[code]
            at -= 1
            if row[-1]:
                marks.append((at, row[-1]))
        spans = []
        for number, rule in enumerate(self.rules) if marks else ():
            free = 0
            for start, bits in reversed(marks):
                if bits >> number & 1 and start >= free:
                    free, places = self._longest(number, data, start)
                    free = self._rests[number].match(data, free).end()
                    if (places if rule.tail else free - start) >= rule.least:
                        spans.append((start, number, free))
        return sorted(spans)

    def _longest(self, number: int, data: bytes, start: int) -> tuple[int, int]:
        """Longest end of the match at ``start``, and how many ends it has."""
        classes, table, accepts, dead = self._ends[number]
        state, end, places = 0, start, 0
        for at in range(start, len(data)):
            state = table[state][classes[data[at]]]
            if state == dead:
                break
            if accepts[state]:
                end, places = at + 1, places + 1
        return end, places

    def spans(self, text: str) -> list[Span]:
        """Like ``byte_spans``, counted in code points."""
        data = text.encode("utf-8", "surrogatepass")
        found = self.byte_spans(data)
        if not found or len(data) == len(text):
            return found
        first_bytes = (np.frombuffer(data, np.uint8) & 0xC0) != 0x80
        points = np.concatenate([[0], np.cumsum(first_bytes)]).tolist()
        return [(points[start], number, points[end]) for start, number, end in found]


@cache
def scanner() -> Scanner:
    """The scanner for ``RULES``, compiled once in each Python worker."""
    return Scanner()


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{RULES[number].kind}:{start}:{end}" for start, number, end in spans)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every whole text: doc_id, one count per base rule, base_sha256 and spans.

    ``spans`` lists kind:start:end in code points, end exclusive, by start and
    rule; ``base_sha256`` is the hash of the same list for the base rules alone.
    A null text counts as empty.  Rows stay apart even if they repeat; other
    columns are ignored.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        find = scanner().spans
        for batch in batches:
            found = [find(text or "") for text in batch["text"]]
            base = [[span for span in spans if span[1] < len(BASE_RULES)] for spans in found]
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"]}
                | {f"n_{rule.kind}": [sum(s[1] == k for s in spans) for spans in base] for k, rule in enumerate(BASE_RULES)}
                | {
                    "base_sha256": [hashlib.sha256(_joined(spans).encode()).hexdigest() for spans in base],
                    "spans": [_joined(spans) for spans in found],
                }
            )

    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(scan, schema)


def redact(text: Column, mark: str = "<secret>") -> Column:
    """``text`` with every secret replaced by ``mark``; overlapping secrets share one mark, null stays null."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series) -> pd.Series:
        find = scanner().spans

        def clean(value: str | None) -> str | None:
            spans = find(value) if value else None
            if not spans:
                return value
            parts, done = [], 0
            for start, _, end in spans:
                if start >= done:
                    parts += [value[done:start], mark]
                done = max(done, end)
            return "".join([*parts, value[done:]])

        return texts.map(clean, na_action="ignore")

    return cut(text)
