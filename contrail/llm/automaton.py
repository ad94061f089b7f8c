"""Compile several byte patterns into one minimal deterministic automaton.

The pattern language is the part of regular expressions that rules of fixed
syntax need: literals, ``\\xNN``, character classes, groups, ``|``, ``?``, ``*``,
``+``, ``{m}`` and ``{m,}``.  Patterns match bytes and may not match nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def parse(pattern: str) -> tuple:
    """Syntax tree: ("set", bytes), ("cat", [...]), ("alt", [...]), ("star", node) or ("opt", node)."""
    node, rest = _alternatives(pattern)
    if rest:
        raise ValueError(f"unexpected {rest!r} in {pattern!r}")
    return node


def _alternatives(text: str) -> tuple[tuple, str]:
    options = []
    while True:
        parts = []
        while text and text[0] not in "|)":
            node, text = _atom(text)
            node, text = _repeated(node, text)
            parts.append(node)
        options.append(("cat", parts))
        if not text.startswith("|"):
            return (("alt", options) if len(options) > 1 else options[0]), text
        text = text[1:]


def _atom(text: str) -> tuple[tuple, str]:
    if text[0] == "(":
        node, text = _alternatives(text[1:])
        if not text.startswith(")"):
            raise ValueError("missing )")
        return node, text[1:]
    if text[0] == "[":
        members: set[int] = set()
        text = text[1:]
        while text[0] != "]":
            low, text = _byte(text)
            high = low
            if text[0] == "-" and text[1] != "]":
                high, text = _byte(text[1:])
            members.update(range(low, high + 1))
        return ("set", frozenset(members)), text[1:]
    code, text = _byte(text)
    return ("set", frozenset([code])), text


def _byte(text: str) -> tuple[int, str]:
    if text.startswith("\\x"):
        return int(text[2:4], 16), text[4:]
    if text[0] == "\\":
        return ord(text[1]), text[2:]
    return ord(text[0]), text[1:]


def _repeated(node: tuple, text: str) -> tuple[tuple, str]:
    if text[:1] == "?":
        return ("opt", node), text[1:]
    if text[:1] == "*":
        return ("star", node), text[1:]
    if text[:1] == "+":
        return ("cat", [node, ("star", node)]), text[1:]
    if text[:1] == "{":
        bounds, text = text[1:].split("}", 1)
        least, comma, _ = bounds.partition(",")
        return ("cat", [node] * int(least) + [("star", node)] * bool(comma)), text
    return node, text


class _Positions:
    """Nondeterministic automaton: per state, the byte moves and the free moves."""

    def __init__(self) -> None:
        self.moves: list[tuple[frozenset[int], int] | None] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.moves.append(None)
        self.free.append([])
        return len(self.moves) - 1

    def add(self, node: tuple, start: int, backwards: bool) -> int:
        """Attach ``node`` behind ``start``; returns the state in which it has matched."""
        kind, what = node
        if kind == "set":
            here, end = self.state(), self.state()
            self.free[start].append(here)
            self.moves[here] = (what, end)
            return end
        if kind == "cat":
            for part in reversed(what) if backwards else what:
                start = self.add(part, start, backwards)
            return start
        end = self.state()
        if kind == "alt":
            for option in what:
                self.free[self.add(option, start, backwards)].append(end)
            return end
        loop = self.state()
        self.free[start] += [loop, end]
        last = self.add(what, loop, backwards)
        self.free[last] += [end] + [loop] * (kind == "star")
        return end

    def closure(self, states: set[int]) -> frozenset[int]:
        todo, seen = list(states), set(states)
        while todo:
            for state in self.free[todo.pop()]:
                if state not in seen:
                    seen.add(state)
                    todo.append(state)
        return frozenset(seen)


@dataclass(frozen=True)
class Automaton:
    """``table[state, byte_class[byte]]`` is the next state; ``accepts[state]`` has one bit per pattern."""

    byte_class: np.ndarray
    table: np.ndarray
    accepts: np.ndarray


def compile_patterns(patterns: list[str], backwards: bool = False, anywhere: bool = False) -> Automaton:
    """Subset construction over all patterns together, then minimisation.  State 0 is the start.

    ``backwards`` matches reversed patterns (to be fed bytes from the end);
    ``anywhere`` lets a match begin at every byte.
    """
    nfa = _Positions()
    start = nfa.state()
    final = {nfa.add(parse(pattern), start, backwards): 1 << k for k, pattern in enumerate(patterns)}
    sets = {move[0] for move in nfa.moves if move}
    signature = [tuple(byte in members for members in sets) for byte in range(256)]
    classes = {key: k for k, key in enumerate(dict.fromkeys(signature))}
    byte_class = np.array([classes[key] for key in signature], dtype=np.uint8)
    sample = [signature.index(key) for key in classes]

    first = nfa.closure({start})
    numbers, todo, rows = {first: 0}, [first], []
    while len(rows) < len(todo):
        subset, row = todo[len(rows)], []
        moves = [nfa.moves[s] for s in subset if nfa.moves[s]]
        for byte in sample:
            after = nfa.closure({end for members, end in moves if byte in members} | ({start} if anywhere else set()))
            if after not in numbers:
                numbers[after] = len(todo)
                todo.append(after)
            row.append(numbers[after])
        rows.append(row)
    accepts = np.array([sum(bit for state, bit in final.items() if state in subset) for subset in todo])
    return _minimal(byte_class, np.array(rows), accepts)


def _minimal(byte_class: np.ndarray, table: np.ndarray, accepts: np.ndarray) -> Automaton:
    """Merge states that no input tells apart, by refining the partition until it is stable."""
    block = np.unique(accepts, return_inverse=True)[1].reshape(-1)
    while True:
        finer = np.unique(np.column_stack([block, block[table]]), axis=0, return_inverse=True)[1].reshape(-1)
        if finer.max() == block.max():
            break
        block = finer
    order = {b: k for k, b in enumerate(dict.fromkeys(block.tolist()))}  # the start stays 0
    block = np.array([order[b] for b in block.tolist()])
    _, members = np.unique(block, return_index=True)
    return Automaton(byte_class, block[table][members], accepts[members])
