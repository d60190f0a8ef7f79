"""Byte automata: building them from patterns, and running them over many texts.

A rule is an ordinary ``re`` pattern over bytes. ``compile_rules`` joins all
rules in one nondeterministic automaton that may start a match anywhere, turns
it into a deterministic one by subset construction, and merges equal states.
``run_lanes`` steps a transition table over many byte ranges at once, so a
text is read once whatever the number of rules.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from re import _constants as op
from re import _parser as parser

import numpy as np


@dataclass
class Automaton:
    """``table[state * 256 + byte]`` is the next state; state 0 is the start.
    ``accepts[state]`` has bit r set where a match of rule r ends. ``resets``
    marks the bytes that lead to state 0 from everywhere."""

    table: np.ndarray
    accepts: np.ndarray
    resets: np.ndarray


def _byte_set(items: Sequence, ignore_case: bool) -> frozenset[int]:
    found: set[int] = set()
    negate = False
    for kind, value in items:
        if kind is op.NEGATE:
            negate = True
        elif kind is op.LITERAL:
            found.add(value)
        elif kind is op.RANGE:
            found.update(range(value[0], value[1] + 1))
        else:
            raise ValueError(f"a rule can't use {kind}")
    if ignore_case:
        found |= {b ^ 32 for b in found if chr(b).isalpha() and b < 128}
    return frozenset(set(range(256)) - found if negate else found)


class _Rules:
    """A nondeterministic automaton with byte steps and free steps."""

    def __init__(self) -> None:
        self.steps: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.steps.append([])
        self.free.append([])
        return len(self.steps) - 1

    def add(self, parsed: Sequence, at: int, ignore_case: bool) -> int:
        """Append a parsed pattern behind state ``at``; returns its end."""
        for kind, value in parsed:
            if kind in (op.LITERAL, op.IN):
                end = self.state()
                items = value if kind is op.IN else [(kind, value)]
                self.steps[at].append((_byte_set(items, ignore_case), end))
            elif kind is op.SUBPATTERN:
                end = self.add(value[3], at, ignore_case)
            elif kind is op.BRANCH:
                end = self.state()
                for choice in value[1]:
                    self.free[self.add(choice, at, ignore_case)].append(end)
            elif kind is op.MAX_REPEAT:
                least, most, body = value
                end = at
                for _ in range(least):
                    end = self.add(body, end, ignore_case)
                if most is op.MAXREPEAT:
                    loop = self.state()
                    self.free[end].append(loop)
                    self.free[self.add(body, loop, ignore_case)].append(loop)
                    end = loop
                else:
                    last = self.state()
                    for _ in range(most - least):
                        self.free[end].append(last)
                        end = self.add(body, end, ignore_case)
                    self.free[end].append(last)
                    end = last
            else:
                raise ValueError(f"a rule can't use {kind}")
            at = end
        return at

    def closure(self, states: set[int]) -> frozenset[int]:
        todo, seen = list(states), set(states)
        while todo:
            for nxt in self.free[todo.pop()]:
                if nxt not in seen:
                    seen.add(nxt)
                    todo.append(nxt)
        return frozenset(s for s in seen if self.steps[s] or s in self.ends)

    ends: dict[int, int]


def compile_rules(patterns: Sequence[bytes]) -> Automaton:
    """One minimal deterministic automaton for all patterns together."""
    rules = _Rules()
    rules.ends = {}
    start = rules.state()
    for number, pattern in enumerate(patterns):
        parsed = parser.parse(pattern)
        begin = rules.state()
        rules.free[start].append(begin)
        ignore_case = bool(parsed.state.flags & 2)  # re.IGNORECASE
        rules.ends[rules.add(parsed, begin, ignore_case)] = 1 << number

    first = rules.closure({start})
    numbers, todo, rows = {first: 0}, [first], []
    while todo:
        current = todo.pop(0)
        reached: dict[int, set[int]] = defaultdict(lambda: {start})
        for state in current:
            for chars, nxt in rules.steps[state]:
                for byte in chars:
                    reached[byte].add(nxt)
        row = np.zeros(256, np.int64)
        closed: dict[frozenset[int], int] = {}
        for byte, states in reached.items():
            if (key := frozenset(states)) not in closed:
                target = rules.closure(states)
                if target not in numbers:
                    numbers[target] = len(numbers)
                    todo.append(target)
                closed[key] = numbers[target]
            row[byte] = closed[key]
        rows.append(row)
    table = np.array(rows)
    accepts = np.array([sum({rules.ends[s] for s in states if s in rules.ends}) for states in numbers])

    # Merge states that no input tells apart, by refining classes until stable.
    group = np.unique(accepts, return_inverse=True)[1]
    while True:
        finer = np.unique(np.column_stack([group, group[table]]), axis=0, return_inverse=True)[1].ravel()
        if finer.max() == group.max():
            break
        group = finer
    _, leader = np.unique(group, return_index=True)
    order = np.argsort(leader)  # the start state stays number 0
    name = np.empty(len(order), np.int64)
    name[order] = np.arange(len(order))
    table = name[group[table[leader[order]]]]
    return Automaton(table.astype(np.int32).ravel(), accepts[leader[order]], (table == 0).all(axis=0))


def run_lanes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray,
              step: Callable[[np.ndarray, int, np.ndarray], None]) -> None:
    """Visit many ranges of ``symbols`` side by side, one symbol each a time.

    ``step(lanes, place, values)`` gets the still running lanes (the longest
    first, always a prefix of the same order), and their current symbols.
    """
    order = np.argsort(starts - ends, kind="stable")
    lengths = (ends - starts)[order]
    at = starts[order].copy()
    running = len(order) - np.searchsorted(lengths[::-1], np.arange(lengths[0] if len(order) else 0), "right")
    for place, n in enumerate(running):
        step(order[:n], place, symbols[at[:n] + place])
