"""Probabilistic automata for the formats of strings, inferred from examples.

The examples form a prefix tree whose edges carry counts.  Two states are merged if their
distributions of next characters, and those of the states below, differ no more than chance
explains (Hoeffding's bound).  What is left is a small automaton that tells how likely a string of
this format is.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterable

STOP = ""
CONFIDENCE = 0.05


class FormatAutomaton:
    def __init__(self, examples: Iterable[str]):
        self.counts: list[dict[str, int]] = [{}]
        self.next: list[dict[str, int]] = [{}]
        for example in examples:
            state = 0
            for c in example:
                if c not in self.next[state]:
                    self.next[state][c] = len(self.next)
                    self.counts.append({})
                    self.next.append({})
                self.counts[state][c] = self.counts[state].get(c, 0) + 1
                state = self.next[state][c]
            self.counts[state][STOP] = self.counts[state].get(STOP, 0) + 1
        self._merge()

    def _merge(self) -> None:
        settled, waiting = [0], deque((0, c) for c in sorted(self.next[0]))
        while waiting:
            state, c = waiting.popleft()
            child = self.next[state][c]
            if child in settled:
                continue
            for other in settled:
                if self._compatible(other, child):
                    self.next[state][c] = other
                    self._fold(other, child)
                    known = set(settled)
                    waiting = deque(dict.fromkeys([*waiting, *((s, x) for s in settled for x in sorted(self.next[s]) if self.next[s][x] not in known)]))
                    break
            else:
                settled.append(child)
                waiting.extend((child, x) for x in sorted(self.next[child]))

    def _compatible(self, a: int, b: int) -> bool:
        """b is the root of a part of the tree, so the walk ends."""
        pairs = [(a, b)]
        spread = math.sqrt(math.log(2 / CONFIDENCE) / 2)
        while pairs:
            a, b = pairs.pop()
            n, m = sum(self.counts[a].values()), sum(self.counts[b].values())
            if not n or not m:
                continue
            limit = spread * (n ** -0.5 + m ** -0.5)
            if limit >= 1:
                continue
            if any(abs(self.counts[a].get(c, 0) / n - self.counts[b].get(c, 0) / m) > limit for c in {*self.counts[a], *self.counts[b]}):
                return False
            pairs += [(self.next[a][c], child) for c, child in self.next[b].items() if c in self.next[a]]
        return True

    def _fold(self, into: int, state: int) -> None:
        pairs = [(into, state)]
        while pairs:
            into, state = pairs.pop()
            for c, n in self.counts[state].items():
                self.counts[into][c] = self.counts[into].get(c, 0) + n
            for c, child in self.next[state].items():
                if c in self.next[into]:
                    pairs.append((self.next[into][c], child))
                else:
                    self.next[into][c] = child

    def compiled(self) -> list[dict[str, tuple[float, int]]]:
        """For each state that can be reached, by character the logarithm of its chance and the next state."""
        place, order = {0: 0}, [0]
        for state in order:
            for child in self.next[state].values():
                if child not in place:
                    place[child] = len(order)
                    order.append(child)
        return [{c: (math.log(n / sum(self.counts[s].values())), place.get(self.next[s].get(c, 0), 0)) for c, n in self.counts[s].items()}
                for s in order]


def log_chance(automaton: list[dict[str, tuple[float, int]]], text: str, unseen: float, least: float = -math.inf) -> float:
    """Logarithm of the chance of the string, its end included; below ``least`` it need not be exact.

    A character that no example has at a state gets the chance ``unseen`` and returns to the start.
    """
    state, total, other = 0, 0.0, (math.log(unseen), 0)
    for c in text:
        chance, state = automaton[state].get(c, other)
        total += chance
        if total < least:
            return total
    return total + automaton[state].get(STOP, other)[0]
