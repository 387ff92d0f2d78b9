"""Probabilistic automata inferred from example strings by merging states of their prefix tree."""

from __future__ import annotations

from math import log, sqrt

# Characters are read as one of these classes; any other character stands for itself.
CLASSES = {**{c: "9" for c in "0123456789"}, **{c: "a" for c in "abcdef"}, **{c: "z" for c in "ghijklmnopqrstuvwxyz"}, **{c: "Z" for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}}


class Automaton:
    """States with counts of visits, endings and transitions by character class."""

    def __init__(self, examples: list[str], alpha: float = 0.01):
        self.visits: list[int] = [0]
        self.ends: list[int] = [0]
        self.next: list[dict[str, int]] = [{}]
        self.taken: list[dict[str, int]] = [{}]
        for text in sorted(examples):
            self._add(text)
        self._merge(alpha)

    def _add(self, text: str) -> None:
        state = 0
        self.visits[0] += 1
        for c in text:
            c = CLASSES.get(c, c)
            if c not in self.next[state]:
                self.next[state][c] = len(self.visits)
                self.visits.append(0)
                self.ends.append(0)
                self.next.append({})
                self.taken.append({})
            self.taken[state][c] = self.taken[state].get(c, 0) + 1
            state = self.next[state][c]
            self.visits[state] += 1
        self.ends[state] += 1

    def _alike(self, a: int, b: int, bound: float) -> bool:
        """Whether two states and all that follows them may have the same distribution (Hoeffding's bound)."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n, m = self.visits[a], self.visits[b]
            if not n or not m:
                continue
            limit = bound * (1 / sqrt(n) + 1 / sqrt(m))
            if abs(self.ends[a] / n - self.ends[b] / m) > limit:
                return False
            for c in self.taken[a].keys() | self.taken[b].keys():
                if abs(self.taken[a].get(c, 0) / n - self.taken[b].get(c, 0) / m) > limit:
                    return False
                if c in self.next[a] and c in self.next[b]:
                    todo.append((self.next[a][c], self.next[b][c]))
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Add the counts of a subtree to a state and to what follows it."""
        todo = [(into, tree)]
        while todo:
            a, b = todo.pop()
            self.visits[a] += self.visits[b]
            self.ends[a] += self.ends[b]
            for c, n in self.taken[b].items():
                self.taken[a][c] = self.taken[a].get(c, 0) + n
                if c in self.next[a]:
                    todo.append((self.next[a][c], self.next[b][c]))
                else:
                    self.next[a][c] = self.next[b][c]

    def _merge(self, alpha: float) -> None:
        bound = sqrt(0.5 * log(2 / alpha))
        settled = [0]
        while True:
            known = set(settled)
            border = [(self.visits[t], -t, s, c) for s in settled for c, t in self.next[s].items() if t not in known]
            if not border:
                self._keep(settled)
                return
            _, tree, source, c = max(border)
            tree = -tree
            for state in settled:
                if self._alike(state, tree, bound):
                    self.next[source][c] = state
                    self._fold(state, tree)
                    break
            else:
                settled.append(tree)

    def _keep(self, states: list[int]) -> None:
        """Drop the merged states and renumber the rest."""
        number = {s: i for i, s in enumerate(states)}
        self.visits, self.ends, self.taken = ([of[s] for s in states] for of in (self.visits, self.ends, self.taken))
        self.next = [{c: number[t] for c, t in self.next[s].items()} for s in states]

    def likelihood(self, text: str) -> float:
        """Mean log-probability of a character; what the automaton has never seen counts as one in a thousand."""
        state, total = 0, 0.0
        for c in text:
            c = CLASSES.get(c, c)
            seen = self.taken[state].get(c, 0)
            total += log((seen + 1e-3) / (self.visits[state] + 1))
            state = self.next[state].get(c, 0)
        return total / max(len(text), 1)
