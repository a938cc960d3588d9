"""Byte automata from regular expressions.

Understands literals, classes, groups with ``|`` and the quantifiers ``?``, ``*``,
``+``, ``{m}`` and ``{m,}``, which is what scanning rules for ASCII tokens need.
Expressions become one non-deterministic automaton, which subset construction makes
deterministic and partition refinement minimal.
"""

from __future__ import annotations

import numpy as np

_ANY_CASE = {c: c.lower() + c.upper() for c in map(chr, range(97, 123))}


def any_case(word: str) -> str:
    """An expression for ``word`` with letters in either case."""
    return "".join(f"[{_ANY_CASE[c]}]" if c in _ANY_CASE else c for c in word)


class _Graph:
    """States with edges on byte sets and edges that read nothing."""

    def __init__(self):
        self.reads: list[list[tuple[frozenset[int], int]]] = []
        self.skips: list[list[int]] = []

    def state(self) -> int:
        self.reads.append([])
        self.skips.append([])
        return len(self.reads) - 1

    def add(self, pattern: str, start: int) -> int:
        """Attach ``pattern`` behind ``start`` and return its end state."""
        self.pattern, self.at = pattern, 0
        end = self._choice(start)
        if self.at != len(pattern):
            raise ValueError(f"unexpected {pattern[self.at]!r} at {self.at} in {pattern!r}")
        return end

    def _peek(self) -> str:
        return self.pattern[self.at : self.at + 1]

    def _choice(self, start: int) -> int:
        ends = [self._sequence(start)]
        while self._peek() == "|":
            self.at += 1
            ends.append(self._sequence(start))
        if len(ends) == 1:
            return ends[0]
        end = self.state()
        for e in ends:
            self.skips[e].append(end)
        return end

    def _sequence(self, start: int) -> int:
        end = self.state()
        self.skips[start].append(end)
        while self._peek() not in ("", "|", ")"):
            end = self._repeated(end)
        return end

    def _repeated(self, start: int) -> int:
        begin = self.at
        end = self._atom(start)
        after_atom = self.at
        quantifier = self._peek()
        if quantifier not in ("?", "*", "+", "{"):
            return end
        if quantifier == "{":
            close = self.pattern.index("}", self.at)
            low, comma, high = self.pattern[self.at + 1 : close].partition(",")
            least, most = int(low), int(high) if high else None if comma else int(low)
            self.at = close + 1
        else:
            least, most = {"?": (0, 1), "*": (0, None), "+": (1, None)}[quantifier]
            self.at += 1
        rest = self.at

        def again(state: int) -> int:
            self.at = begin
            state = self._atom(state)
            assert self.at == after_atom
            return state

        done = self.state()
        current = start
        if least == 0:
            self.skips[start].append(done)
        for i in range(1, max(least, most or 1) + 1):
            before = current
            current = end if i == 1 else again(before)
            if i >= least:
                self.skips[current].append(done)
        if most is None:
            loop = self.state()
            self.skips[current].append(loop)
            self.skips[again(loop)] += [loop, done]
        self.at = rest
        return done

    def _atom(self, start: int) -> int:
        char = self._peek()
        self.at += 1
        if char == "(":
            end = self._choice(start)
            if self._peek() != ")":
                raise ValueError(f"unclosed group in {self.pattern!r}")
            self.at += 1
            return end
        members = self._class() if char == "[" else frozenset([self._byte(char)])
        end = self.state()
        self.reads[start].append((members, end))
        return end

    def _byte(self, char: str) -> int:
        if char != "\\":
            return ord(char)
        char = self.pattern[self.at]
        self.at += 1
        if char == "x":
            self.at += 2
            return int(self.pattern[self.at - 2 : self.at], 16)
        return ord(char)

    def _class(self) -> frozenset[int]:
        members: set[int] = set()
        while (char := self._peek()) != "]":
            self.at += 1
            low = self._byte(char)
            if self._peek() == "-" and self.pattern[self.at + 1] != "]":
                self.at += 2
                members.update(range(low, self._byte(self.pattern[self.at - 1]) + 1))
            else:
                members.add(low)
        self.at += 1
        return frozenset(members)


class Automaton:
    """A minimal deterministic automaton for several expressions at once.

    ``moves[state * n_classes + byte_class[byte]]`` is the next state and
    ``accepts[state]`` has bit ``k`` set when expression ``k`` ends there.  States with
    any bit set have the highest numbers, from ``first_accepting`` on.  A ``search``
    automaton lets matches begin anywhere; without it, the text must match from its
    start, and ``dead`` is the state that no match leaves (-1 if there is none).
    """

    def __init__(self, patterns: list[str], search: bool):
        graph = _Graph()
        start = graph.state()
        final = {}
        for k, pattern in enumerate(patterns):
            final[graph.add(pattern, start)] = k
        sets = {members for edges in graph.reads for members, _ in edges}
        signs = [tuple(b in s for s in sets) for b in range(256)]
        kinds = {sign: i for i, sign in enumerate(dict.fromkeys(signs))}
        self.byte_class = np.array([kinds[s] for s in signs], dtype=np.uint8)
        example = {k: b for b, k in enumerate(self.byte_class.tolist())}
        self.n_classes = len(kinds)

        def closed(states: set[int]) -> frozenset[int]:
            todo, seen = list(states), set(states)
            while todo:
                for nxt in graph.skips[todo.pop()]:
                    if nxt not in seen:
                        seen.add(nxt)
                        todo.append(nxt)
            return frozenset(s for s in seen if graph.reads[s] or s in final)

        first = closed({start})
        number, order, moves = {first: 0}, [first], []
        for subset in order:  # grows while subsets are found
            row = []
            for kind in range(self.n_classes):
                byte = example[kind]
                reached = {to for s in subset for members, to in graph.reads[s] if byte in members}
                target = closed(reached) | first if search else closed(reached)
                if target not in number:
                    number[target] = len(order)
                    order.append(target)
                row.append(number[target])
            moves.append(row)
        accepts = np.array([sum(1 << final[s] for s in subset if s in final) for subset in order])
        self._minimise(np.array(moves), accepts)

    def _minimise(self, moves: np.ndarray, accepts: np.ndarray) -> None:
        """Merge states that no continuation tells apart."""
        _, group = np.unique(accepts, return_inverse=True)
        while True:
            _, finer = np.unique(np.column_stack([group, group[moves]]), axis=0, return_inverse=True)
            finer = finer.reshape(-1)
            if finer.max() == group.max():
                break
            group = finer
        _, example = np.unique(group, return_index=True)
        order = np.argsort(accepts[example] > 0, kind="stable")
        place = np.empty(len(order), dtype=np.int64)
        place[order] = np.arange(len(order))
        self.accepts = accepts[example][order]
        table = place[group[moves[example][order]]]
        self.start = int(place[group[0]])
        self.first_accepting = int(np.searchsorted(self.accepts > 0, True))
        dead = np.flatnonzero((table == np.arange(len(table))[:, None]).all(axis=1) & (self.accepts == 0))
        self.dead = int(dead[0]) if len(dead) else -1
        self.resets = (table == self.start).all(axis=0)[self.byte_class]
        self.moves = table.reshape(-1).astype(np.int32)

    def longest(self, data: bytes, at: int) -> int:
        """End of the longest match that begins at ``at``, or -1."""
        state, end = self.start, -1
        moves, kinds, n = self.move_list, self.class_list, self.n_classes
        for i in range(at, len(data)):
            state = moves[state * n + kinds[data[i]]]
            if state == self.dead:
                break
            if state >= self.first_accepting:
                end = i + 1
        return end

    def prepare(self) -> Automaton:
        """Plain lists, which single steps read faster than arrays."""
        self.move_list, self.class_list = self.moves.tolist(), self.byte_class.tolist()
        return self

    def hits(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions after whose byte some expression ends, and the bits of those.

        One pass over ``data``: it is cut behind bytes that bring every state back to the
        start, and thousands of the pieces take their steps together.
        """
        kinds = self.byte_class[data]
        resets = np.flatnonzero(self.resets[data])
        wanted = np.arange(0, len(data), max(256, len(data) // 4096))
        at = np.searchsorted(resets, wanted)
        starts = np.unique(np.concatenate([[0], resets[at[at < len(resets)]] + 1]))
        starts = starts[starts < len(data)]
        lengths = np.diff(np.append(starts, len(data)))
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        states = np.full(len(starts), self.start, dtype=np.int64)
        active = len(starts)
        found, where = [], []
        for step in range(int(lengths[0]) if len(lengths) else 0):
            while lengths[active - 1] <= step:
                active -= 1
            here = starts[:active] + step
            now = self.moves[states[:active] * self.n_classes + kinds[here]]
            states[:active] = now
            if now.max() >= self.first_accepting:
                ended = np.flatnonzero(now >= self.first_accepting)
                where.append(here[ended])
                found.append(self.accepts[now[ended]])
        if not where:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        where, found = np.concatenate(where), np.concatenate(found)
        order = np.argsort(where)
        return where[order], found[order]
