"""Minimal acyclic transducers: sorted term lists that map a term to its place in the list."""

from __future__ import annotations

import io
from collections.abc import Iterable

import numpy as np

from recordflow.tasks import ship_by_value

ship_by_value(__name__)

#: Byte strings followed through a transducer at a time.
RUNS_AT_ONCE = 1 << 16


class Transducer:
    """A minimal acyclic automaton whose outputs along a term's path add up to the term's ordinal.

    Equal endings share their states, so it is far smaller than the list.  Each
    state has a bitmap of the bytes that lead on, in four words of 64 bits, and the
    number of its first edge in each word; the bits before a byte's own count
    the edges to skip.
    """

    def __init__(self, leads_on, first_edge, target, output, final):
        self.leads_on, self.first_edge, self.target, self.output, self.final = leads_on, first_edge, target, output, final

    @classmethod
    def build(cls, terms: Iterable[bytes]) -> Transducer:
        """The transducer of distinct ``terms`` in ascending byte order.

        Terms are added one by one.  The states behind the place where a term
        leaves the previous one can no longer change: each becomes one with an
        equal state that exists, or a new one.
        """
        known: dict[tuple, int] = {}  # whether a term ends here, and the edges: number of the state
        open_states, last = [[False, []]], b""

        def close(depth: int):
            while len(open_states) > depth + 1:
                ends, edges = open_states.pop()
                state = known.setdefault((ends, *edges), len(known))
                open_states[-1][1].append((last[len(open_states) - 1], state))

        for term in terms:
            shared = next((i for i, (a, b) in enumerate(zip(term, last)) if a != b), min(len(term), len(last)))
            close(shared)
            open_states.extend([False, []] for _ in term[shared:])
            open_states[-1][0] = True
            last = term
        close(0)
        root = (open_states[0][0], *open_states[0][1])
        known.pop(root, None)
        known[root] = len(known)  # the root is the last state
        return cls._packed(list(known))

    @classmethod
    def _packed(cls, states: list[tuple]) -> Transducer:
        edges = sum(len(s) - 1 for s in states)
        leads_on = [0] * (4 * len(states))
        first_edge = np.zeros(4 * len(states), np.int32)
        target, output = np.zeros(edges, np.int32), np.zeros(edges, np.int32)
        below, at = [0] * len(states), 0  # terms that end in or behind each state
        for state, (ends, *edges_of) in enumerate(states):
            terms, quarter = int(ends), 0
            for byte, next_state in edges_of:
                while quarter <= byte >> 6:
                    first_edge[4 * state + quarter] = at
                    quarter += 1
                leads_on[4 * state + (byte >> 6)] |= 1 << (byte & 63)
                target[at], output[at] = next_state, terms
                terms += below[next_state]
                at += 1
            below[state] = terms
        return cls(np.array(leads_on, np.uint64), first_edge, target, output, np.array([s[0] for s in states]))

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **vars(self))
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Transducer:
        return cls(**np.load(io.BytesIO(data)))

    def ordinals(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The ordinal of each byte string ``data[start:end]``, -1 for those that are no term."""
        parts = [
            self._ordinals(data, starts[i : i + RUNS_AT_ONCE], ends[i : i + RUNS_AT_ONCE])
            for i in range(0, len(starts), RUNS_AT_ONCE)
        ]
        return np.concatenate(parts) if parts else np.zeros(0, np.int64)

    def _ordinals(self, data, starts, ends) -> np.ndarray:
        found = np.full(len(starts), -1, np.int64)
        run, at, end = np.arange(len(starts)), starts, ends
        state, total = np.full(len(starts), len(self.final) - 1), np.zeros(len(starts), np.int64)
        while len(run):
            read = at == end
            if read.any():
                terms = read & self.final[state]
                found[run[terms]] = total[terms]
                run, at, end, state, total = (x[~read] for x in (run, at, end, state, total))
            byte = data[at]
            word = state * 4 + (byte >> 6)
            leads_on, bit = self.leads_on[word], np.uint64(1) << (byte & 63).astype(np.uint64)
            goes = np.flatnonzero(leads_on & bit)
            edge = self.first_edge[word[goes]] + np.bitwise_count(leads_on[goes] & (bit[goes] - np.uint64(1)))
            run, at, end = run[goes], at[goes] + 1, end[goes]
            state, total = self.target[edge].astype(np.int64), total[goes] + self.output[edge]
        return found
