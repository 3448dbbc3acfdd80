"""Probabilistic automata learnt from examples by merging states.

The examples first form a prefix tree.  Its states are then merged, from the
root on, with the first state whose outgoing frequencies do not differ by more
than chance allows (Hoeffding's bound), together with all that follows them.
What remains describes the format that the examples share.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable

#: How sure a difference must be to keep two states apart: smaller merges more.
DOUBT = 0.05
#: Probability of a symbol, or an end, that no example has in this place.
UNSEEN = 1e-4


class _State:
    __slots__ = ("seen", "ended", "moves")

    def __init__(self):
        self.seen, self.ended, self.moves = 0, 0, {}  # symbol -> [times taken, next state]


class Automaton:
    """The likelihood of symbol strings under what the examples have in common."""

    def __init__(self, examples: Iterable[str]):
        root = self._tree(Counter(examples))
        states = self._merged(root)
        numbers = {id(state): n for n, state in enumerate(states)}
        self._moves, self._ends = [], []
        for state in states:
            log = lambda part: math.log(max(part / max(1, state.seen), UNSEEN))
            self._moves.append({symbol: (log(taken), numbers[id(to)]) for symbol, (taken, to) in state.moves.items()})
            self._ends.append(log(state.ended))

    def __len__(self) -> int:
        return len(self._moves)

    def score(self, symbols: str) -> float:
        """Natural logarithm of the probability of ``symbols``; one unknown in its place leaves the state as it is."""
        total, state, unseen = 0.0, 0, math.log(UNSEEN)
        for symbol in symbols:
            move = self._moves[state].get(symbol)
            if move is None:
                total += unseen
            else:
                total += move[0]
                state = move[1]
        return total + self._ends[state]

    @staticmethod
    def _tree(examples: Counter) -> _State:
        root = _State()
        for text, times in sorted(examples.items()):
            state = root
            state.seen += times
            for symbol in text:
                move = state.moves.setdefault(symbol, [0, None])
                move[0] += times
                move[1] = state = move[1] or _State()
                state.seen += times
            state.ended += times
        return root

    @classmethod
    def _merged(cls, root: _State) -> list[_State]:
        """The states left, the first being the start."""
        settled, known = [root], {id(root)}
        while True:
            # The most visited state next to a settled one is judged first.
            edge = [(-move[1].seen, n, symbol) for n, state in enumerate(settled) for symbol, move in state.moves.items() if id(move[1]) not in known]
            if not edge:
                return settled
            _, n, symbol = min(edge)
            move = settled[n].moves[symbol]
            like = next((state for state in settled if cls._alike(state, move[1])), None)
            if like is None:
                settled.append(move[1])
                known.add(id(move[1]))
            else:
                tree, move[1] = move[1], like
                cls._fold(like, tree)

    @staticmethod
    def _alike(one: _State, other: _State) -> bool:
        chance, pairs = math.sqrt(math.log(2 / DOUBT) / 2), [(one, other)]
        while pairs:
            a, b = pairs.pop()
            bound = chance * (a.seen**-0.5 + b.seen**-0.5)
            if abs(a.ended / a.seen - b.ended / b.seen) > bound:
                return False
            for symbol in a.moves.keys() | b.moves.keys():
                (m, to), (n, also) = a.moves.get(symbol, (0, None)), b.moves.get(symbol, (0, None))
                if abs(m / a.seen - n / b.seen) > bound:
                    return False
                if to and also:
                    pairs.append((to, also))
        return True

    @staticmethod
    def _fold(into: _State, tree: _State) -> None:
        pairs = [(into, tree)]
        while pairs:
            a, b = pairs.pop()
            a.seen += b.seen
            a.ended += b.ended
            for symbol, (times, to) in b.moves.items():
                if symbol in a.moves:
                    a.moves[symbol][0] += times
                    pairs.append((a.moves[symbol][1], to))
                else:
                    a.moves[symbol] = [times, to]
