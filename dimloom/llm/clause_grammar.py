"""Weighted finite-state transducers over the word classes of a clause.

Each machine reads one class for each word and writes one, so machines can be
composed: what the first writes, the second reads. The chain below rewrites
insults and threats by what stands around them in their clause.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

#: Word classes that the lexicon gives.
OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = "word", "insult", "threat", "target", "negation", "report"
#: Classes that the chain writes for abuse.
PLAIN, AIMED, DENIED, REPORTED = "plain", "aimed", "denied", "reported"
OUTCOMES = (PLAIN, AIMED, DENIED, REPORTED)


@dataclass(frozen=True)
class Transducer:
    """``arcs[state, read]`` is (next state, written, weight); ``""`` as read stands for any other class.

    Weights add up along a path. ``None`` as written copies what was read.
    """

    arcs: dict[tuple[int, str], tuple[int, str | None, float]]

    def step(self, state: int, symbol: str) -> tuple[int, str, float]:
        state, written, weight = self.arcs.get((state, symbol)) or self.arcs.get((state, ""), (state, None, 0.0))
        return state, symbol if written is None else written, weight


class Chain:
    """The composition of machines; its state has one part for each of them."""

    def __init__(self, *machines: Transducer):
        self.machines = machines
        self.step = lru_cache(maxsize=None)(self._step)

    def _step(self, states: tuple[int, ...], symbol: str) -> tuple[tuple[int, ...], str, float]:
        after, total = [], 0.0
        for machine, state in zip(self.machines, states):
            state, symbol, weight = machine.step(state, symbol)
            after.append(state)
            total += weight
        return tuple(after), symbol, total

    def read(self, symbols: list[str]) -> list[tuple[str, float]]:
        """What the chain writes for each word of a clause, with the weight of that step."""
        states, found = (0,) * len(self.machines), []
        for symbol in symbols:
            states, written, weight = self.step(states, symbol)
            found.append((written, weight))
        return found


#: A negation reaches over the next two words: "not an idiot".
_negation = Transducer({
    **{(state, NEGATION): (3, None, 0.0) for state in range(4)},
    **{(state, ""): (max(0, state - 1), None, 0.0) for state in range(4)},
    **{(state, abuse): (0, DENIED, 0.0) for state in (1, 2, 3) for abuse in (INSULT, THREAT)},
})
#: A target before the abuse aims it; one after it adds to a plain insult. A threat without a target is no abuse.
_target = Transducer({
    (0, TARGET): (1, None, 0.0), (2, TARGET): (1, None, 1.0),
    (0, INSULT): (2, PLAIN, 0.0), (2, INSULT): (2, PLAIN, 0.0), (0, THREAT): (0, OTHER, 0.0), (2, THREAT): (2, OTHER, 0.0),
    (1, INSULT): (1, AIMED, 0.0), (1, THREAT): (1, AIMED, 0.0),
})
#: After "said" or "wrote", abuse is someone else's.
_report = Transducer({
    (0, REPORT): (1, None, 0.0), **{(1, abuse): (1, REPORTED, 0.0) for abuse in (PLAIN, AIMED, DENIED)},
})

CLAUSES = Chain(_negation, _target, _report)

#: Common words of each class in English, German, French and Spanish.
WORDS = {
    INSULT: """idiot moron stupid loser scum trash clown pathetic worthless disgusting dumb
        dumm dummkopf trottel abschaum wertlos erbärmlich widerlich
        stupide crétin ordure minable dégoûtant imbécile
        estúpido idiota basura escoria patético asqueroso imbécil""",
    THREAT: """kill hurt destroy beat töten umbringen verletzen tuer frapper détruire matar golpear destruir""",
    TARGET: """you your yourself du dich dir dein ihr euch tu toi te vous votre tú ti usted vosotros""",
    NEGATION: """not never no isn aren nicht kein keine nie pas jamais aucun nunca jamás ningún""",
    REPORT: """said says wrote called quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó""",
}
