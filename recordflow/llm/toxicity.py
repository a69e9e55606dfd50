"""Toxic texts by weak supervision.

Many weak voters each look at one sign of a text: a lexicon word, a word stem
or a pattern such as an insult aimed at the reader.  Words and stems are taken
from labelled examples, so any language's terms are learned from its data.  A
generative label model estimates how accurate each voter is and how voters
depend on each other, and turns their votes into posterior labels.  A linear
classifier trained on those posteriors scores every text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from heapq import heapify, heappop, heapreplace

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.texts import by_text
from recordflow.session import checkpointed
from recordflow.tasks import ship_by_value

ship_by_value(__name__)

#: Labelled texts that the models are fitted on at most; scoring and counting use all rows.
MAX_EXAMPLES = 20_000
#: Signs are taken as voters until every text with label 1 has this many.
SIGNS_PER_TEXT = 3
STEM_CHARS = (4, 5, 6)
#: English insults, as a lexicon that needs no examples.
INSULTS = "clown disgusting dumb fool garbage idiot jerk loser moron pathetic scum stupid trash ugly worthless"
_INSULT = "(?:" + INSULTS.replace(" ", "|") + ")"
PATTERNS = {
    "aimed at the reader": rf"\byou(?:'re| are)? (?:a |an |such |so )*{_INSULT}\b",
    "piled up in a sentence": rf"\b{_INSULT}\b[^.!?\n]{{1,80}}\b{_INSULT}\b",
}
_WORD = re.compile(r"\w+")


def signs_of(word: str) -> list[str]:
    """The word and its stems, stems marked with a hyphen."""
    return [word, *(f"{word[:n]}-" for n in STEM_CHARS if len(word) > n)]


def _signs(texts: list) -> pa.Array:
    found = []
    for text in texts:
        words = set(_WORD.findall(text.lower())) if text else ()
        found.append(list({s for w in words for s in signs_of(w)}))
    return pa.array(found, pa.list_(pa.string()))


def covering(signs_in: list[list[int]], worth: list[float], times: int = SIGNS_PER_TEXT) -> list[int]:
    """Numbers of the signs that together cover all texts, the best first.

    ``signs_in`` lists each text's signs.  A text counts until ``times`` chosen
    signs are in it, so many signs of the same texts, such as the words of a
    much-copied one, do not crowd out the rest, and as many signs are chosen as the texts need.
    """
    texts_of = defaultdict(list)
    for text, signs in enumerate(signs_in):
        for sign in signs:
            texts_of[sign].append(text)
    wanted, chosen = [times] * len(signs_in), []

    def gain(sign: int) -> float:
        return worth[sign] * sum(wanted[t] for t in texts_of[sign])

    waiting = [(-gain(sign), sign) for sign in texts_of]
    heapify(waiting)
    while waiting:
        known, sign = waiting[0]
        if (now := -gain(sign)) > known:  # gains only fall, so one that still leads is the largest
            heapreplace(waiting, (now, sign))
            continue
        heappop(waiting)
        if now >= 0:
            break
        chosen.append(sign)
        for text in texts_of[sign]:
            wanted[text] = max(0, wanted[text] - 1)
    return chosen


def choose_signs(examples: DataFrame, text: str, label: str) -> list[str]:
    """The words and stems that mark label 1 best: frequent there, rare elsewhere, and in different texts.

    Signs are counted once per text.  Those of label 0 are only counted when
    they occur with label 1 too, which keeps the second count small.
    """
    signs = by_text(lambda: _signs, "array<string>")
    found = checkpointed(examples.select(F.monotonically_increasing_id().alias("id"), label, signs(text).alias("signs")))
    each = found.select("id", label, F.explode("signs").alias("sign"))
    ones = each.where(F.col(label) == 1).groupBy("sign").agg(F.count("*").alias("ones")).where("ones >= 3")
    shared = each.where(F.col(label) == 0).join(ones.select("sign"), "sign", "left_semi")
    both = ones.join(shared.groupBy("sign").agg(F.count("*").alias("zeros")), "sign", "left")
    worth = F.expr("ln((ones + 0.5) / (coalesce(zeros, 0) + 0.5))")
    telling = both.where("ones > 4 * coalesce(zeros, 0)").withColumn("worth", worth)
    best = checkpointed(telling.select("sign", "worth"))
    # Signs of at least three texts of a bounded sample, and which texts have them.
    names = {r.sign: (i, r.worth) for i, r in enumerate(best.orderBy("sign").collect())}
    rows = each.where(F.col(label) == 1).join(best, "sign").groupBy("id").agg(F.collect_list("sign").alias("signs"))
    signs_in = [[names[s][0] for s in r.signs] for r in rows.collect()]
    chosen = covering(signs_in, [w for _, w in names.values()])
    return [[*names][i] for i in chosen]


@dataclass
class Voters:
    """Votes of lexicon words, stems and patterns on a text."""

    signs: list[str]

    def __post_init__(self):
        names = [*dict.fromkeys([*self.signs, *INSULTS.split()])]
        self.number = {s: i for i, s in enumerate(names)}
        self.patterns = [re.compile(p) for p in PATTERNS.values()]
        self.size = len(names) + len(self.patterns)
        self._seen: dict[str, tuple[int, ...]] = {}

    def votes(self, text: str | None) -> list[int]:
        """Numbers of the voters that call the text toxic; the others abstain."""
        if not text:
            return []
        text = text.lower()
        words, seen = set(_WORD.findall(text)), self._seen
        if len(seen) > 500_000:
            seen.clear()
        for w in words.difference(seen):
            seen[w] = tuple(self.number[s] for s in signs_of(w) if s in self.number)
        found = {i for hits in map(seen.__getitem__, words) if hits for i in hits}
        if found:  # each pattern names an insult
            first = self.size - len(self.patterns)
            found |= {first + i for i, p in enumerate(self.patterns) if p.search(text)}
        return sorted(found)


def label_posteriors(votes: np.ndarray, prior: np.ndarray, rounds: int = 10) -> np.ndarray:
    """Posterior probability of label 1 for each row of ``votes`` (0/1, one column per voter).

    The generative model: a voter speaks up at one rate on texts with label 1
    and at another on the rest (its accuracy), and voters that tend to speak up
    together on texts with label 1 (their correlation) share one say instead
    of being counted several times.  Silence of a voter tells nothing, silence
    of all does.  Fitted by expectation maximisation from the first guess
    ``prior``.
    """
    p = prior.astype(float)
    spoken = votes.sum(1)
    silent = spoken == 0
    for _ in range(rounds):
        ones, zeros = p.sum() + 1, (1 - p).sum() + 1
        rate1, rate0 = (p @ votes + 0.5) / ones, ((1 - p) @ votes + 0.5) / zeros
        apart = votes - rate1
        together = apart.T @ (apart * p[:, None])
        spread = np.sqrt(np.maximum(np.diag(together), 1e-9))
        together = np.clip(together / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(together, 1)
        voices = ((votes @ together) * votes).sum(1) / np.maximum(spoken, 1)
        says = votes @ np.log(rate1 / rate0) / np.maximum(voices, 1)
        hush = np.log((p @ silent + 0.5) / ones) - np.log(((1 - p) @ silent + 0.5) / zeros)
        logit = np.log(ones / zeros) + np.where(silent, hush, says)
        p = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return p


def fit_linear(votes: np.ndarray, target: np.ndarray, steps: int = 1500, ridge: float = 1e-5) -> np.ndarray:
    """Weights and, last, the bias of a logistic regression on soft labels."""
    x = np.hstack([votes, np.ones((len(votes), 1))])
    w, speed = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    rate = 4 / max(np.linalg.eigvalsh(x.T @ x / len(x))[-1], 1e-9)
    for _ in range(steps):
        gradient = x.T @ (1 / (1 + np.exp(-x @ w)) - target) / len(x) + ridge * np.append(w[:-1], 0)
        speed = 0.9 * speed - 0.1 * rate * gradient
        w += speed
    return w


@dataclass
class ToxicityModel:
    voters: Voters
    weights: np.ndarray

    def score(self, text: str | None) -> float:
        """Between 0 and 1, higher for texts more likely to be toxic; texts without any vote get the base rate."""
        return float(1 / (1 + np.exp(-(self.weights[self.voters.votes(text)].sum() + self.weights[-1]))))


def fit(examples: DataFrame, text: str, label: str, max_examples: int = MAX_EXAMPLES) -> ToxicityModel:
    """Fit on the labelled rows ``examples``; rows with a null label or text are left out.

    At most about ``max_examples`` rows are used, drawn by a hash of the text,
    and each text counts once.  Without any example the built-in lexicon alone
    decides.
    """
    known = examples.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label")).dropna()
    share = min(1.0, max_examples / max(1, known.count()))
    drawn = checkpointed(known.where(F.expr(f"pmod(xxhash64(text), 1000000) < {share * 1e6}")).dropDuplicates(["text"]))
    voters = Voters(choose_signs(drawn, "text", "label"))
    votes = by_text(lambda: lambda texts: pa.array([voters.votes(t) for t in texts], pa.list_(pa.int32())), "array<int>")
    rows = drawn.select(votes("text").alias("votes"), "label").collect()  # numbers only, of a bounded sample
    matrix, labels = np.zeros((len(rows) + 2, voters.size)), np.zeros(len(rows) + 2)
    for i, r in enumerate(rows):
        matrix[i, r.votes] = 1
        labels[i] = r.label
    matrix[-1] = labels[-1] = 1  # one made-up example of each kind keeps every voter's sign known
    return ToxicityModel(voters, fit_linear(matrix, label_posteriors(matrix, labels)))


def scorer(model: ToxicityModel):
    """Column function: a text column to its toxicity score."""
    return by_text(lambda: lambda texts: pa.array([model.score(t) for t in texts], pa.float64()), "double")
