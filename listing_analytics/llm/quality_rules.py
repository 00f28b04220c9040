"""Quality filtering by rules that vote, weighed by weak supervision.

Each rule looks at one statistic of a document. A junk rule abstains, votes "junk" weakly
or votes it strongly; a clean rule votes "clean" or abstains. No labels are used: the share of
clean documents and of each kind of junk, and how often each of them gets which vote, are
estimated by expectation-maximisation over all documents from how the votes agree. A document
is kept when its posterior probability of being clean is at least ``min_clean``, instead of
having to pass every rule.

Some junk breaks one rule and looks clean otherwise, so each junk rule starts with a kind of
junk of its own. A kind that turns out to be less than ``RARE`` of the corpus is given up: a
strong vote that is so seldom seen alone is outvoted by the other rules. What is left of junk is
of a general kind with votes from any rules; several weak ones together can reject a text.

The model needs only the number of documents with each combination of votes, of which there
are at most ``3 ** len(JUNK_RULES) * 2 ** len(CLEAN_RULES)``, whatever the size of the corpus.

Two plain conditions come first, and documents that fail them teach nothing: a text of fewer than ``MIN_WORDS`` words, or with
more than ``MAX_REPEAT_PERCENT`` percent of its words in repeated five-word
windows, fails outright. Null and empty texts have no words and so fail. An empty
table gives an empty result. A very long text is counted whole, at some 40 bytes of
memory per byte. Repeated rows are judged each on its own, all alike.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_analytics.llm import text_arrays as A
from listing_analytics.llm import text_stats
from listing_analytics.llm.documents import filter_documents, per_document
from listing_analytics.session import checkpoint_dir

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

#: name: (numerator, denominator, share from which the rule votes weakly, and strongly)
JUNK_RULES = {
    "symbols": ("n_symbols", "n_words", 0.02, 0.1),
    "shouting": ("n_shouts", "n_words", 0.05, 0.15),
    "capitals": ("n_upper", "word_chars", 0.15, 0.4),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.1, 0.3),
    "digits": ("n_digits", "word_chars", 0.1, 0.3),
    "long_words": ("plain_chars", "n_words", 7.0, 12.0),
}
#: name: (numerator, denominator, lower bound, upper bound)
CLEAN_RULES = {
    "sentences": ("n_stops", "n_words", 0.04, 0.4),
    "word_length": ("plain_chars", "n_words", 3.0, 10.0),
    "lower_case": ("n_lower", "plain_chars", 0.7, np.inf),
}
_LEVELS = [3] * len(JUNK_RULES) + [2] * len(CLEAN_RULES)
_JUNK = np.arange(len(_LEVELS)) < len(JUNK_RULES)
#: How often clean text, general junk, and junk of a rule's own kind get no vote, a weak and a strong one from a junk
#: rule, and no vote or one from a clean rule, to start from. Otherwise a rule's own kind of junk starts like clean text.
_START = {"clean": ([0.98, 0.019, 0.001], [0.1, 0.9, 0.0]), "general": ([0.5, 0.2, 0.3], [0.5, 0.5, 0.0]), "own": [0.02, 0.08, 0.9]}
RARE = 0.005
_BASE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def votes(counts: dict[str, np.ndarray]) -> np.ndarray:
    """One vote combination per document, as a number with a digit per rule."""
    counts = {**counts, "plain_chars": counts["word_chars"] - counts["n_digits"]}  # one long number shall not sway several rules
    code = np.zeros(len(counts["n_words"]), np.int64)
    for top, bottom, weak, strong in JUNK_RULES.values():
        share = counts[top] / np.maximum(counts[bottom], 1)
        code = code * 3 + (share >= weak) + (share >= strong)
    for top, bottom, low, high in CLEAN_RULES.values():
        share = counts[top] / np.maximum(counts[bottom], 1)
        code = code * 2 + ((share >= low) & (share < high))
    return code


def failed_base(counts: dict[str, np.ndarray]) -> np.ndarray:
    return (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"])


def _cast(codes: np.ndarray) -> np.ndarray:
    """The vote of each rule (columns) in each combination (rows)."""
    steps = np.append(np.cumprod(_LEVELS[:0:-1])[::-1], 1)
    return codes[:, None] // steps % _LEVELS


@dataclass
class VoteModel:
    """Class 0 is clean text, class 1 general junk, and each further one a rule's own kind of junk.

    ``odds[c]`` is the log of the class's share over that of clean text, and ``weight[c, r, v]`` what
    vote ``v`` of rule ``r`` adds to it.
    """

    odds: np.ndarray
    weight: np.ndarray

    def classes(self, codes: np.ndarray) -> np.ndarray:
        """Posterior probability of every class (columns) for each vote combination (rows)."""
        total = self.odds + self.weight[:, np.arange(len(_LEVELS)), _cast(codes)].sum(axis=2).T
        chance = np.exp(total - total.max(axis=1, keepdims=True))
        return chance / chance.sum(axis=1, keepdims=True)

    def clean_probability(self, codes: np.ndarray) -> np.ndarray:
        """Posterior probability that a document with these votes is clean."""
        return self.classes(codes)[:, 0]


def _start_rates() -> np.ndarray:
    """How often each class gets each vote of each rule, before any document is seen."""
    clean, general = (np.where(_JUNK[:, None], *(np.array(rates) for rates in _START[name])) for name in ("clean", "general"))
    own = np.repeat(clean[None], len(JUNK_RULES), axis=0)
    own[np.arange(len(JUNK_RULES)), np.arange(len(JUNK_RULES))] = _START["own"]
    return np.concatenate([clean[None], general[None], own])


def fit_votes(codes: np.ndarray, counts: np.ndarray, steps: int = 500, belief: float = 20.0) -> VoteModel:
    """Estimate class shares and vote rates from the number of documents with each vote combination.

    ``belief`` is the number of documents of each class that the starting rates count for,
    however large the corpus. No vote ever counts against what it says, and a rule's own kind of
    junk always breaks that rule.
    """
    start, cast = _start_rates(), _cast(codes)[:, :, None] == np.arange(3)
    own = np.arange(len(JUNK_RULES))  # the rule of each class from the third on

    def model(size: np.ndarray, votes_of: np.ndarray) -> VoteModel:
        rates = np.maximum((votes_of + belief * start) / (size + belief)[:, None, None], 1e-300)
        rates[np.arange(len(own)) + 2, own] = _START["own"]
        weight = np.log(rates / rates[0])
        weight[:, _JUNK, 1:] = np.maximum(weight[:, _JUNK, 1:], 0)
        weight[:, _JUNK, 2] = np.maximum(weight[:, _JUNK, 2], weight[:, _JUNK, 1])  # a strong vote says no less than a weak one
        weight[:, ~_JUNK, 1] = np.minimum(weight[:, ~_JUNK, 1], 0)
        return VoteModel(np.log((size + 0.1) / (size[0] + 0.1)), weight)

    now = model(np.zeros(len(start)), np.zeros(start.shape))
    for _ in range(steps if len(codes) else 0):
        weight = now.classes(codes) * counts[:, None]
        size = weight.sum(axis=0)
        before, now = now, model(size, np.tensordot(weight.T, cast, 1))
        if now.odds.shape == before.odds.shape and np.abs(now.odds - before.odds).max() < 1e-7:
            rare = np.flatnonzero(size[2:] < RARE * counts.sum()) + 2
            if not len(rare):
                break
            least = rare[size[rare].argmin()]  # one at a time: its documents may belong to another kind
            start, own = np.delete(start, least, axis=0), np.delete(own, least - 2)
            now = VoteModel(np.delete(now.odds, least), np.delete(now.weight, least, axis=0))
    return now


def _counts_and_votes(part: A.Slice) -> dict[str, np.ndarray]:
    counts = text_stats.document_counts(part)
    return {n: counts[n] for n in _BASE} | {"base_failed": failed_base(counts), "votes": votes(counts)}


_FIELDS = ", ".join(f"{n} long" for n in _BASE) + ", base_failed boolean, votes long"


def _combinations(voted: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The vote combinations of the documents that meet the plain conditions, and the number with each."""
    rows = voted.where(~F.col("base_failed")).groupBy("votes").count().collect()
    return tuple(np.array([r[i] for r in rows], np.int64) for i in (0, 1))


def judge(documents: DataFrame, min_clean: float = 0.5) -> DataFrame:
    """Word and repeat counts, verdict and posterior of every document.

    Returns ``doc_id``, the base counts, ``base_failed``, ``kept`` and ``clean_probability``, NULL where the
    base conditions fail and no other document has the same votes.
    """
    checkpoint_dir(documents.sparkSession)
    voted = per_document(documents, _counts_and_votes, _FIELDS).checkpoint()
    codes, counts = _combinations(voted)
    chances = fit_votes(codes, counts).clean_probability(codes)
    table = voted.sparkSession.createDataFrame(list(zip(codes.tolist(), chances.tolist())), "votes long, clean_probability double")
    judged = voted.join(F.broadcast(table), "votes", "left")
    kept = ~F.col("base_failed") & F.coalesce(F.col("clean_probability") >= min_clean, F.lit(False))
    return judged.select("doc_id", *_BASE, "base_failed", kept.alias("kept"), "clean_probability")


def keep_clean(documents: DataFrame, min_clean: float = 0.5) -> DataFrame:
    """The documents that ``judge`` keeps, with all their columns."""
    model = fit_votes(*_combinations(per_document(documents, _counts_and_votes, _FIELDS)))

    def decide(part: A.Slice) -> np.ndarray:
        counts = text_stats.document_counts(part)
        return ~failed_base(counts) & (model.clean_probability(votes(counts)) >= min_clean)

    return filter_documents(documents, decide)
