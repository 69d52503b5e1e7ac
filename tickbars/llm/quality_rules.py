"""Combine heuristic quality rules with weak supervision, using only built-in Spark functions.

Each rule votes good, votes bad or abstains. No single rule is treated as ground truth. Expectation-maximisation
estimates each rule's vote probabilities on good and bad documents without labels (Dawid and Skene, 1979), and
documents are classified by their posterior probability of being good. Spark counts the distinct vote patterns over
the whole corpus. There are at most 3 ** n patterns for n rules, and their counts are sufficient to fit the model.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.llm.frames import WORD_PATTERN, stored, split_words
from tickbars.operators.frames import evaluate_once

GOOD, ABSTAIN, BAD = 1, 0, -1
VOTES = (BAD, ABSTAIN, GOOD)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# With more rules, the collected vote pattern counts might not fit in driver memory.
MAX_RULES = 12

# Prior probabilities that a rule votes (bad, abstain, good), given a bad and a good document respectively.
PRIOR_IF_BAD = (0.35, 0.25, 0.4)
PRIOR_IF_GOOD = (0.01, 0.14, 0.85)

# Strength of the prior, as a pseudo-count of documents.
PRIOR_DOCUMENTS = 20

ITERATIONS, TOLERANCE = 200, 1e-7

SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class Rule(NamedTuple):
    """A pair of SQL predicates on text signals. The rule abstains if neither matches, and `bad` takes precedence."""

    name: str
    bad: str
    good: str


RULES = (
    Rule("length", f"n_words < {MIN_WORDS}", "n_words >= 100"),
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    Rule("letters", "n_letters < 0.8 * word_chars", "n_letters > 0.9 * word_chars"),
    Rule(
        "plain_words", "n_plain_words < 0.6 * n_words", "n_plain_words > 0.8 * n_words"
    ),
    Rule("lower_case", "n_lower < 0.7 * word_chars", "n_lower > 0.85 * word_chars"),
    Rule(
        "capitals",
        "n_letters - n_lower > 0.3 * n_letters",
        "n_letters - n_lower < 0.1 * n_letters",
    ),
    Rule(
        "short_words", "n_short_words < 0.1 * n_words", "n_short_words > 0.15 * n_words"
    ),
    Rule(
        "word_length",
        "word_chars < 3 * n_words OR word_chars > 10 * n_words",
        "word_chars < 8 * n_words",
    ),
    Rule(
        "repetition", "n_repeat_words > 0.4 * n_words", "n_repeat_words < 0.2 * n_words"
    ),
    Rule("repeated_lines", "n_dup_lines > 0.3 * n_lines", "n_dup_lines = 0"),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents, and each rule's distribution over `VOTES` given a good or bad document."""

    good_share: float
    if_good: Sequence[Sequence[float]]
    if_bad: Sequence[Sequence[float]]

    @property
    def accuracies(self) -> list[float]:
        """The probability that each rule is correct when it does not abstain."""
        class_prior, result = self.good_share, []
        for good_probs, bad_probs in zip(self.if_good, self.if_bad, strict=True):
            p_correct = class_prior * good_probs[2] + (1 - class_prior) * bad_probs[0]
            p_incorrect = class_prior * good_probs[0] + (1 - class_prior) * bad_probs[2]
            result.append(p_correct / (p_correct + p_incorrect))
        return result

    def evidence(self, rule_index: int, vote: int) -> float:
        """Return a vote's log-likelihood ratio, its contribution to the log odds that a document is good."""
        return math.log(
            self.if_good[rule_index][vote + 1] / self.if_bad[rule_index][vote + 1]
        )

    def posterior(self, votes: Sequence[int]) -> float:
        """Return the probability that a document with these votes is good."""
        log_odds = self._prior_odds + sum(
            self.evidence(rule_index, vote) for rule_index, vote in enumerate(votes)
        )
        return 0.5 + 0.5 * math.tanh(log_odds / 2)

    def posterior_column(self, votes: Column) -> Column:
        """Return `posterior` as a Spark expression over an array column of votes."""
        log_odds = F.lit(self._prior_odds)
        for rule_index in range(len(self.if_good)):
            log_odds += F.get(
                F.array(*(F.lit(self.evidence(rule_index, vote)) for vote in VOTES)),
                votes[rule_index] + 1,
            )
        return 0.5 + 0.5 * F.tanh(log_odds / 2)

    @property
    def _prior_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))


def compute_text_signals(docs_df: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and the counts that the rules evaluate. All counts are 0 for null text."""
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    tokenized_df = docs_df.select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("words", evaluate_once(split_words(text)))
    tokenized_df = tokenized_df.withColumn(
        "lines",
        evaluate_once(
            F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        ),
    )

    def count_chars(char_class: str) -> Column:
        return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))

    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": count_chars("#*$%&|<>"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.size(
            F.array_distinct(
                F.flatten(
                    F.transform("repeats", lambda pos: F.array(pos, pos + 1, pos + 2))
                )
            )
        ),
        "n_lines": F.size(lines),
        "n_letters": count_chars(r"\p{L}\p{M}"),
        "n_lower": count_chars(r"\p{Ll}\p{Lm}\p{Lo}\p{M}"),
        "n_plain_words": F.regexp_count(
            text, F.lit(r"(?<!\S)[\p{L}\p{M}'-]++[.,;:?!]?(?!\S)")
        ),
        "n_short_words": F.regexp_count(text, F.lit(r"(?<!\S)\p{L}{1,3}+[.,]?(?!\S)")),
    }
    return _with_repeated_trigrams(tokenized_df).select(
        "doc_id", *(count.cast("long").alias(name) for name, count in counts.items())
    )


def _with_repeated_trigrams(tokenized_df: DataFrame) -> DataFrame:
    """Add `repeats`, the start positions of the trigrams that occur more than once in `words`.

    Sorting longs that pack a 32-bit hash with the position finds candidates cheaply. Sorting the candidates by
    their words then rules out hash collisions.
    """

    def get_trigram(pos: Column) -> list[Column]:
        return [F.get("words", pos + offset) for offset in range(3)]

    def filter_adjacent_duplicates(col_name: str, key) -> Column:
        return F.filter(
            col_name,
            lambda item, i: (key(item) == key(F.get(col_name, i - 1)))
            | (key(item) == key(F.get(col_name, i + 1))),
        )

    def unpack_candidate(packed: Column) -> Column:
        pos = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(pos)).alias("words"), pos.alias("at")
        )

    starts = F.when(
        F.size("words") >= 3, F.sequence(F.lit(0), F.size("words") - 3)
    ).otherwise(F.array())
    packed_hashes = F.transform(
        starts,
        lambda pos: F.shiftleft(F.hash(*get_trigram(pos)).cast("long"), 32) + pos,
    )
    candidates = F.transform(
        filter_adjacent_duplicates("hashed", lambda packed: F.shiftright(packed, 32)),
        unpack_candidate,
    )
    return (
        tokenized_df.withColumn("hashed", evaluate_once(F.sort_array(packed_hashes)))
        .withColumn("suspects", evaluate_once(F.sort_array(candidates)))
        .withColumn(
            "repeats",
            filter_adjacent_duplicates("suspects", lambda item: item["words"])["at"],
        )
    )


def fit_label_model(
    pattern_counts: Sequence[tuple[Sequence[int], int]], n_rules: int
) -> LabelModel:
    """Fit the label model by expectation-maximisation on the distinct vote patterns and their document counts."""
    model = LabelModel(0.8, [PRIOR_IF_GOOD] * n_rules, [PRIOR_IF_BAD] * n_rules)
    n_docs = sum(count for _, count in pattern_counts)
    posteriors = [model.posterior(votes) for votes, _ in pattern_counts]
    for _ in range(ITERATIONS):
        good_counts = [
            (votes, count * p_good)
            for (votes, count), p_good in zip(pattern_counts, posteriors, strict=True)
        ]
        bad_counts = [
            (votes, count * (1 - p_good))
            for (votes, count), p_good in zip(pattern_counts, posteriors, strict=True)
        ]
        class_prior = (
            sum(count for _, count in good_counts) + 0.8 * PRIOR_DOCUMENTS
        ) / (n_docs + PRIOR_DOCUMENTS)
        model = LabelModel(
            class_prior,
            _estimate_vote_probabilities(good_counts, n_rules, PRIOR_IF_GOOD),
            _estimate_vote_probabilities(bad_counts, n_rules, PRIOR_IF_BAD),
        )
        prev_posteriors, posteriors = posteriors, [
            model.posterior(votes) for votes, _ in pattern_counts
        ]
        if all(
            abs(old - new) < TOLERANCE
            for old, new in zip(prev_posteriors, posteriors, strict=True)
        ):
            break
    return model


def _estimate_vote_probabilities(
    pattern_counts: Sequence[tuple[Sequence[int], float]],
    n_rules: int,
    prior: Sequence[float],
) -> list[list[float]]:
    vote_counts = [[PRIOR_DOCUMENTS * prob for prob in prior] for _ in range(n_rules)]
    for votes, count in pattern_counts:
        for rule_index, vote in enumerate(votes):
            vote_counts[rule_index][vote + 1] += count
    return [[count / sum(row) for count in row] for row in vote_counts]


def evaluate_quality(
    docs_df: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> tuple[DataFrame, LabelModel]:
    """Return each row's `doc_id`, signals, `votes`, `p_good`, `base_failed` and `kept`, along with the fitted model.

    Words are split on ASCII whitespace. `word_chars` counts their code points, `n_symbols` the characters
    #*$%&|<>, `n_dup_lines` the non-blank lines that duplicate an earlier line, and `n_repeat_words` the words covered
    by trigrams that occur more than once in the text. A text fails the base check if it has fewer than 50 words or
    more than half of them are repeated. It is kept if it passes that check and `p_good` is at least `min_probability`.

    Null and empty texts have zero words and fail. Long texts are never truncated. Each row is evaluated on its own
    text, so null and duplicate ids have no effect. Other columns are ignored. Empty input returns no rows and the
    prior model.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"There must be 1 to {MAX_RULES} rules.")
    votes = F.array(
        *(
            F.when(F.expr(rule.bad), BAD)
            .when(F.expr(rule.good), GOOD)
            .otherwise(ABSTAIN)
            for rule in rules
        )
    )
    votes_df = stored(compute_text_signals(docs_df)).withColumn("votes", votes)
    model = fit_label_model(
        sorted(map(tuple, votes_df.groupBy("votes").count().collect())), len(rules)
    )
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    scored_df = votes_df.withColumns(
        {"p_good": model.posterior_column(F.col("votes")), "base_failed": base_failed}
    )
    is_kept = ~F.col("base_failed") & (F.col("p_good") >= min_probability)
    return (
        scored_df.select(
            "doc_id", *SIGNALS, "base_failed", is_kept.alias("kept"), "p_good", "votes"
        ),
        model,
    )
