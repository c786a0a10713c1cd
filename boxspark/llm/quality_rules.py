"""Quality filtering with weak supervision: a label model combines votes from heuristic rules.

Each rule is a labelling function that votes good, votes bad or abstains. No ground-truth labels are
needed: expectation-maximisation (EM) estimates each rule's per-class accuracy from the agreement
between rules, and each document is scored by its posterior probability of being good.

Text statistics are computed in one scan with built-in Spark functions, and the text is never
shuffled. The model is fitted on all documents, aggregated to one count per vote pattern; there are
at most 3 ** len(rules) patterns.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxspark.functions.selecting import with_pushdown_barrier, named
from boxspark.llm.corpus import select_id_and_text
from boxspark.storage import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_RULES = 12

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = """the of and to a in is that it was for on with as be at by this have from
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine
    le la les de et un une du en est que qui dans pour pas par sur
    el los las y del se por con para su al lo""".split()

# Common English insults.
INSULTS = (
    "bastard dumb idiot imbecile loser moron pathetic scum stupid worthless".split()
)

Votes = tuple[int, ...]


@dataclass(frozen=True)
class Rule:
    """Two SQL predicates over ``compute_text_stats`` columns. Abstains if neither matches."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        return F.when(F.expr(self.bad), -1).when(F.expr(self.good), 1).otherwise(0)


RULES = (
    Rule("symbols", "n_symbols < 0.02 * word_chars", "n_symbols > 0.05 * word_chars"),
    Rule(
        "letters",
        "n_non_letters < 0.07 * word_chars",
        "n_non_letters > 0.2 * word_chars",
    ),
    Rule("odd_words", "n_odd_words < 0.1 * n_words", "n_odd_words > 0.25 * n_words"),
    Rule(
        "capitals", "n_capitals < 0.15 * word_chars", "n_capitals > 0.35 * word_chars"
    ),
    Rule("stop_words", "n_stop_words > 0.1 * n_words", "n_stop_words < 0.06 * n_words"),
    Rule("phrases", "n_repeat_words < 0.2 * n_words", "n_repeat_words > 0.4 * n_words"),
    Rule("lines", "n_dup_lines < 0.2 * n_lines", "n_dup_lines > 0.5 * n_lines"),
    Rule(
        "vocabulary",
        "n_distinct > pow(n_words, 0.85)",
        "n_distinct < pow(n_words, 0.75)",
    ),
    Rule(
        "word_length",
        "word_chars > 3.5 * n_words AND word_chars < 9 * n_words",
        "word_chars < 3 * n_words OR word_chars > 12 * n_words",
    ),
    Rule(
        "sentences",
        "n_words > 4 * n_sentences AND n_words < 40 * n_sentences",
        "n_words < 2 * n_sentences OR n_words > 100 * (n_sentences + 1)",
    ),
    Rule("insults", "n_insults = 0 AND n_words > 0", "n_insults >= 2"),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior and each rule's accuracy on good and bad documents."""

    good_share: float
    right_on_good: tuple[float, ...]
    right_on_bad: tuple[float, ...]

    def weights(self) -> list[dict[int, float]]:
        """Return each rule's log-odds weight per vote. Rules no better than chance get zero."""
        return [
            {
                1: max(math.log(sensitivity / (1 - specificity)), 0.0),
                0: 0.0,
                -1: min(math.log((1 - sensitivity) / specificity), 0.0),
            }
            for sensitivity, specificity in zip(self.right_on_good, self.right_on_bad)
        ]

    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def posterior(self, votes: Column) -> Column:
        log_odds = F.lit(self.prior_log_odds())
        for i, weight in enumerate(self.weights()):
            log_odds += F.lit([weight[-1], weight[0], weight[1]])[votes[i] + 1]
        return 1 / (1 + F.exp(-log_odds))


def judge_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, text statistics, ``rules_against``, ``p_good`` and ``kept`` for each row.

    A document is flagged ``base_failed`` and always rejected if it has fewer than ``MIN_WORDS``
    words (including null or empty text) or consists mostly of repeated phrases. Otherwise it is
    kept if ``p_good >= threshold``. Duplicate rows get the same result, and each one counts when
    fitting the model.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give between 1 and {MAX_RULES} rules")
    votes = F.array(*(rule.vote() for rule in rules))
    votes_df = materialize(compute_text_stats(docs)).withColumn("votes", votes)
    pattern_counts = votes_df.groupBy("votes").count().collect()
    model = fit_label_model(
        {tuple(votes): count for votes, count in pattern_counts}, len(rules)
    )
    rule_names = F.lit([rule.name for rule in rules])
    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    quality_cols = {
        "rules_against": F.filter(rule_names, lambda _, i: F.col("votes")[i] < 0),
        "p_good": model.posterior(F.col("votes")),
        "base_failed": F.expr(base_failed),
    }
    is_kept = ~F.col("base_failed") & (F.col("p_good") >= threshold)
    return votes_df.withColumns(quality_cols).withColumn("kept", is_kept).drop("votes")


def compute_text_stats(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the counts used by the rules. Words are split on ASCII whitespace."""
    split_exprs = {
        "words": r"array_remove(split(text, '[ \\t-\\r]'), '')",
        "lines": r"filter(split(text, '\n'), line -> line RLIKE '[^ \\t-\\r]')",
    }
    # Sorting makes duplicate word trigrams adjacent, so finding them takes O(n log n).
    slices = ", ".join(f"slice(words, {start}, size(words) - 2)" for start in (1, 2, 3))
    sorted_trigrams = f"sort_array(arrays_zip({slices}, sequence(0, size(words) - 3)))"
    windows = f"""cast(if(size(words) < 3, array(), {sorted_trigrams})
        AS array<struct<a string, b string, c string, at int>>)"""
    is_duplicate = " AND ".join(
        f"windows[no].{name} = windows[no - 1].{name}" for name in "cba"
    )
    repeated_positions = f"""array_distinct(flatten(transform(
        filter(sequence(1, size(windows) - 1), no -> {is_duplicate}),
        no -> concat(sequence(windows[no].at, windows[no].at + 2),
                     sequence(windows[no - 1].at, windows[no - 1].at + 2)))))"""
    counts = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"if(size(windows) < 2, 0, size({repeated_positions}))",
        "n_lines": "size(lines)",
        "n_distinct": "size(array_distinct(words))",
        "n_stop_words": _count_matching_words(STOP_WORDS),
        "n_insults": _count_matching_words(INSULTS),
        "n_capitals": r"regexp_count(text, '\\p{Lu}')",
        "n_non_letters": r"regexp_count(text, '[\\p{Punct}0-9]')",
        "n_odd_words": r"regexp_count(text, '[#*$%&|<>=~^_!?](?!\\S)(?<![^!?][!?])')",
        "n_sentences": r"regexp_count(text, '[.!?](?!\\S)')",
    }
    return (
        select_id_and_text(docs)
        .selectExpr("*", with_pushdown_barrier(split_exprs))
        .selectExpr("*", with_pushdown_barrier({"windows": windows}))
        .selectExpr(
            "doc_id", *named({name: f"bigint({expr})" for name, expr in counts.items()})
        )
    )


def fit_label_model(
    pattern_counts: Mapping[Votes, int],
    n_rules: int,
    tolerance: float = 1e-7,
    max_iter: int = 1000,
) -> LabelModel:
    """Fit the label model with EM, given the document count for each vote pattern.

    EM is initialised from, and regularised towards, a prior with a pseudo-count of ten documents.
    The prior assumes that most documents are good, and that a rule rarely rejects a good document
    but detects only some kinds of bad ones. This keeps the two classes identifiable when the corpus
    is tiny or contains no bad documents.
    """
    prior_model = LabelModel(0.8, (0.98,) * n_rules, (0.4,) * n_rules)
    pseudo_count = 10

    def estimate_accuracies(
        counts: Mapping[Votes, float], label: int, priors: Sequence[float]
    ) -> tuple:
        return tuple(
            (
                sum(n for votes, n in counts.items() if votes[i] == label)
                + pseudo_count * prior
            )
            / (sum(n for votes, n in counts.items() if votes[i]) + pseudo_count)
            for i, prior in enumerate(priors)
        )

    model = prior_model
    for _ in range(max_iter):
        weights, good_counts = model.weights(), {}
        for votes, count in sorted(pattern_counts.items()):
            log_odds = model.prior_log_odds() + sum(
                w[vote] for w, vote in zip(weights, votes)
            )
            good_counts[votes] = count / (1 + math.exp(-log_odds))
        bad_counts = {
            votes: pattern_counts[votes] - n for votes, n in good_counts.items()
        }
        good_share = (
            sum(good_counts.values()) + pseudo_count * prior_model.good_share
        ) / (sum(pattern_counts.values()) + pseudo_count)
        prev_accuracies = model.right_on_good + model.right_on_bad
        model = LabelModel(
            good_share,
            estimate_accuracies(good_counts, 1, prior_model.right_on_good),
            estimate_accuracies(bad_counts, -1, prior_model.right_on_bad),
        )
        if (
            math.dist(prev_accuracies, model.right_on_good + model.right_on_bad)
            < tolerance
        ):
            break
    return model


def _count_matching_words(words: Sequence[str]) -> str:
    return f"size(filter(words, word -> word IN ({', '.join(map(repr, words))})))"
