"""Quality filters evaluated as a short-circuit cascade, using only built-in Spark functions.

Rules are evaluated in sequence until one rejects the text. Their order affects the cost but not
whether a text passes, so it is chosen by profiling the rules on a sample.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.frames import (
    WORD_PATTERN,
    bounded_sample,
    let,
    text_or_empty,
    word_count,
    split_words,
)

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30


class Rule(NamedTuple):
    """A named quality rule. ``rejects`` takes a non-null text column and is true on failure."""

    name: str
    rejects: Callable[[Column], Column]


class CascadeStep(NamedTuple):
    """A rule, its mean runtime per sampled text, and its rejection rate on texts that reach it."""

    rule: Rule
    nanoseconds: float
    rejected_share: float


@dataclass(frozen=True)
class Cascade:
    """Quality rules in evaluation order."""

    steps: tuple[CascadeStep, ...]

    def rejected_by(self, text: Column) -> Column:
        """Return the name of the first failing rule, or null. Later rules are not evaluated."""
        reason = F.when(F.lit(False), F.lit(None).cast("string"))
        for step in self.steps:
            reason = reason.when(step.rule.rejects(text), step.rule.name)
        return reason


def word_char_count(words: Column) -> Column:
    """Count the code points across all words."""
    return F.length(F.concat_ws("", words))


def symbol_count(text: Column) -> Column:
    """Count symbols that are common in markup and spam."""
    return F.regexp_count(text, F.lit("[#*$%&|<>]"))


def non_blank_lines(text: Column) -> Column:
    """Split the text on line feeds and return the lines that contain a word."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def duplicate_count(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return let(values, lambda arr: F.size(arr) - F.size(F.array_distinct(arr)))


def repeated_word_count(words: Column, ngram_size: int = 8) -> Column:
    """Count the words covered by n-grams that occur more than once, compared by 64-bit hash."""

    def extend_ngrams(hashes: Column, step: int) -> Column:
        def hash_pairs(arr: Column) -> Column:
            count = F.greatest(F.size(arr) - step, F.lit(0))
            slices = (F.slice(arr, start, count) for start in (1, step + 1))
            return F.zip_with(*slices, lambda left, right: F.xxhash64(left, right))

        return let(hashes, hash_pairs)

    def find_duplicate_starts(ordered: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["hash"].isin(
                F.get(ordered, i - 1)["hash"], F.get(ordered, i + 1)["hash"]
            )

        return F.sort_array(F.filter(ordered, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda pos, i: F.least(pos - F.get(starts, i - 1), F.lit(ngram_size)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_repeated_words(hashes: Column) -> Column:
        entries = F.transform(
            hashes, lambda x, i: F.struct(x.alias("hash"), i.alias("start"))
        )
        n_covered = let(
            let(F.sort_array(entries), find_duplicate_starts), count_covered_words
        )
        return F.when(duplicate_count(hashes) > 0, n_covered).otherwise(0)

    ngrams, width = words, 1
    while width < ngram_size:
        step = min(width, ngram_size - width)
        ngrams = extend_ngrams(ngrams, step)
        width = width + step
    return let(ngrams, count_repeated_words)


def _exceeds_percent(count: Column, percent: int, total: Column) -> Column:
    return 100 * count.cast("long") > percent * total.cast("long")


def _make_word_predicate(
    predicate: Callable[[Column], Column],
) -> Callable[[Column], Column]:
    return lambda text: let(split_words(text), predicate)


def _has_repeated_passages(words: Column) -> Column:
    return _exceeds_percent(
        repeated_word_count(words), MAX_REPEATED_PERCENT, F.size(words)
    )


def _has_excess_symbols(text: Column) -> Column:
    return let(
        symbol_count(text),
        lambda count: (count > 0) & _exceeds_percent(count, 10, word_count(text)),
    )


def _has_repeated_lines(text: Column) -> Column:
    return let(
        non_blank_lines(text),
        lambda lines: _exceeds_percent(duplicate_count(lines), 50, F.size(lines)),
    )


def _has_excess_non_alpha_words(words: Column) -> Column:
    return _exceeds_percent(
        F.size(F.filter(words, lambda word: ~word.rlike(r"\p{L}"))), 30, F.size(words)
    )


def _has_abnormal_mean_word_length(words: Column) -> Column:
    return ~word_char_count(words).between(
        3 * F.size(words), 12 * F.size(words).cast("long")
    )


def _has_consecutive_repeats(words: Column) -> Column:
    repeats = F.filter(words, lambda word, i: word == F.get(words, i - 1))
    return _exceeds_percent(F.size(repeats), 30, F.size(words))


BASE_RULES = (
    Rule("too_short", lambda text: word_count(text) < MIN_WORDS),
    Rule("repeated_passages", _make_word_predicate(_has_repeated_passages)),
)
STYLE_RULES = (
    Rule("symbols", _has_excess_symbols),
    Rule("repeated_lines", _has_repeated_lines),
    Rule("few_letters", _make_word_predicate(_has_excess_non_alpha_words)),
    Rule("word_length", _make_word_predicate(_has_abnormal_mean_word_length)),
    Rule("stutter", _make_word_predicate(_has_consecutive_repeats)),
)


def fit_cascade(
    documents: DataFrame,
    rules: Sequence[Rule] = BASE_RULES + STYLE_RULES,
    sample_size: int = 1000,
) -> Cascade:
    """Order the rules by rejections per unit time, profiled on at most ``sample_size`` documents.

    Each rule is selected using only the texts that pass the earlier rules, so redundant rules go
    last. Ties go to the cheaper rule. Empty input preserves the original rule order.
    """

    def profile_rules(text: Column) -> Column:
        # Read the executor's clock between rules to exclude job overhead from the timings.
        clock = F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")
        rejections = (
            F.coalesce(rule.rejects(text).cast("long"), F.lit(0)) for rule in rules
        )
        return F.array(
            clock, *(entry for rejected in rejections for entry in (rejected, clock))
        )

    sample_df = bounded_sample(
        documents.select("doc_id", "text"), sample_size, "doc_id"
    )
    profiles = [
        row[0]
        for row in sample_df.select(let(text_or_empty(), profile_rules)).collect()
    ]
    costs = [
        max(sum(row[2 * i + 2] - row[2 * i] for row in profiles), 1)
        / max(len(profiles), 1)
        for i in range(len(rules))
    ]
    return order_rules(rules, costs, [row[1::2] for row in profiles])


def order_rules(
    rules: Sequence[Rule], costs: Sequence[float], rejections: Sequence[Sequence[int]]
) -> Cascade:
    """Order the rules greedily, given their costs and a row of rejection flags per sampled text."""
    steps, remaining = [], list(range(len(rules)))
    while remaining:
        rates = {
            i: sum(row[i] for row in rejections) / max(len(rejections), 1)
            for i in remaining
        }
        best = max(remaining, key=lambda i: (rates[i] / costs[i], -costs[i]))
        steps.append(CascadeStep(rules[best], costs[best], rates[best]))
        remaining.remove(best)
        rejections = [row for row in rejections if not row[best]]
    return Cascade(tuple(steps))


def with_rejection_reason(
    documents: DataFrame, cascade: Cascade, output_col: str = "rejected_by"
) -> DataFrame:
    """Add a column naming the first rule that rejects each full text, or null if it passes.

    Replaces ``output_col`` if it exists. All rows are preserved, and each result depends only on
    that row's text. Null text is treated as empty, and therefore too short.
    """
    return documents.withColumn(output_col, cascade.rejected_by(text_or_empty()))
