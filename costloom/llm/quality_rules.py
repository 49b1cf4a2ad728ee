"""Rule-based quality filtering: threshold rules compiled into a single projection of built-in functions.

The metrics follow Rae et al., "Scaling Language Models: Methods, Analysis & Insights from Training
Gopher" (2021). There are no shuffles or Python UDFs, and no step is more expensive than sorting a
document's words.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costloom.errors import ConfigurationError
from costloom.llm.documents import evaluate_once

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by have
    der die und den von zu das mit sich des auf für ist nicht
    de la le et les en un du une que est pour dans
    el y los las se del por con una para
    """.split())

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

# Maps each ratio to its (numerator, denominator) counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_BULLETS = ("- ", "* ", "•", "‣", "◦")
_ELLIPSES = ("...", "…")

# With more repeated hashes than this, sorting all trigrams is cheaper than searching for each hash.
_SMALL_REPEAT_LIMIT = 64


@dataclass(frozen=True)
class Rule:
    """A document fails if ``measure``, one of ``COUNT_COLUMNS`` or ``RATIOS``, is below ``least`` or above ``most``."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None

    def __post_init__(self) -> None:
        if self.measure not in (*COUNT_COLUMNS, *RATIOS):
            raise ConfigurationError(
                f"Rule {self.name} has the unknown measure {self.measure}"
            )

    def is_broken(self, counts: Column) -> Column:
        """Return whether the rule is violated. A zero denominator yields null, which counts as a pass."""
        if self.measure in RATIOS:
            value = F.try_divide(*(counts[name] for name in RATIOS[self.measure]))
        else:
            value = counts[self.measure]
        return (value < F.lit(self.least)) | (value > F.lit(self.most))


BASE_RULES = (
    Rule("too_short", "n_words", least=50),
    Rule("repetitive", "repeat_word_share", most=0.5),
)

STANDARD_RULES = (
    *BASE_RULES,
    Rule("odd_word_length", "mean_word_length", least=3, most=12),
    Rule("many_symbols", "symbols_per_word", most=0.1),
    Rule("shouting", "capital_share", most=0.3),
    Rule("few_stop_words", "stop_word_share", least=0.04),
    Rule("duplicate_lines", "duplicate_line_share", most=0.3),
    Rule("bullet_list", "bullet_line_share", most=0.9),
    Rule("cut_off_lines", "ellipsis_line_share", most=0.3),
)


def with_rule_results(
    docs: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the ``COUNT_COLUMNS``, ``failed_rules`` (names in rule order) and ``kept`` (true if no rule failed).

    Words are split on ASCII whitespace and lines on line feeds; blank lines are ignored.
    ``word_chars`` counts the code points in words, ``n_symbols`` the characters ``#*$%&|<>``,
    ``n_dup_lines`` the lines that duplicate an earlier one, and ``n_repeat_words`` the words covered by
    any trigram that occurs more than once in the text. A value exactly at a threshold passes.

    All counts are 0 for null or empty text. Each row is evaluated independently, regardless of its id.
    """

    def evaluate_rules(counts: Column) -> Column:
        failed = F.array(
            *(F.when(rule.is_broken(counts), rule.name) for rule in rules)
        ).cast("array<string>")
        return F.struct(
            *(counts[name].alias(name) for name in COUNT_COLUMNS),
            F.array_compact(failed).alias("failed_rules"),
        )

    counts = evaluate_once(
        F.coalesce("text", F.lit("")),
        lambda text: _compute_text_counts(text, stop_words),
    )
    # A single-row generator evaluates the rules once, however many columns and filters use the result.
    evaluated = docs.drop(*COUNT_COLUMNS, "failed_rules").select(
        "*", F.inline_outer(F.transform(F.array(counts), evaluate_rules))
    )
    return evaluated.withColumn("kept", F.size("failed_rules") == 0)


def _compute_text_counts(text: Column, stop_words: Collection[str]) -> Column:
    stop_word_variants = sorted(
        {variant for word in stop_words for variant in (word, word.capitalize())}
    )

    def count_where(items: Column, condition: Callable[[Column], Column]) -> Column:
        return F.size(F.filter(items, condition))

    def matches_any(
        predicate: Callable[[str], Column], markers: Sequence[str]
    ) -> Column:
        return F.greatest(*map(predicate, markers))

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_stop_words": count_where(
                words, lambda word: word.isin(stop_word_variants)
            ),
            "n_repeat_words": F.when(
                F.size(words) > 3, _count_repeated_words(words)
            ).otherwise(0),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": count_where(
                lines, lambda line: matches_any(F.ltrim(line).startswith, _BULLETS)
            ),
            "n_ellipsis_lines": count_where(
                lines, lambda line: matches_any(F.rtrim(line).endswith, _ELLIPSES)
            ),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    return evaluate_once(
        all_words,
        lambda words: evaluate_once(
            all_lines, lambda lines: build_counts(words, lines)
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams. Candidates are found by hash, then compared exactly."""
    starts = F.sequence(F.lit(0), F.size(words) - 3)

    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def find_candidates(hashes: Column) -> Column:
        def select_starts(repeats: Column) -> Column:
            matching_starts = F.filter(
                starts, lambda start: F.array_contains(repeats, hashes[start])
            )
            fast_path = F.when(F.size(repeats) == 0, F.array()).when(
                F.size(repeats) <= _SMALL_REPEAT_LIMIT, matching_starts
            )
            return fast_path.otherwise(starts)

        def find_repeated_hashes(sorted_hashes: Column) -> Column:
            return F.filter(
                sorted_hashes, lambda value, i: value == F.get(sorted_hashes, i + 1)
            )

        return evaluate_once(
            evaluate_once(F.sort_array(hashes), find_repeated_hashes), select_starts
        )

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["words"].isin(
                F.get(sorted_trigrams, i - 1)["words"],
                F.get(sorted_trigrams, i + 1)["words"],
            )

        positions = F.transform(
            F.filter(sorted_trigrams, is_duplicate),
            lambda entry: F.sequence(entry["start"], entry["start"] + 2),
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    def build_trigram_struct(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_trigram(start)).alias("words"), start.alias("start")
        )

    candidate_starts = evaluate_once(
        F.transform(starts, lambda start: F.xxhash64(*get_trigram(start))),
        find_candidates,
    )
    return evaluate_once(
        F.sort_array(F.transform(candidate_starts, build_trigram_struct)),
        count_covered_words,
    )
