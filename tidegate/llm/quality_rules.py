"""Quality rules whose cutoffs come with a guarantee on how many good documents they reject.

The rules tighten together, through `LEVELS` steps from their lenient to their strict cutoffs. In each
stratum a labelled holdout tests, level by level, the hypothesis that more than `risk` of its good
documents would be rejected, with an exact binomial tail. The levels are nested, so testing them in order
costs nothing; the strata share the error probability by Bonferroni's correction. Any level that passed
may then be chosen (Angelopoulos et al., "Learn then Test"). All of it is built-in expressions.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    arrays_zip,
    ceil,
    coalesce,
    col,
    count_if,
    exp,
    factorial,
    floor,
    get,
    greatest,
    lead,
    least,
    length,
    lit,
    log,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from tidegate.llm.corpus import stored, join_labels
from tidegate.llm.words import WORD_PATTERN
from tidegate.operators.joins import broadcast_if_small

LEVELS = 100
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


@dataclass(frozen=True)
class Rule:
    """Rejects a document whose ratio of two statistics lies on the lenient side of the cutoff."""

    name: str
    numerator: str
    denominator: str
    lenient: float
    strict: float

    def cutoff(self, level: Column) -> Column:
        """The cutoff at a level."""
        return self.lenient + (self.strict - self.lenient) * level / LEVELS

    def first_level(self) -> Column:
        """The lowest level at which the rule rejects a document; null if it has nothing to measure."""
        ratio = try_divide(self.numerator, self.denominator)
        return floor((ratio - self.lenient) / (self.strict - self.lenient) * LEVELS) + 1


RULES = (
    Rule("symbol_share", "n_symbols", "word_chars", 0.25, 0.005),
    Rule("capital_share", "n_capitals", "word_chars", 0.9, 0.1),
    Rule("repeated_word_share", "n_repeat_words", "n_words", 0.5, 0.25),
    Rule("repeated_line_share", "n_dup_lines", "n_lines", 0.8, 0.2),
    Rule("long_words", "word_chars", "n_words", 30.0, 9.0),
    Rule("short_words", "word_chars", "n_words", 1.0, 3.0),
)


def _count_characters(kinds: str) -> Column:
    return length(regexp_replace("text", f"[^{kinds}]+", ""))


def text_statistics(docs: DataFrame, stratum: Column | str = "lang") -> DataFrame:
    """Each row's `doc_id`, `stratum`, the counts that the rules use, and whether it is `base_failed`.

    Words are runs without ASCII white space. `n_dup_lines` counts the lines with a word that equal an
    earlier line, and `n_repeat_words` the words in three-word windows that the text has more than once.
    A text fails outright if it has under 50 words, or if over half of them are such repeats.
    """
    strata = col(stratum) if isinstance(stratum, str) else stratum
    texts = docs.select(
        "doc_id", strata.alias("stratum"), coalesce("text", lit("")).alias("text")
    )
    split = texts.select(
        "doc_id",
        "stratum",
        _count_characters("#*$%&|<>").alias("n_symbols"),
        _count_characters(r"\p{Lu}").alias("n_capitals"),
        regexp_extract_all("text", lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    count = greatest(size("words") - 2, lit(1))
    shifted = [
        F.slice("words", shift + 1, count).alias(f"word_{shift}") for shift in range(3)
    ]
    counted = split.withColumns(
        {
            "n_words": size("words"),
            "word_chars": length(array_join("words", "")),
            "n_lines": size("lines"),
            "n_dup_lines": size("lines") - size(array_distinct("lines")),
            "windows": sort_array(
                arrays_zip(*shifted, sequence(lit(1), count).alias("start"))
            ),
        }
    )

    def has_twin(window: Column, index: Column) -> Column:
        def equals(other: Column) -> Column:
            return (
                (window.word_2 == other.word_2)
                & (window.word_1 == other.word_1)
                & (window.word_0 == other.word_0)
            )

        return equals(get("windows", index - 1)) | equals(get("windows", index + 1))

    repeats = counted.withColumn(
        "starts", sort_array(F.filter("windows", has_twin).start)
    )
    newly_covered = transform(
        "starts", lambda start, index: least(lit(3), start - get("starts", index - 1))
    )
    covered = repeats.withColumn(
        "n_repeat_words", aggregate(newly_covered, lit(0), lambda total, n: total + n)
    )
    counts = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "n_capitals",
        "n_lines",
    ]
    repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    statistics = covered.select(
        "doc_id", "stratum", *(col(name).cast("long") for name in counts)
    )
    return statistics.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | repetitive
    )


def _log_factorial(count: Column) -> Column:
    """From 21 on by Stirling's series, whose next term is below the precision of a double."""
    x = count.cast("double")
    series = 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5) - 1 / (1680 * x**7)
    return when(x > 20, x * log(x) - x + log(math.tau * x) / 2 + series).otherwise(
        log(factorial(count))
    )


def binomial_tail(successes: Column, trials: Column, chance: float) -> Column:
    """The probability of at most so many successes, for a number that does not exceed the expected one.

    Terms more than twelve standard deviations further out cannot change a double, and are not added.
    """

    def term(k: Column) -> Column:
        ways = _log_factorial(trials) - _log_factorial(k) - _log_factorial(trials - k)
        return exp(ways + k * math.log(chance) + (trials - k) * math.log1p(-chance))

    first = greatest(lit(0), successes - ceil(12 * sqrt(trials * chance)))
    return aggregate(
        sequence(first, successes), lit(0.0), lambda total, k: total + term(k)
    )


def _first_level(rules: Sequence[Rule]) -> Column:
    return greatest(
        lit(0), least(lit(LEVELS + 1), *(rule.first_level() for rule in rules))
    )


def calibrate_cutoffs(
    statistics: DataFrame,
    labels: DataFrame,
    rules: Sequence[Rule] = RULES,
    risk: float = 0.05,
    error: float = 0.05,
) -> DataFrame:
    """The `level` and `cutoffs` of each `stratum` whose holdout can certify one, with the evidence.

    With probability `1 - error`, no stratum's level rejects more than `risk` of the good documents that
    pass the base. Of the certified levels, the one is taken that gets most of the holdout right.
    """
    if not (0 < risk < 1 and 0 < error < 0.5):
        raise ValueError(
            "The risk must lie between 0 and 1, and the error probability between 0 and 0.5"
        )
    holdout = join_labels(statistics.filter("NOT base_failed"), labels, "quality")
    counts = [
        count_if(col("label") == label).alias(name)
        for label, name in enumerate(["bad", "good"])
    ]
    histogram = stored(
        holdout.groupBy("stratum", _first_level(rules).alias("first")).agg(*counts)
    )

    stratum = Window.partitionBy("stratum")
    by_level = stratum.orderBy("first")
    # The holdout cannot tell the levels between two of its documents apart, so the middle one stands for them.
    level = floor((col("first") + lead("first", 1, LEVELS + 1).over(by_level) - 1) / 2)
    candidates = histogram.select(
        "stratum",
        "first",
        level.alias("level"),
        F.sum("good").over(stratum).alias("n_good"),
        F.sum("good").over(by_level).alias("good_rejected"),
        F.sum("bad").over(by_level).alias("bad_rejected"),
    )
    # From the expected number of rejections on, the tail is at least a half.
    plausible = (col("first") <= LEVELS) & (col("good_rejected") < risk * col("n_good"))
    p_value = when(plausible, binomial_tail(col("good_rejected"), col("n_good"), risk))
    strata = histogram.select("stratum").distinct().count()
    certified = candidates.withColumn("p_value", p_value).filter(
        col("p_value") * strata <= error
    )
    by_merit = stratum.orderBy(col("good_rejected") - col("bad_rejected"), "level")
    chosen = certified.withColumn("place", row_number().over(by_merit)).filter(
        "place = 1"
    )
    cutoffs = struct(*(rule.cutoff(col("level")).alias(rule.name) for rule in rules))
    return (
        chosen.filter("bad_rejected > good_rejected")
        .drop("first", "place")
        .withColumn("cutoffs", cutoffs)
    )


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum: Column | str = "lang",
    rules: Sequence[Rule] = RULES,
    risk: float = 0.05,
    error: float = 0.05,
) -> DataFrame:
    """Each row's `text_statistics`, its stratum's `level`, and whether it is `kept`.

    `labels` marks good documents with a `quality` of 1 and bad ones with 0. A stratum with too few labels
    to certify a useful level has a null `level`, and only the base applies there.

    A null text has no words and fails the base. A null stratum is one of its own. Every row is judged by
    itself, also if its id is null or repeated, and a ratio exactly at a cutoff passes. Other columns are
    ignored, a text of any length is read whole, and an empty table gives an empty result.
    """
    statistics = stored(text_statistics(docs, stratum))
    levels = calibrate_cutoffs(statistics, labels, rules, risk, error).select(
        col("stratum").alias("of"), "level"
    )
    judged = statistics.join(
        broadcast_if_small(stored(levels)), col("stratum").eqNullSafe(col("of")), "left"
    )
    passes = col("level").isNull() | (_first_level(rules) > col("level"))
    return judged.withColumn("kept", ~col("base_failed") & passes).drop("of")
