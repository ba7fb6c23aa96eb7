"""Text quality filtering with threshold rules compiled into a single Spark expression."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimhouse.llm.corpus import text_or_empty
from claimhouse.llm.expressions import WORD_PATTERN, indices, let, split_words

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_BULLET_LINE_PATTERN = r"^\s*[-*•‣◦]\s"
_ELLIPSIS_LINE_PATTERN = r"(\.\.\.|…)\s*$"

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = tuple("""
    a an and are as at be by for from have in is it not of on or that the this to was with
    als auch auf das dem den der des die ein eine für im in ist mit nicht sich und von zu
    au avec ce dans de des du en est et il la le les par pas pour que qui sur un une
    al como con de del el en es la las lo los no para por que se su un una y
    """.split())

# Metrics available to thresholds, as (numerator, denominator). A None denominator means a raw count.
METRICS = {
    "words": ("n_words", None),
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class Threshold:
    """Inclusive lower and upper bounds for one of the ``METRICS``."""

    measure: str
    least: float = 0.0
    most: float = float("inf")

    def __post_init__(self) -> None:
        if self.measure not in METRICS:
            raise ValueError(
                f"{self.measure!r} is none of the measures {', '.join(METRICS)}"
            )

    def is_broken(self, counts: Column) -> Column:
        """Return whether the metric is out of bounds. A ratio with a zero denominator is 0."""
        numerator, denominator = METRICS[self.measure]
        value = (
            counts[numerator] / F.greatest(counts[denominator], F.lit(1))
            if denominator
            else counts[numerator]
        )
        return ~value.between(self.least, self.most)


PROSE_THRESHOLDS = (
    Threshold("words", least=50),
    Threshold("mean_word_length", least=3, most=10),
    Threshold("symbols_per_word", most=0.1),
    Threshold("stop_word_share", least=0.04),
    Threshold("repeated_word_share", most=0.5),
    Threshold("words_per_line", least=3),
    Threshold("duplicate_line_share", most=0.5),
    Threshold("bullet_line_share", most=0.9),
    Threshold("ellipsis_line_share", most=0.3),
)


def assess_quality(
    documents: DataFrame,
    thresholds: Sequence[Threshold] = PROSE_THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add a ``quality`` struct with the text's ``counts``, ``failed`` metrics and ``kept`` flag.

    Each row, including duplicates, is evaluated independently and in full, with no shuffle or
    Python UDF. Null text is treated as empty, so all its counts are 0. An existing ``quality``
    column is replaced; all other columns pass through. Empty input returns no rows.
    """
    return documents.withColumn(
        "quality", _evaluate_thresholds(text_or_empty(), thresholds, stop_words)
    )


def drop_low_quality(
    documents: DataFrame,
    thresholds: Sequence[Threshold] = PROSE_THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, preserving the input schema."""
    return documents.filter(
        _evaluate_thresholds(text_or_empty(), thresholds, stop_words)["kept"]
    )


def _evaluate_thresholds(
    text: Column, thresholds: Sequence[Threshold], stop_words: Sequence[str]
) -> Column:
    def evaluate(counts: Column) -> Column:
        violations = (
            F.when(rule.is_broken(counts), rule.measure) for rule in thresholds
        )
        failed_metrics = F.array_compact(F.array(*violations).cast("array<string>"))
        passed = F.size(failed_metrics) == 0
        return F.struct(
            counts.alias("counts"), failed_metrics.alias("failed"), passed.alias("kept")
        )

    return let(_compute_text_counts(text, stop_words), evaluate)


def _compute_text_counts(text: Column, stop_words: Sequence[str]) -> Column:
    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(stop_word_forms))
            ),
            "n_repeat_words": _count_duplicate_ngram_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(_BULLET_LINE_PATTERN))
            ),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        split_words(text),
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def _ends_with_ellipsis(line: Column) -> Column:
    return (line.contains("...") | line.contains("…")) & line.rlike(
        _ELLIPSIS_LINE_PATTERN
    )


def _count_duplicate_ngram_words(words: Column, ngram_size: int = 3) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text.

    Sorting makes equal n-grams adjacent. All n-grams are first sorted as packed longs, with a hash
    in the upper 32 bits and the position in the lower 32. Only those that share a hash are then
    sorted by their actual words.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [
            words[start],
            *(words[start + offset] for offset in range(1, ngram_size)),
        ]

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.array(*get_ngram(start)).alias("window"), start.alias("start")
        )

    packed_ngrams = F.transform(
        indices(F.size(words) - ngram_size + 1),
        lambda start: F.shiftleft(F.xxhash64(*get_ngram(start)), 32).bitwiseOR(start),
    )
    candidates = _items_with_duplicate_key(
        packed_ngrams, lambda packed: F.shiftright(packed, 32)
    )
    duplicates = _items_with_duplicate_key(
        F.transform(candidates, unpack_ngram), lambda ngram: ngram["window"]
    )
    covered_positions = F.transform(
        duplicates["start"], lambda start: F.sequence(start, start + (ngram_size - 1))
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _items_with_duplicate_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. ``key`` must be their leading sort key."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(F.get(sorted_items, i - 1)))
            | (key(item) == key(F.get(sorted_items, i + 1))),
        )

    return let(F.sort_array(items), keep_adjacent_duplicates)
