"""Quality rules: a table of thresholds compiled into one projection.

Each text is measured once (words, symbols, repeated lines and word windows,
stop words); every threshold is then a comparison of those measures.  All of it
is built-in column expressions, so it runs inside the scan without a shuffle.

Stop words are known for English, French, German and Spanish.  Texts in other
scripts, such as Cyrillic or Greek, are not judged by them; long texts in other
languages of the Latin script are, and mostly fail.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefold.llm.columns import bind, free_name

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 5

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that for it on with as by was be a an are this from or not "
    "le la les et des du de un une est que qui dans pour par sur au en il "
    "der die das und den von zu mit ist im dem ein eine auf nicht sich "
    "el los las y se del con para una su al es lo no por"
).split()

# Latin letters that the languages of these words don't use, such as those of Polish, Czech or Turkish.
OTHER_LETTERS = "[\u0100-\u0151\u0154-\u0177\u0179-\u024F]"


@dataclass(frozen=True)
class Threshold:
    """A text passes if ``measure``, divided by ``per``, lies within the bounds."""

    measure: str
    per: str | None = None
    least: float | None = None
    most: float | None = None
    #: The rule judges only texts with this many words; ratios of short texts say little.
    from_words: int = 0
    #: The rule judges only texts in languages that ``STOP_WORDS`` may cover.
    covered: bool = False


# Texts that fail either of these are never kept.
BASE_RULES = (
    Threshold("n_words", least=10),
    Threshold("n_repeat_words", per="n_words", most=0.2),
)

RULES = (
    Threshold("word_chars", per="n_words", least=2, most=15),
    Threshold("n_symbols", per="n_words", most=0.1),
    Threshold("n_exclamations", per="n_words", most=0.3),
    Threshold("n_dup_lines", per="n_lines", most=0.5),
    Threshold("n_stop_words", per="n_words", least=0.04, from_words=60, covered=True),
)


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+"))


def _window_hashes(words: Column) -> Column:
    """A hash of each run of ``WINDOW`` consecutive words."""
    return bind(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda h: F.transform(
            F.slice(h, F.lit(1), F.greatest(F.size(h) - (WINDOW - 1), F.lit(0))),
            lambda x, i: F.xxhash64(x, *(F.get(h, i + k) for k in range(1, WINDOW))),
        ),
    )


def _words_in_repeats(hashes: Column) -> Column:
    """How many words lie in windows whose hash occurs twice or more."""
    by_hash = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = bind(
        by_hash,
        lambda s: F.filter(
            s,
            lambda x, k: F.coalesce(x.h == F.get(s, k - 1).h, F.lit(False))
            | F.coalesce(x.h == F.get(s, k + 1).h, F.lit(False)),
        ),
    )
    starts = F.sort_array(F.transform(repeated, lambda x: x.i))
    new_words = bind(
        starts,
        lambda s: F.transform(s, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(s, k + 1) - p, F.lit(WINDOW)))),
    )
    return F.when(
        F.size(F.array_distinct(hashes)) < F.size(hashes),
        F.aggregate(new_words, F.lit(0).cast("long"), lambda total, n: total + n),
    ).otherwise(F.lit(0).cast("long"))


def measures(text: Column) -> Column:
    """A struct of counts of the whole text (null counts as empty).

    ``n_stop_words`` counts stop words in either case.
    """
    stop_words = rf"(?i)(?<![^ \t-\r])(?:{'|'.join(dict.fromkeys(STOP_WORDS))})(?![^ \t-\r])"

    def measured(t: Column, words: Column, lines: Column) -> Column:
        def long(count: Column, name: str) -> Column:
            return count.cast("long").alias(name)

        return F.struct(
            long(F.size(words), "n_words"),
            long(F.length(F.array_join(words, "")), "word_chars"),
            long(F.regexp_count(t, F.lit(SYMBOLS)), "n_symbols"),
            long(F.size(lines) - F.size(F.array_distinct(lines)), "n_dup_lines"),
            long(bind(_window_hashes(words), _words_in_repeats), "n_repeat_words"),
            long(F.size(lines), "n_lines"),
            long(F.regexp_count(t, F.lit("!")), "n_exclamations"),
            long(F.regexp_count(t, F.lit(stop_words)), "n_stop_words"),
            # Letters of other scripts take two bytes or more, those of Latin script mostly one.
            ((2 * F.octet_length(t) <= 3 * F.length(t)) & ~t.rlike(OTHER_LETTERS)).alias("covered"),
        )

    return bind(
        F.coalesce(text, F.lit("")),
        lambda t: bind(
            _words(t),
            lambda w: bind(
                F.filter(F.split(t, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != ""),
                lambda lines: measured(t, w, lines),
            ),
        ),
    )


def passes(m: Column, rules: tuple[Threshold, ...]) -> Column:
    """Whether the measures ``m`` lie within every bound of ``rules``.

    Ratios are compared by multiplying, so no measure is ever divided by zero.
    """
    verdict = F.lit(True)
    for rule in rules:
        value, base = m[rule.measure], F.lit(1) if rule.per is None else m[rule.per]
        within = F.lit(True)
        if rule.least is not None:
            within = within & (value >= base * rule.least)
        if rule.most is not None:
            within = within & (value <= base * rule.most)
        exempt = m["n_words"] < rule.from_words
        if rule.covered:
            exempt = exempt | ~m["covered"]
        verdict = verdict & (within | exempt)
    return verdict


def judged(text: Column, rules: tuple[Threshold, ...] = RULES) -> Column:
    """The measures of a text with ``base_failed`` and the verdict ``kept``."""
    return bind(
        measures(text),
        lambda m: F.struct(
            m.alias("measures"),
            (~passes(m, BASE_RULES)).alias("base_failed"),
            (passes(m, BASE_RULES) & passes(m, rules)).alias("kept"),
        ),
    )


def keep_good(docs: DataFrame, rules: tuple[Threshold, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` whose ``text`` passes all rules, with the same columns.

    Null and empty texts have no words and go.  Repeated rows are judged alike.
    """
    verdict = free_name(docs, "verdict")
    return docs.withColumn(verdict, judged(F.col("text"), rules)).where(F.col(verdict)["kept"]).drop(verdict)
