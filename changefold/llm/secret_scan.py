"""Find credentials in texts, with a trigram index that spares most texts most patterns.

1. Each rule's regular expression is turned into a Boolean query over trigrams.
2. One pass over the texts writes the index: a posting for every text and every
   trigram that some query names.  Postings are keyed by the text's hash, so
   copies of a text share theirs.
3. The postings of each text are brought together and the queries evaluated:
   the result names, for each text, the rules that can match.
4. Only those rules scan the text.  Rules without mandatory trigrams scan all.

A text whose hash meets another's gets that text's rules too and is scanned
once more than needed; the index never hides a match.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefold.llm.columns import bind, free_name, stored
from changefold.llm.trigram_query import Query, trigram_query, trigrams_of


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds spans, leftmost first; a span counts if its ``group`` has ``least`` characters.

    Rules with ``whole`` redact first, as others would cut their long matches up.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    whole: bool = False


BASE_RULES = (
    Rule(
        "assign",
        r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        group=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# A key up to its END line.  If there is none before the next five dashes: its header lines, then
# long runs of base64 characters and lines of nothing else.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"(?:[^-]*+(?:-{1,4}(?!-)[^-]*+)*+-----END [A-Z ]*PRIVATE KEY-----"
    r"|(?:(?:\s++[A-Za-z-]++: [^\r\n]*+)++(?=\s*+[A-Za-z0-9+/=]{20}))?+"
    r"(?:(?:\s|\\[nr])++[A-Za-z0-9+/=]{20,}+|(?:\r?\n|\\n)[ \t]*+[A-Za-z0-9+/=]++[ \t]*+(?![^\r\n\\\"]))*+)"
)

# Well-known formats of keys and tokens.
MORE_RULES = (
    Rule("private_key", PRIVATE_KEY, whole=True),
    Rule("code_host_token", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abps]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("payment_key", r"[rs]k_live_[A-Za-z0-9]{20,}"),
)

RULES = BASE_RULES + MORE_RULES


def _holds(query: Query, trigrams: Column) -> Column:
    if isinstance(query, str):
        return F.array_contains(trigrams, query)
    kind, parts = query
    return reduce(lambda a, b: a & b if kind == "and" else a | b, [_holds(p, trigrams) for p in parts])


def trigram_index(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Postings ``(trigram, text_hash)`` for the trigrams that the rules' queries name."""
    wanted = sorted(set().union(*(trigrams_of(trigram_query(r.pattern)) for r in rules)))
    known = F.array(*(F.lit(t) for t in wanted)).cast("array<string>")
    present = bind(F.lower("text"), lambda text: F.filter(known, lambda t: F.contains(text, t)))
    return docs.select(F.explode(present).alias("trigram"), F.xxhash64("text").alias("text_hash"))


def candidates(index: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``(text_hash, candidate_rules)``: the indexed rules whose trigram query a text satisfies."""
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    matching = F.array_compact(
        F.array(*(F.when(_holds(q, F.col("trigrams")), F.lit(kind)) for kind, q in queries.items() if q is not None))
    )
    return (
        index.groupBy("text_hash")
        .agg(F.collect_set("trigram").alias("trigrams"))
        .select("text_hash", matching.alias("candidate_rules"))
        .where(F.size("candidate_rules") > 0)
    )


def with_candidates(docs: DataFrame, rules: tuple[Rule, ...], name: str) -> DataFrame:
    """``docs`` with an array column ``name`` of the indexed rules to try on each row."""
    if all(trigram_query(r.pattern) is None for r in rules):
        return docs.withColumn(name, F.array().cast("array<string>"))
    key = free_name(docs, "text_hash")
    found = stored(candidates(trigram_index(docs, rules), rules), "secret-candidates")
    found = found.select(F.col("text_hash").alias(key), F.col("candidate_rules").alias(name))
    return docs.withColumn(key, F.xxhash64("text")).join(found, key, "left").drop(key)


def _matches(text: Column, rule: Rule, tried: Column) -> Column:
    """The strings a rule finds, in text order; an empty array if it is not tried."""
    wanted = F.lit(True) if trigram_query(rule.pattern) is None else F.array_contains(tried, rule.kind)
    return F.when(wanted & text.rlike(rule.pattern), F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))).otherwise(
        F.array().cast("array<string>")
    )


def _counts(match: Column, rule: Rule) -> Column:
    if not rule.least:
        return F.lit(True)
    return F.length(F.regexp_extract(match, rule.pattern, rule.group)) >= rule.least


#: Matches whose places are found in one go.
PART = 64


def _spans(text: Column, rule: Rule, rank: int, tried: Column) -> Column:
    """Spans of one rule: positions follow from the lengths of the matches and of the gaps between them."""
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")

    def placed(matches: Column, gaps: Column) -> Column:
        def of_part(part: Column) -> Column:
            return F.sequence(part * PART, F.least(part * PART + PART, F.size(matches)) - 1)

        def width(i: Column) -> Column:
            return F.length(F.get(gaps, i)) + F.length(F.get(matches, i))

        def step(s: Column, i: Column) -> Column:
            start = s.at + F.length(F.get(gaps, i))
            end = start + F.length(F.get(matches, i))
            span = F.struct(
                start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind")
            )
            more = F.when(_counts(F.get(matches, i), rule), F.array(span)).otherwise(none)
            return F.struct(end.alias("at"), F.concat(s.spans, more).alias("spans"))

        def spans_from(at: Column, part: Column) -> Column:
            return F.aggregate(of_part(part), F.struct(at.alias("at"), none.alias("spans")), step, lambda s: s.spans)

        # Each step copies the list so far, so lists are short: one for each part, after one of where the parts start.
        parts = F.sequence(F.lit(0), F.floor((F.size(matches) - 1) / PART).cast("int"))
        starts = F.aggregate(
            parts,
            F.array(F.lit(0)),
            lambda found, part: F.concat(
                found, F.array(F.element_at(found, -1) + F.aggregate(of_part(part), F.lit(0), lambda total, i: total + width(i)))
            ),
        )
        return bind(starts, lambda s: F.flatten(F.transform(parts, lambda part: spans_from(F.get(s, part), part))))

    return bind(
        _matches(text, rule, tried),
        lambda m: F.when(F.size(m) > 0, bind(F.split(text, rule.pattern), lambda gaps: placed(m, gaps))).otherwise(none),
    )


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, name: str = "secrets") -> DataFrame:
    """``docs`` with an array column ``name`` of spans ``(start, rank, end, kind)``.

    Positions count code points, ends are exclusive, and spans are in the order
    of their starts, then of the rules.  Null and empty texts have no spans;
    repeated rows each get theirs.
    """
    tried = free_name(docs, "tried")
    text = F.coalesce("text", F.lit(""))
    spans = F.concat(*(_spans(text, rule, rank, F.col(tried)) for rank, rule in enumerate(rules)))
    return with_candidates(docs, rules, tried).withColumn(name, F.sort_array(spans)).drop(tried)


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[kind]``; all rows and columns stay.

    Rules apply one after the other, those for whole blocks first, each to what
    the ones before it left.
    """
    tried = free_name(docs, "tried")
    found = with_candidates(docs, rules, tried)
    text = F.col("text")
    for rule in sorted(rules, key=lambda r: not r.whole):
        text = bind(text, partial(_redacted, rule, F.col(tried)))
    return found.withColumn("text", text).select(docs.columns)


def _redacted(rule: Rule, tried: Column, text: Column) -> Column:
    def rebuilt(matches: Column, gaps: Column) -> Column:
        pieces = F.transform(
            gaps,
            lambda gap, i: F.concat(
                gap,
                F.when(i >= F.size(matches), "")
                .when(_counts(F.get(matches, i), rule), f"[{rule.kind}]")
                .otherwise(F.get(matches, i)),
            ),
        )
        return F.array_join(pieces, "")

    return bind(
        _matches(text, rule, tried),
        lambda m: F.when(F.size(m) > 0, bind(F.split(text, rule.pattern), lambda gaps: rebuilt(m, gaps))).otherwise(text),
    )
