"""Judge URLs: host and path rules first, then a character language model.

Two smoothed variable-order Markov models, one of accepted and one of rejected
URLs, give each character a probability from the characters before it.  A URL
is rejected if its log-likelihood under the second model, less that under the
first and divided by its length, exceeds a threshold calibrated on labelled
URLs that the models have not seen.

Models are tables of character sequences with their counts; training and
scoring are joins and sums over them.  URLs are reduced to their *shape* (host
and path with digits as 0), and each shape is scored once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changefold.llm.columns import stored

#: Characters of context plus one: the longest sequence that is counted.
ORDER = 5
#: Weight of the shorter context's estimate, in characters seen.
SMOOTHING = 2.0
#: Size of the alphabet assumed where nothing was seen.
ALPHABET = 64
#: One labelled shape in so many is kept from training and calibrates the threshold.
HELD_OUT = 5


@dataclass(frozen=True)
class UrlRule:
    """Applies to ``host`` and its subdomains if the URL's path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    UrlRule("net", "/", "block"),
    UrlRule("example.net", "/en/", "allow"),
    UrlRule("example.com", "/de/", "block"),
    UrlRule("org", "/fr/", "allow"),
)

# Parts of host names that mark advertising, gambling, adult and spam sites.
REJECTED_TERMS = ("adult", "ads", "bets", "casino", "pills", "porn", "spam", "xxx")


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A to Z in lower case; empty if there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def has_rejected_term(host: Column) -> Column:
    """Whether a term is a whole part of the host, between dots, hyphens and its ends; ``downloads`` holds no ``ads``."""
    return host.rlike(rf"(?:^|[.-])(?:{'|'.join(REJECTED_TERMS)})(?:[.:-]|$)")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty if there is no host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: tuple[UrlRule, ...] = RULES) -> Column:
    """A struct ``(name, verdict)`` of the longest rule that applies, or null."""
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        applies = F.concat(F.lit("."), host).endswith("." + rule.host) & path.startswith(rule.path)
        found = F.when(applies, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def shape_of(host: Column, path: Column) -> Column:
    """The text the models read: host and path with every digit as 0."""
    return F.translate(F.concat(host, path), "123456789", "000000000")


def _sequences(shape: Column, length: int) -> Column:
    """One sequence of ``length`` characters for each character of the shape and its end mark."""
    padded = F.concat(F.lit("^" * (length - 1)), shape, F.lit("$"))
    return F.transform(F.sequence(F.lit(1), F.length(shape) + 1), lambda i: F.substring(padded, i, F.lit(length)))


def train(shapes: DataFrame, order: int = ORDER, smoothing: float = SMOOTHING) -> DataFrame:
    """``(sequence, log_ratio)`` for every longest sequence that occurs in ``shapes``.

    ``shapes`` has ``shape`` and the weights ``accepted`` and ``rejected`` (0 for
    URLs without a label).  A sequence's probability mixes its share among those
    with the same context with the estimate from the context shortened by one.
    """
    lengths = F.explode(F.concat(*(_sequences(F.col("shape"), n) for n in range(1, order + 1)))).alias("sequence")
    counts = stored(
        shapes.select("accepted", "rejected", lengths)
        .groupBy("sequence")
        .agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected")),
        "url-sequences",
    )
    known = None
    for n in range(1, order + 1):
        level = counts.where(F.length("sequence") == n).withColumn("context", F.substring("sequence", 1, n - 1))
        contexts = level.groupBy("context").agg(
            F.sum("accepted").alias("context_accepted"), F.sum("rejected").alias("context_rejected")
        )
        level = level.join(contexts, "context")
        if known is None:
            level = level.withColumns({"p_accepted": F.lit(1 / ALPHABET), "p_rejected": F.lit(1 / ALPHABET)})
        else:
            level = level.withColumn("shorter", F.substring("sequence", 2, n - 1)).join(known, "shorter")
        known = level.select(
            F.col("sequence").alias("shorter"),
            *(
                ((F.col(k) + smoothing * F.col(f"p_{k}")) / (F.col(f"context_{k}") + smoothing)).alias(f"p_{k}")
                for k in ("accepted", "rejected")
            ),
        )
    return known.select(F.col("shorter").alias("sequence"), F.log(F.col("p_rejected") / F.col("p_accepted")).alias("log_ratio"))


def score(shapes: DataFrame, model: DataFrame, order: int = ORDER) -> DataFrame:
    """``(shape, score)``: the mean log ratio per character; above 0 the rejected model fits better."""
    return (
        shapes.select("shape", F.explode(_sequences(F.col("shape"), order)).alias("sequence"))
        .join(model, "sequence")
        .groupBy("shape")
        .agg(F.avg("log_ratio").alias("score"))
    )


def threshold(scored: DataFrame) -> float:
    """The score that best separates held-out labelled shapes (most even share of right verdicts).

    Scores are counted in steps of 0.01, so a few hundred rows are compared.
    Without labels of both kinds it is 0: the model that fits better decides.
    """
    steps = scored.groupBy(F.round("score", 2).alias("step")).agg(
        F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected")
    )
    upto, every = Window.orderBy("step"), Window.partitionBy()
    passed = {k: F.try_divide(F.sum(k).over(upto), F.sum(k).over(every)) for k in ("accepted", "rejected")}
    share = passed["accepted"] - passed["rejected"]
    best = steps.select("step", share.alias("gain")).where("gain > 0").orderBy(F.desc("gain"), "step").head()
    return 0.0 if best is None else best["step"] + 0.005


def judge(urls: DataFrame, labelled: DataFrame) -> DataFrame:
    """``(shape, score, rejected)`` for every distinct ``shape`` of ``urls``.

    ``labelled`` has ``shape`` and ``accepted`` (true or false).  Shapes with
    both labels count for both.  An empty table gives an empty result.
    """
    weights = labelled.groupBy("shape").agg(
        F.count_if("accepted").alias("accepted"), F.count_if(~F.col("accepted")).alias("rejected")
    )
    held_out = F.pmod(F.xxhash64("shape"), F.lit(HELD_OUT)) == 0
    shapes = stored(
        urls.select("shape").distinct().join(weights, "shape", "left").na.fill(0).withColumn("held_out", held_out),
        "url-shapes",
    )
    kept = ~F.col("held_out")
    seen = shapes.select("shape", *(F.when(kept, F.col(k)).otherwise(0).alias(k) for k in ("accepted", "rejected")))
    scored = stored(score(shapes, train(seen)), "url-scores")
    # Each shape counts once here: many pages of one site say no more about other sites.
    calibration = scored.join(shapes.where("held_out"), "shape").select(
        "score", *(F.signum(k).alias(k) for k in ("accepted", "rejected"))
    )
    return scored.withColumn("rejected", F.col("score") > threshold(calibration))
