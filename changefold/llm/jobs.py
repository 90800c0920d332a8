"""Corpus jobs: each reads its tables from a folder and returns one row per result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold.llm import decontamination, main_text, near_duplicates, packing, quality_model, quality_rules, secret_scan, sharding, spelling_variants, subword_lattice, token_alignment, url_filter
from changefold.llm.columns import stored


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def quality_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the quality rules measure in each document and whether they keep it."""
    judged = _table(spark, tables_dir, "documents").select("doc_id", quality_rules.judged(F.col("text")).alias("q"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *(F.col("q.measures")[c].alias(c) for c in counts), "q.base_failed", "q.kept")


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds secrets: counts of the base kinds, their digest, and all spans as text."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs)
    base = [rule.kind for rule in secret_scan.BASE_RULES]

    def as_text(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count_of(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    base_spans = F.filter("secrets", lambda s: s.kind.isin(base))
    return found.select(
        "doc_id",
        *(count_of(kind) for kind in base),
        F.sha2(as_text(base_spans), 256).alias("base_sha256"),
        as_text(F.col("secrets")).alias("spans"),
    )


SHARDS = 40


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A shard and a place in it for every document; copies of a text share a shard where they fit."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.md5(text.cast("binary")).alias("link"),
    )
    dealt = sharding.deal(stored(docs, "shard-documents"), SHARDS)
    return dealt.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to allow each page by its URL.

    The rules decide first.  The model learns rejected URLs from host names with
    a known unwanted term, and accepted ones from the others that no rule blocks.
    """
    url = F.col("url")
    pages = _table(spark, tables_dir, "pages").select("page_id", url_filter.host_of(url).alias("host"), url_filter.path_of(url).alias("path"))
    pages = pages.withColumn("fit", url_filter.rule_for(F.col("host"), F.col("path")))
    pages = pages.withColumn("shape", url_filter.shape_of(F.col("host"), F.col("path")))
    unwanted = url_filter.has_rejected_term(F.col("host"))
    blocked = F.coalesce(F.col("fit.verdict") == "block", F.lit(False))
    labelled = pages.where(unwanted | ~blocked).where("host != ''").select("shape", (~unwanted).alias("accepted"))
    judged = url_filter.judge(pages, labelled)
    by_model = F.when(F.col("rejected"), "block").otherwise("allow")
    return pages.join(judged, "shape", "left").select(
        "page_id", "host", "path", F.col("fit.name").alias("rule"), F.coalesce("fit.verdict", by_model).alias("verdict"), "score"
    )


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near copies each document belongs to, with its links to other texts and its copies."""
    return near_duplicates.classes(_table(spark, tables_dir, "documents").select("doc_id", "text"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document that repeats a passage of a benchmark item, with the number of words that agree."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    leaked = stored(decontamination.leaked_texts(docs, _table(spark, tables_dir, "benchmark")), "benchmark-leaks")
    keyed = docs.select("doc_id", near_duplicates.text_key(F.col("text")).alias("text_key"))
    return keyed.join(leaked, "text_key").select("doc_id", "item_id", "n_words")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each tokenized document lies in sequences of 1024 tokens."""
    return packing.pack(_table(spark, tables_dir, "documents"), tokenizer_file())


def tokenizer_file() -> str:
    """The tokenizer definition in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality, by a network fitted on the labelled ones not held out."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    network = quality_model.train(docs, _table(spark, tables_dir, "labels"))
    return quality_model.score(docs, network).select(
        "doc_id",
        quality_model.is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def main_texts_of_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page, without menus, notices, adverts, comments and markup."""
    return main_text.main_texts(_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def token_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece tokenizer fit together in each document."""
    return token_alignment.align(_table(spark, tables_dir, "documents"), tokenizer_file(), pieces_file())


def pieces_file() -> str:
    """The sentence-piece vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is, by a model of word pieces learned from those not held out."""
    return subword_lattice.score(_table(spark, tables_dir, "documents"), pieces_file())


def word_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word of the documents with the more common word that it is a spelling of."""
    return spelling_variants.variants(_table(spark, tables_dir, "documents"))
