"""Jobs over the document tables: each takes (spark, data_dir) and returns one row per document."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.llm import (alignment, decontaminate, html_text, licenses, near_duplicates, personal_data, pieces, quality_model, quality_rules,
                         substrings)
from txnlens.llm import languages as language_model


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_model_file() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def token_digests(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Tokenise every document: number of ids, and digests of the ids and of the text they decode to."""
    tokens = pieces.tokenize(_table(spark, data_dir, "documents"), model_file or default_model_file())
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_verdicts(spark: SparkSession, data_dir: str, policy: str = "web-1") -> DataFrame:
    """Measure every document, and judge it by the base rules and by a whole policy."""
    ledger = quality_rules.rule_ledger(_table(spark, data_dir, "documents"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~quality_rules.apply_policy("base")).alias("base_failed"),
                         (quality_rules.apply_policy("base") & quality_rules.apply_policy(policy)).alias("kept"), "failures")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find personal data in every document: counts of the base kinds and where all spans are."""
    found = personal_data.personal_data(_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*personal_data.BASE_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    counts = [count(kind) for kind in personal_data.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(personal_data.listed(base), 256).alias("base_sha256"),
                        personal_data.listed(F.col("spans")).alias("spans"))


def _is_fold(parts: int, fold: int) -> Column:
    """Whether a document belongs to one of ``parts`` folds, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == fold


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, having learned from three quarters of the documents."""
    docs = _table(spark, data_dir, "documents")
    held_out = _is_fold(4, 2)
    model = language_model.fit_languages(docs.where(~held_out))
    found = language_model.identify_languages(docs, model)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("lang").alias("lang_pred"), "score")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, one row per pair."""
    return decontaminate.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, having learned from two thirds of the labels."""
    docs, held_out = _table(spark, data_dir, "documents"), _is_fold(3, 1)
    model = quality_model.fit_quality(docs, _table(spark, data_dir, "labels").where(~held_out))
    scored = quality_model.score_quality(docs, model)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page, and its length."""
    texts = html_text.extract_text(_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages from every document: what went, and a digest of what stays."""
    cut = substrings.remove_repeats(_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their three-word shingles."""
    return near_duplicates.near_duplicate_groups(_table(spark, data_dir, "documents"), shingle_words=3, similarity=0.85)


def token_alignment(spark: SparkSession, data_dir: str, ranks_file: str | None = None, model_file: str | None = None) -> DataFrame:
    """Line up the tokens of two tokenizers in every document, and weigh their links by the whole corpus."""
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    aligned = alignment.align(_table(spark, data_dir, "documents"), ranks_file, model_file or default_model_file())
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    weighed = alignment.weigh_links(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest, "pairs", "times"))
    return weighed.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document names or quotes."""
    return licenses.scan_licences(_table(spark, data_dir, "documents"))
