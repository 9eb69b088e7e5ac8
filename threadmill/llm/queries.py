"""Predefined reports on a corpus folder, one per operator, using production settings.

The folder contains `documents`, `labels`, `benchmark` and `pages` as `<name>.parquet`. Each report
processes its full input table and returns one row per document or page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, concat_ws, expr, sha2, size, transform

from threadmill.llm import (
    decontamination,
    language,
    mixing,
    quality,
    secrets,
    token_counts,
)
from threadmill.llm.main_text import with_main_text
from threadmill.llm.markov import build_training_samples, fit_markov
from threadmill.llm.simhash import duplicate_groups
from threadmill.llm.warc.archives import write_archives
from threadmill.llm.warc.index import index_captures
from threadmill.runtime import new_scratch_path

CONTEXT_TOKENS = 2048
SOURCE_WEIGHTS = (5, 2, 1)

_QUALITY_HELD_OUT = "crc32(string(doc_id)) % 3 <=> 1"
_LANGUAGE_HELD_OUT = "crc32(string(doc_id)) % 5 <=> 0"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def train_quality_model(spark: SparkSession, folder: str) -> quality.QualityModel:
    """Train the quality classifier on a folder's labels, holding out a third for testing."""
    labels = read_table(spark, folder, "labels").filter(f"NOT {_QUALITY_HELD_OUT}")
    return quality.fit_quality_model(read_table(spark, folder, "documents"), labels)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document match benchmark 10-grams, and which items match."""
    index = decontamination.build_index(read_table(spark, folder, "documents"))
    matches = decontamination.find_matches(
        index, read_table(spark, folder, "benchmark")
    )
    return decontamination.contamination_report(index, matches).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's quality score and whether its label was held out from training."""
    documents = read_table(spark, folder, "documents")
    return quality.with_quality(
        documents, train_quality_model(spark, folder)
    ).selectExpr("doc_id", f"{_QUALITY_HELD_OUT} AS held_out", "score", "predicted")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes, tokens, and the code points that fit in the context window."""
    return token_counts.with_prefix_counts(
        read_table(spark, folder, "documents")
    ).select(
        "doc_id",
        expr("bigint(coalesce(octet_length(text), 0)) AS n_bytes"),
        token_counts.n_tokens().alias("n_tokens"),
        (token_counts.n_tokens() > CONTEXT_TOKENS).alias("over_limit"),
        token_counts.max_prefix_chars(CONTEXT_TOKENS)
        .cast("long")
        .alias("chars_within_limit"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words each document contributes to a mix the same size as the corpus."""
    sizes = mixing.compute_document_sizes(read_table(spark, folder, "documents"))
    plan = mixing.plan_mix(sizes, mixing.repeating_weights(sizes, SOURCE_WEIGHTS))
    return mixing.mix_report(sizes, plan).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "n_copies"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    return with_main_text(read_table(spark, folder, "pages")).selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC archives and return the index entry for each page."""
    archive_path = new_scratch_path(spark)
    write_archives(read_table(spark, folder, "pages"), archive_path)
    return index_captures(spark, archive_path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest of the rule-based matches."""
    documents = read_table(spark, folder, "documents")
    model = fit_markov(build_training_samples(documents))
    scanned_documents = secrets.with_secrets(documents, model, whole_matches=True)

    def format_spans(spans: Column | str) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    kinds = [rule.kind for rule in secrets.RULES]
    return scanned_documents.select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's predicted language and whether it was held out from training."""
    documents = read_table(spark, folder, "documents")
    model = language.fit_language_model(documents.filter(f"NOT {_LANGUAGE_HELD_OUT}"))
    return language.with_language(documents, model).selectExpr(
        "doc_id",
        f"{_LANGUAGE_HELD_OUT} AS held_out",
        "lang_pred",
        "score",
        "lang_family",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's SimHash and the first document in its near-duplicate group."""
    return duplicate_groups(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )
