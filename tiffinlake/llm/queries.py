"""Queries that run each operator on its full table in a corpus directory, with production settings.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, toxic),
`benchmark` (item_id, text), `pages` (page_id, url, html) and `embeddings` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffinlake.llm.decontamination import find_contamination
from tiffinlake.llm.language_id import train_language_id
from tiffinlake.llm.language_model import train_language_model
from tiffinlake.llm.near_duplicates import LshForest, near_duplicate_groups
from tiffinlake.llm.packing import pack_similar_apart
from tiffinlake.llm.secret_patterns import PATTERNS
from tiffinlake.llm.secret_scan import find_secret_spans, train_secret_tagger
from tiffinlake.llm.sharding import ShardTree, assign_shards
from tiffinlake.llm.top_k import quantize, top_k_inner_products
from tiffinlake.llm.toxicity import TOXICITY_THRESHOLD, train_toxicity
from tiffinlake.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    looks_like_spam,
)
from tiffinlake.operators.joins import lookup
from tiffinlake.sources.exports import read_table

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
NUM_SHARDS = 8


def held_out(num_folds: int) -> Column:
    """Return whether `doc_id` hashes to the one fold of `num_folds` excluded from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(2)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count and closest match."""
    documents = read_table(spark, data_dir, "documents")
    matches = find_contamination(documents, read_table(spark, data_dir, "benchmark"))
    match_summary = matches.groupBy("doc_id").agg(
        F.count("*").alias("n_items"),
        F.max(F.struct("similarity", "item_id", "first_word")).alias("best"),
    )
    return lookup(documents.select("doc_id"), match_summary, ["doc_id"]).select(
        "doc_id",
        F.isnotnull("best").alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        "best.*",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by rule, falling back to its path template."""
    pages = read_table(spark, data_dir, "pages")
    classified = classify_urls(pages, looks_like_spam("url", "html"), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    documents = read_table(spark, data_dir, "documents")
    model = train_language_id(documents.where(~held_out(4)))
    return documents.select("doc_id", model.identify("text").alias("found")).select(
        "doc_id",
        held_out(4).alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        "found.bits_per_byte",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the regex matches."""
    documents = read_table(spark, data_dir, "documents")
    spans = find_secret_spans(
        "text", train_secret_tagger(documents), whole_matches=True
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    def format_spans(span_array: Column) -> Column:
        formatted = F.transform(
            span_array, lambda s: F.concat_ws(":", s.kind, s.start, s.end)
        )
        return F.array_join(formatted, ",")

    return documents.select("doc_id", spans.alias("found")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under models trained on 6/7 of the documents."""
    documents = read_table(spark, data_dir, "documents")
    model = train_language_model(documents.where(~held_out(7)))
    return model.score(documents).select(
        "doc_id",
        held_out(7).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with five-word shingle Jaccard similarity >= 85%."""
    documents = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(documents, forest=LshForest(percent=85))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th vector by inner product, quantizing to 1/256."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 256).alias("embedding"))
    return top_k_inner_products(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-word sequences, keeping near duplicates separate."""
    return pack_similar_apart(read_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's slot in one of eight shards, and its shard after adding a ninth.

    Eight shards fill two regions, so the ninth starts a third region and documents move only to
    the new shard.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded = assign_shards(
        metadata, ShardTree.regular(NUM_SHARDS), tie_breakers=["text_crc32"]
    )
    return sharded.withColumn(
        "grown_shard", ShardTree.regular(NUM_SHARDS + 1).shard_of("doc_id")
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on 75% of the labels."""
    documents = read_table(spark, data_dir, "documents")
    model = train_toxicity(
        documents, read_table(spark, data_dir, "labels").where(~held_out(4))
    )
    scored = documents.select(
        "doc_id", held_out(4).alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )
