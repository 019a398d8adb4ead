"""Queries that run each operator on its full input table with production settings.

Each query takes a SparkSession and the directory containing the `documents`, `labels`, `benchmark`, `pages` and
`embeddings` tables. Held-out documents are excluded from training, so they can be used for evaluation.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.llm.decontamination import benchmark_overlap
from trendloom.llm.embedding_duplicates import CosineSearch, find_near_duplicate_vectors
from trendloom.llm.fitting import is_held_out
from trendloom.llm.languages import fit_languages, with_language
from trendloom.llm.licenses import with_licenses
from trendloom.llm.minhash import MinHash, find_near_duplicate_groups
from trendloom.llm.personal_data import fit_tagger, with_personal_data
from trendloom.llm.personal_patterns import FORMAT_PATTERNS
from trendloom.llm.pieces import load_piece_model, with_pieces
from trendloom.llm.quality import fit_quality, with_quality, with_statistics
from trendloom.llm.tasks import sanitise_text
from trendloom.llm.toxicity import fit_toxicity, with_toxicity
from trendloom.llm.url_filters import (
    Rule,
    longest_matching_rule,
    url_host,
    mine_block_rules,
    url_path,
    with_url_verdicts,
)
from trendloom.sources.inputs import require_input_path
from trendloom.sources.scratch import materialize

GOOD_QUALITY_SCORE = 0.3
TOXIC_SCORE = 0.5
SEGMENTATIONS = 4

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

# Hostname keywords that indicate advertising, adult content, gambling, drugs or spam.
UNWANTED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with all of its columns."""
    return spark.read.parquet(require_input_path(spark, data_dir, table_name))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding held-out documents."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def get_reference_sql(query_name: str) -> str:
    """Return the brute-force DuckDB reference SQL for the named query."""
    return (Path(__file__).parent / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence matches and the `license` with the highest `coverage` (null and 0 if none)."""
    matches_df = with_licenses(_read_texts(spark, data_dir)).withColumn(
        "coverage", F.array_max("licenses.coverage")
    )
    best = F.get(
        F.filter("licenses", lambda match: match["coverage"] == F.col("coverage")), 0
    )
    return matches_df.select(
        "doc_id", best["license"].alias("license"), "coverage", "licenses"
    ).fillna(0, ["coverage"])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality. Texts are read once for both fitting and scoring."""
    stats_df = materialize(with_statistics(_read_texts(spark, data_dir)).drop("text"))
    model = fit_quality(
        stats_df.join(
            training_labels(spark, data_dir).select("doc_id", "quality"), "doc_id"
        )
    )
    return with_quality(stats_df, model).select(
        *_classification_columns(GOOD_QUALITY_SCORE), "log_odds"
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using the manual rules, falling back to mined rules.

    Pages are unlabelled, so rule mining treats a page as blocked if a manual rule blocks it or its host
    contains a blocklisted keyword. The mined rules generalise to URLs with the same co-occurring tokens.
    """
    pages_df = read_corpus_table(spark, data_dir, "pages").select(
        "page_id", sanitise_text("url").alias("url")
    )
    parsed_df = pages_df.select(
        "url",
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
    )
    blocked_by_rule = longest_matching_rule(F.col("host"), F.col("path"), URL_RULES)[
        "verdict"
    ].eqNullSafe("block")
    blocked_by_keyword = F.arrays_overlap(
        F.split("host", "[^a-z]+"), F.lit(list(UNWANTED_HOST_WORDS))
    )
    mined_rules = mine_block_rules(
        parsed_df.select("url", (blocked_by_rule | blocked_by_keyword).alias("blocked"))
    )
    verdicts_df = with_url_verdicts(pages_df, URL_RULES, mined_rules)
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule", "confidence"
    )


def document_pieces(
    spark: SparkSession, data_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Return each document's four best segmentations and whether the best one round-trips to the original text."""
    encoded_df = with_pieces(
        _read_texts(spark, data_dir),
        load_piece_model(spark, model_path),
        SEGMENTATIONS,
        verify=True,
    )
    n_pieces = F.size("piece_ids").cast("long").alias("n_pieces")
    return encoded_df.select(
        "doc_id", n_pieces, "piece_ids", "score", "alternatives", "round_trip"
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, with counts and a digest of the pattern matches."""
    texts_df = _read_texts(spark, data_dir)
    pii_df = with_personal_data(texts_df, fit_tagger(texts_df))
    pii_df = pii_df.withColumn(
        "base", F.filter("spans", lambda span: ~span["inferred"])
    )

    def format_spans(spans_col: str) -> Column:
        return F.array_join(
            F.transform(
                spans_col,
                lambda span: F.concat_ws(":", span.kind, span.start, span.end),
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter("base", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return pii_df.select(
        "doc_id",
        *(count_matches(pattern.kind) for pattern in FORMAT_PATTERNS),
        F.sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        (F.size("spans") - F.size("base")).cast("long").alias("n_inferred"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the mentions that contribute to it."""
    texts_df = _read_texts(spark, data_dir)
    model = fit_toxicity(texts_df, training_labels(spark, data_dir))
    return with_toxicity(texts_df, model).select(
        *_classification_columns(TOXIC_SCORE), "mentions"
    )


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words per document covered by benchmark 13-grams, and a digest of the matched item ids."""
    overlap_df = benchmark_overlap(
        _read_texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    n_items = F.size("item_ids").cast("long").alias("n_items")
    digest = F.sha2(item_ids_csv, 256).alias("items_sha256")
    return overlap_df.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors within each label into connected components at cosine similarity >= 0.93."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"),
        CosineSearch(0.93),
        within="label",
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents into connected components at 4-word shingle similarity >= 0.8."""
    return find_near_duplicate_groups(
        _read_texts(spark, data_dir), MinHash(shingle_words=4, similarity=0.8)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, its cosine similarity and a low-confidence rejection flag."""
    docs_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    predictions_df = with_language(
        docs_df.drop("lang"), fit_languages(docs_df.filter(~is_held_out()))
    )
    lang_pred = F.col("nearest_language").alias("lang_pred")
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), lang_pred, "score", "rejected"
    )


QUERIES = (
    document_licenses,
    document_quality,
    page_verdicts,
    document_pieces,
    document_personal_data,
    document_toxicity,
    document_contamination,
    embedding_duplicates,
    document_duplicates,
    document_languages,
)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _classification_columns(threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return ["doc_id", is_held_out().alias("held_out"), "score", predicted]
