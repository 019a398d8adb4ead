"""Pipeline that converts raw documents to token IDs for language model training.

Toxicity filtering runs first so that a toxic document is never chosen to represent a duplicate group. PII is
masked after deduplication and benchmark decontamination, both of which need the original text.

Every stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of the corpus tables. All but the last
preserve the input columns, regardless of their names. Null text is treated as empty and passes
every filter, other nulls are preserved, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.llm.decontamination import benchmark_overlap
from trendloom.llm.minhash import MinHash, find_near_duplicate_groups
from trendloom.llm.personal_data import fit_tagger, mask_personal_data
from trendloom.llm.pieces import load_piece_model, with_pieces
from trendloom.llm.queries import (
    SEGMENTATIONS,
    TOXIC_SCORE,
    read_corpus_table,
    training_labels,
)
from trendloom.llm.toxicity import fit_toxicity, with_toxicity
from trendloom.operators.joins import lookup
from trendloom.sources.scratch import materialize_with_cleanup, stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus's labelled documents."""
    model = fit_toxicity(
        read_corpus_table(spark, sf_dir, "documents"), training_labels(spark, sf_dir)
    )
    return (
        with_toxicity(_with_sort_key(docs), model)
        .filter(F.col("score") < TOXIC_SCORE)
        .select("document.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing the document with the smallest ID."""
    keyed = _with_sort_key(docs)
    groups = find_near_duplicate_groups(
        keyed, MinHash(shingle_words=5, similarity=0.8), id_column="key"
    )
    duplicate_keys = (
        groups.groupBy("key", "kept").count().filter("count > 1 OR NOT kept")
    )
    duplicate_keys = stage(duplicate_keys.drop("count"), repeated=F.count_if("kept"))
    deduplicated = lookup(keyed.drop("text"), duplicate_keys, ["key"], "left_anti")
    if duplicate_keys.metrics["repeated"]:
        repeated = lookup(
            keyed.drop("text"),
            duplicate_keys.frame.filter("kept"),
            ["key"],
            "left_semi",
        )
        representative = F.min_by("document", F.sha2(F.to_json("document"), 256)).alias(
            "document"
        )
        deduplicated = deduplicated.unionByName(
            repeated.groupBy("key").agg(representative)
        )
    return deduplicated.select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    keyed = _with_sort_key(docs)
    overlap = benchmark_overlap(
        keyed, read_corpus_table(spark, sf_dir, "benchmark"), id_column="key"
    )
    contaminated_keys = overlap.filter("contaminated").select("key").distinct()
    return lookup(keyed.drop("text"), contaminated_keys, ["key"], "left_anti").select(
        "document.*"
    )


def mask_personal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with type placeholders such as `[EMAIL]` and update `n_chars` for modified texts."""
    keyed = _with_sort_key(docs)
    masked = mask_personal_data(keyed, fit_tagger(docs))
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        changed = F.col("text") != F.col("document.text")
        document = document.withField(
            "n_chars",
            F.when(changed, F.length("text")).otherwise(F.col("document.n_chars")),
        )
    return masked.select(document.alias("document")).select("document.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, replacing `text` with `piece_ids`, `n_pieces`, `score` and the next-best `alternatives`."""
    encoded = with_pieces(docs, load_piece_model(spark), SEGMENTATIONS)
    return encoded.drop("text").withColumn("n_pieces", F.size("piece_ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing intermediate results to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage_fn) = STAGES
    for _, stage_fn in upstream_stages:
        docs = materialize_with_cleanup(partial(stage_fn, spark, docs, sf_dir))
    return final_stage_fn(spark, docs, sf_dir)


def _with_sort_key(docs: DataFrame) -> DataFrame:
    """Return a sort `key` (ID with nulls last, then text hash), the `text` and the full row as a `document` struct."""
    key = F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )
    return docs.select(key.alias("key"), "text", F.struct("*").alias("document"))
