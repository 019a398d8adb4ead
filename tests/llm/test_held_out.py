"""Tests for label leakage: only the text of a held-out document may affect any score."""

from zlib import crc32

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import collect_ordered, land
from trendloom.llm.queries import (
    document_languages,
    document_quality,
    document_toxicity,
)

LABELS = ("quality", "toxic")


def is_held_out(doc_id: int) -> bool:
    return crc32(str(doc_id).encode()) % 5 == 0


@pytest.mark.parametrize(
    "query", [document_quality, document_toxicity, document_languages]
)
def test_corrupted_held_out_labels_do_not_affect_scores(
    spark, recorded_dir, tmp_path, query
):
    docs, labels = (
        pq.read_table(f"{recorded_dir}/{name}.parquet").to_pylist()
        for name in ("documents", "labels")
    )
    corrupted_dir = land(
        tmp_path,
        documents=[
            (
                row["doc_id"],
                row["text"],
                "xx" if is_held_out(row["doc_id"]) else row["lang"],
            )
            for row in docs
        ],
        labels=[
            (
                row["doc_id"],
                *(row[name] ^ is_held_out(row["doc_id"]) for name in LABELS),
            )
            for row in labels
        ],
    )
    held_out_flags, scores = zip(
        *collect_ordered(query(spark, corrupted_dir), "held_out", "score"), strict=True
    )
    assert list(held_out_flags) == [
        is_held_out(doc_id) for doc_id in sorted(row["doc_id"] for row in docs)
    ]
    assert scores == pytest.approx(
        collect_ordered(query(spark, recorded_dir), "score"), abs=1e-6
    )
