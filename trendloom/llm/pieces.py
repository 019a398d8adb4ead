"""SentencePiece N-best encoding and decoding.

Each text is split into words at boundaries that no piece spans. Its lattice is the concatenation of the word
lattices, so each distinct word in a batch is segmented once. The N best paths can differ from the best path
only in the N - 1 words with the smallest second-best margins, so N-best search is limited to those words.
"""

import os
from functools import cache, partial
from itertools import islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.llm.arrays import (
    lists,
    lengths_to_offsets,
    segment_sums,
    concat_ranges,
    strings,
    to_utf8_buffers,
)
from trendloom.llm.piece_lattice import Lattice, PieceModel
from trendloom.llm.tasks import (
    CHUNK_BYTES,
    Columns,
    sanitise_text,
    with_computed_columns,
)

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

# A lattice has several edges per character, so it needs about twice the memory of other array operations.
_LATTICE_CHUNK_BYTES = CHUNK_BYTES // 2

_EDIT_FIELDS = "start: int, length: int, piece_ids: array<int>"
_ALTERNATIVE_FIELDS = f"score: double, edits: array<struct<{_EDIT_FIELDS}>>"
_ENCODED_SCHEMA = f"piece_ids array<int>, score double, alternatives array<struct<{_ALTERNATIVE_FIELDS}>>"


def load_piece_model(spark: SparkSession, path: str | None = None) -> PieceModel:
    """Load a SentencePiece model from a local path or any URL that Spark can read.

    Defaults to `DEFAULT_MODEL_FILE` in the directory set by the TOKENIZER_DIR environment variable.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise FileNotFoundError(
            "Give the path of a SentencePiece model, or set TOKENIZER_DIR."
        )
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    if "://" in path:
        return PieceModel(
            bytes(spark.read.format("binaryFile").load(path).first().content)
        )
    with open(path, "rb") as file:
        return PieceModel(file.read())


def with_pieces(
    df: DataFrame,
    model: PieceModel,
    n_best: int = 1,
    verify: bool = False,
    text_col: str = "text",
) -> DataFrame:
    """Add or replace the columns `piece_ids` (the best segmentation), `score` and `alternatives`.

    `alternatives` holds up to `n_best` - 1 further segmentations, best first. They differ from the best in only
    a few words, so each is stored as a `score` and a list of `edits`. An edit replaces `length` ids at `start`
    with its own `piece_ids`; use `all_segmentations` to expand them. Tie-breaking is deterministic and depends
    only on the text. An out-of-vocabulary character uses byte fallback if the model supports it, and otherwise
    becomes one unknown piece. Null and empty texts have no pieces and a score of 0.

    If `verify` is set, the ids are decoded in the same pass and `round_trip` flags an exact match with the text.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1.")
    encode, schema = (
        (_encode_and_verify, f"{_ENCODED_SCHEMA}, round_trip boolean")
        if verify
        else (_encoded, _ENCODED_SCHEMA)
    )
    return with_computed_columns(
        df,
        sanitise_text(text_col),
        partial(encode, model, n_best),
        schema,
        _LATTICE_CHUNK_BYTES,
    )


def all_segmentations() -> Column:
    """Expand an encoded row into its N best segmentations, best first, each with `score` and `piece_ids`."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        end = edit["start"] + edit["length"]
        return F.concat(
            F.slice(ids, 1, edit["start"]),
            edit["piece_ids"],
            F.slice(ids, end + 1, F.size(ids) - end),
        )

    def expand_alternative(alternative: Column) -> Column:
        ids = F.aggregate(
            F.reverse(alternative["edits"]), F.col("piece_ids"), apply_edit
        )
        return F.struct(alternative["score"].alias("score"), ids.alias("piece_ids"))

    return F.concat(
        F.array(F.struct("score", "piece_ids")),
        F.transform("alternatives", expand_alternative),
    )


def with_decoded(
    df: DataFrame, model: PieceModel, ids_col: str = "piece_ids"
) -> DataFrame:
    """Add or replace the `decoded` column with the text decoded from the piece ids.

    Decoding is lossless if the model has byte fallback and doesn't normalise text. Null and empty lists decode
    to an empty string. Control pieces are skipped, null or out-of-range ids are treated as unknown, and invalid
    UTF-8 bytes become U+FFFD.
    """
    return with_computed_columns(
        df,
        F.col(ids_col).cast("array<int>"),
        partial(_decode_batch, model),
        "decoded string",
    )


def _encoded(model: PieceModel, n_best: int, texts: pa.Array) -> Columns:
    words, text_offsets = _words(model.normalized(texts), model.is_seam)
    word_ids = words.indices.to_numpy()
    lattice = Lattice(words.dictionary, model)
    ids, id_offsets, margins = lattice.best_paths()
    lengths = np.diff(id_offsets)[word_ids]
    word_offsets = lengths_to_offsets(lengths)
    scores = segment_sums(lattice.scores[word_ids], text_offsets)

    @cache
    def get_word_alternatives(word_id: int) -> list[tuple[float, list[int]]]:
        return list(islice(lattice.paths(word_id), 1, n_best))

    def get_text_alternatives(start: int, stop: int, score: float) -> list[tuple]:
        beam: list[tuple[float, list]] = [(0.0, [])]
        for word_index in (
            start + _smallest_indices(margins[word_ids[start:stop]], n_best - 1)
        ).tolist():
            edit_span = (
                word_offsets.item(word_index) - word_offsets.item(start),
                lengths.item(word_index),
            )
            alt_paths = get_word_alternatives(word_ids.item(word_index))
            beam += [
                (loss + delta, [*edits, (*edit_span, path)])
                for loss, edits in beam
                for delta, path in alt_paths
            ]
            beam = sorted(beam, key=itemgetter(0))[:n_best]
        return [(score - loss, edits) for loss, edits in beam[1:]]

    spans = pairwise(text_offsets.tolist())
    return {
        "piece_ids": lists(
            word_offsets[text_offsets],
            ids[concat_ranges(id_offsets[word_ids], lengths)],
        ),
        "score": scores,
        "alternatives": [
            get_text_alternatives(*span, score)
            for span, score in zip(spans, scores.tolist(), strict=True)
        ],
    }


def _encode_and_verify(model: PieceModel, n_best: int, texts: pa.Array) -> Columns:
    encoded = _encoded(model, n_best, texts)
    return {
        **encoded,
        "round_trip": pc.equal(
            pa.array(_decode_batch(model, encoded["piece_ids"])["decoded"]), texts
        ),
    }


def _words(
    texts: pa.Array, split_table: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split the texts and return the dictionary-encoded words and each text's offset into them."""
    content, offsets = to_utf8_buffers(texts)
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = split_table.take(
        content[:-1].astype(np.uint16) << 8 | content[1:]
    )
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary)
    return strings(starts, content).dictionary_encode(), np.searchsorted(
        starts, offsets
    )


def _smallest_indices(values: np.ndarray, count: int) -> np.ndarray:
    """Return the sorted indices of the `count` smallest values, breaking ties by lowest index."""
    if not 0 < count < len(values):
        return np.arange(min(count, len(values)))
    candidates = np.flatnonzero(values <= np.partition(values, count - 1)[count - 1])
    return np.sort(candidates[np.argsort(values[candidates], kind="stable")[:count]])


def _decode_batch(model: PieceModel, id_lists: pa.Array) -> Columns:
    ids = id_lists.flatten().fill_null(model.unknown_id).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(model.surfaces)), ids, model.unknown_id)
    content, piece_offsets = to_utf8_buffers(model.surfaces.take(ids))
    offsets = piece_offsets[
        lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
    ]
    text_bytes = content.tobytes()
    texts = (
        text_bytes[start:stop].decode(errors="replace")
        for start, stop in pairwise(offsets.tolist())
    )
    return {"decoded": [text.removeprefix(model.prefix) for text in texts]}
