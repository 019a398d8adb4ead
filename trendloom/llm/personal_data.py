"""PII detection and masking with regex patterns, plus a skip-chain conditional random field (CRF) for what they miss."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.llm.arrays import (
    lists,
    mix64,
    offsets_to_segment_ids,
    lookup_indices,
    flatten_lists,
    to_struct_array,
    run_start_mask,
    to_utf8_buffers,
)
from trendloom.llm.fitting import sample_by_row_limit, sample_by_size_limit
from trendloom.llm.personal_patterns import (
    CONTEXT_PATTERNS,
    FORMAT_PATTERNS,
    Span,
    find_matching_spans,
)
from trendloom.llm.skip_chain import NO_KEY, Graph, Potentials, fit_potentials
from trendloom.llm.tasks import Columns, sanitise_text, with_computed_columns
from trendloom.llm.words import (
    NON_ASCII,
    Words,
    alphanumeric,
    byte_classes,
    hash_strings,
)
from trendloom.sources.scratch import scratch_scope

# Supported PII types. A type's label is its index here plus 1.
PII_TYPES = ("email", "ip", "card", "phone", "secret", "name")

_SPAN_FIELDS = "kind: string, start: int, end: int"

# A token's shape is a bitmask with one bit per character class it contains, and one for an initial capital.
_SMALL, _CAPITAL, _DIGIT, _INITIAL = 1, 2, 4, 128
_CHARACTER_BITS = {
    ascii_lowercase + NON_ASCII: _SMALL,
    ascii_uppercase: _CAPITAL,
    digits: _DIGIT,
}
_CHARACTER_BITS |= {"@": 8, ".": 16, "-_": 32, "+": 64}
_GAP_BITS = {"\n": 1, ".!?": 2, ":=": 4, "\"'": 8, "()": 16}
_LENGTH_BIN_EDGES = (2, 3, 4, 5, 7, 10, 13, 16, 20, 32)
_SHAPES = 256
_GAPS = 32
_LENGTHS = len(_LENGTH_BIN_EDGES) + 1

# Sizes of the weight table blocks that `_Tokens.form_features` indexes into. The word feature blocks follow them.
_SHAPE_FEATURE_SIZES = (
    1,
    _SHAPES,
    _SHAPES * _LENGTHS,
    _SHAPES * _GAPS,
    _SHAPES,
    _SHAPES,
)
_CONTEXT_WORD_OFFSETS = (0, -1, -2, 1)

_OUTSIDE_PRIOR = 6.0
_REACH = 2
_MIN_LOG_ODDS = -4.0
_MIN_CONFIDENCE = 0.5

# Sample weights (inverse sampling rates) for tokens far from any entity, with and without a skip-edge key.
_KEYED_WEIGHT, _PLAIN_WEIGHT = 32, 256


class _Tokens:
    """The tokens of a batch of texts and their CRF features."""

    def __init__(self, texts: pa.Array):
        self.words = words = Words(texts, _is_token_byte)
        self._folded = pc.utf8_lower(words.vocabulary)
        content, offsets = to_utf8_buffers(words.vocabulary)
        starts_upper = pc.utf8_is_upper(
            pc.utf8_slice_codeunits(words.vocabulary, 0, 1)
        ).to_numpy(zero_copy_only=False)
        shapes = np.bitwise_or.reduceat(
            byte_classes(content, _CHARACTER_BITS), offsets[:-1]
        ).astype(np.int32)
        self.shapes = np.where(starts_upper, shapes | _INITIAL | _CAPITAL, shapes)[
            words.codes
        ]
        self._lengths = np.searchsorted(
            _LENGTH_BIN_EDGES, np.diff(offsets), "right"
        ).astype(np.int32)[words.codes]
        self.spellings = hash_strings(self._folded).view(np.int64)

    @cached_property
    def gaps(self) -> np.ndarray:
        """Bitmask of the separators in the three bytes before each token. The start of a text counts as a newline."""
        separators = np.append(
            byte_classes(self.words.content, _GAP_BITS) * ~self.words.inside,
            np.zeros(3, np.uint8),
        )
        text_starts = np.repeat(self.words.text_starts[:-1], self.words.counts)
        gaps = np.bitwise_or.reduce(
            [
                separators[np.maximum(self.words.starts - lag, text_starts)]
                for lag in (1, 2, 3)
            ]
        )
        gaps[self.words.offsets[:-1][self.words.counts > 0]] |= _GAP_BITS["\n"]
        return gaps

    def beside(self, values: np.ndarray, offset: int) -> np.ndarray:
        """Return the value at a relative `offset` from each token, or 0 if that falls outside the token's text."""
        shifted = np.roll(values, -offset)
        boundaries = self.words.offsets[:, None] + (
            np.arange(-offset, 0) if offset > 0 else np.arange(-offset)
        )
        shifted[boundaries[(boundaries >= 0) & (boundaries < len(values))]] = 0
        return shifted

    def form_features(self) -> list[np.ndarray]:
        """Return weight table indices for the bias, shape, shape x length, shape x gap, and adjacent shapes."""
        shapes = self.shapes
        token_features = [
            np.zeros_like(shapes),
            shapes,
            shapes * _LENGTHS + self._lengths,
            shapes * _GAPS + self.gaps,
        ]
        features = [*token_features, self.beside(shapes, -1), self.beside(shapes, 1)]
        return [
            values + sum(_SHAPE_FEATURE_SIZES[:block])
            for block, values in enumerate(features)
        ]

    def keys(self, texts: np.ndarray) -> np.ndarray:
        """Return the skip-edge keys that link similar tokens: a hash of their lowercased letters and digits.

        Tokens outside the given texts, short tokens and those without a capital or a digit get `NO_KEY`.
        """
        words = self.words
        keys = np.full(len(self.words), NO_KEY)
        is_selected = np.repeat(
            np.isin(np.arange(len(words.counts)), texts), words.counts
        )
        indices = np.flatnonzero(
            is_selected
            & (self.shapes & (_CAPITAL | _DIGIT) > 0)
            & (words.ends - words.starts >= 3)
        )
        codes, inverse = np.unique(words.codes[indices], return_inverse=True)
        keys[indices] = hash_strings(
            pc.replace_substring_regex(self._folded.take(codes), "[-_.+]", "")
        ).view(np.int64)[inverse]
        return keys

    def around(self, seeds: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the seeds, tokens sharing a seed's key within its text, and their context windows."""
        text_ids = self.words.text_of
        keyed = np.flatnonzero(keys != NO_KEY)
        groups = keys[keyed] + text_ids[keyed]
        centres = np.union1d(
            seeds, keyed[np.isin(groups, groups[np.isin(keyed, seeds)])]
        )
        first = self.words.offsets[text_ids[centres]]
        last = self.words.offsets[text_ids[centres] + 1] - 1
        return np.unique(
            np.clip(
                centres[:, None] + np.arange(-_REACH, _REACH + 1),
                first[:, None],
                last[:, None],
            )
        )


@dataclass(frozen=True)
class Tagger:
    """A fitted CRF and its vocabulary of word hashes."""

    spellings: pa.Array
    potentials: Potentials

    def findings(self, texts: pa.Array) -> Columns:
        """Return each text's regex spans, plus the CRF spans that they don't fully cover."""
        spans_by_row = [
            [(*span, False, 1.0) for span in spans]
            for spans in find_matching_spans(texts)
        ]
        covered: dict[int, np.ndarray] = {}
        for row, span, confidence in self.entities(texts):
            if row not in covered:
                covered = {
                    row: _coverage_mask(spans_by_row[row], len(texts[row].as_py()))
                }
            if not covered[row][span.start : span.end].all():
                spans_by_row[row].append((*span, True, confidence))
        return {
            "spans": [
                sorted(spans, key=lambda span: (PII_TYPES.index(span[0]), span[1:]))
                for spans in spans_by_row
            ]
        }

    def masked(self, texts: pa.Array) -> Columns:
        """Return each text's spans and its masked text, which is null if there is nothing to mask."""
        spans = self.findings(texts)["spans"]
        masked = [
            _mask_spans(texts[row].as_py(), row_spans) if row_spans else None
            for row, row_spans in enumerate(spans)
        ]
        return {"spans": spans, "masked_text": masked}

    def entities(self, texts: pa.Array) -> Iterator[tuple[int, Span, float]]:
        """Return (text index, span, minimum token confidence) for each run of tokens with the same predicted type.

        Belief propagation runs only around tokens whose own features make an entity plausible. All other
        tokens, which is nearly all of them in prose, are fixed to the outside label.
        """
        tokens = _Tokens(texts)
        words = tokens.words
        word_ids = (lookup_indices(pa.array(tokens.spellings), self.spellings) + 1)[
            words.codes
        ]
        features = tokens.form_features()
        features += _word_features(
            (tokens.beside(word_ids, offset) for offset in _CONTEXT_WORD_OFFSETS),
            len(self.spellings),
        )
        seeds = np.flatnonzero(
            sum(self._best_cases.take(values) for values in features) > _MIN_LOG_ODDS
        )
        keys = tokens.keys(words.text_of[seeds])
        indices = tokens.around(seeds, keys)
        graph = Graph.of(
            np.column_stack([values[indices] for values in features]),
            words.text_of[indices],
            indices,
            keys[indices],
        )
        marginals = self.potentials.marginals(graph)

        labels, confidence = marginals[:, 1:].argmax(axis=1), 1 - marginals[:, 0]
        indices, labels, confidence = (
            values[confidence > _MIN_CONFIDENCE]
            for values in (indices, labels, confidence)
        )
        run_starts = np.flatnonzero(
            run_start_mask(indices - np.arange(len(indices)), labels)
            | (tokens.gaps[indices] & _GAP_BITS["\n"] > 0)
        )
        starts = words.characters_before(words.starts[indices[run_starts]])
        ends = words.characters_before(
            np.maximum.reduceat(words.ends[indices], run_starts)
        )
        spans = map(
            Span,
            [PII_TYPES[label] for label in labels[run_starts]],
            starts.tolist(),
            ends.tolist(),
        )
        return zip(
            words.text_of[indices[run_starts]].tolist(),
            spans,
            np.minimum.reduceat(confidence, run_starts),
            strict=True,
        )

    @cached_property
    def _best_cases(self) -> np.ndarray:
        """Each feature's maximum contribution to the log-odds of any PII type."""
        weights = self.potentials.features
        return (weights[:, 1:].max(axis=1) - weights[:, 0]).astype(np.float32)


@scratch_scope()
def fit_tagger(
    docs: DataFrame,
    spans: str | None = None,
    max_documents: int = 5000,
    max_tokens: int = 100_000,
    id_column: str = "doc_id",
    text: str = "text",
) -> Tagger:
    """Fit the CRF on a sample of at most `max_documents` texts, and at most `max_tokens` of their tokens.

    `spans` names a column of annotations, each with a `kind` from `PII_TYPES` and `start` and `end` in code points.
    If omitted, texts are weakly labelled using the regex patterns and cues such as `password=` or `Dr.`, and
    labels are propagated to repeats of the matched tokens. A type with no training examples is never predicted.
    """
    annotations = (F.col(spans) if spans else F.lit(None)).cast(
        f"array<struct<{_SPAN_FIELDS}>>"
    )
    sample = sample_by_row_limit(docs, id_column, max_documents).select(
        F.col(id_column).alias("id"),
        F.struct(sanitise_text(text).alias("text"), annotations.alias("spans")).alias(
            "source"
        ),
    )
    token_fields = "position: long, key: long, label: int, weight: double, forms: array<int>, words: array<long>"
    build_examples = _examples_from_annotations if spans else _examples_from_weak_labels
    examples = with_computed_columns(
        sample, F.col("source"), build_examples, f"tokens array<struct<{token_fields}>>"
    )
    table = (
        sample_by_size_limit(
            examples.drop("source"), "id", F.size("tokens"), max_tokens
        )
        .toArrow()
        .sort_by("id")
    )
    return _train_crf(table["tokens"].combine_chunks())


def with_personal_data(
    docs: DataFrame, tagger: Tagger, text: str = "text"
) -> DataFrame:
    """Add or replace the `spans` column, which lists the PII in the text, ordered by type and start offset.

    Each span has a `kind`, `start` and `end` in code points, a `confidence`, and `inferred`, which is true if
    it came from the CRF rather than a pattern. Null and empty texts have no spans. Each row is processed
    independently and in full, so duplicate rows get identical results.
    """
    schema = (
        f"spans array<struct<{_SPAN_FIELDS}, inferred: boolean, confidence: double>>"
    )
    return with_computed_columns(docs, sanitise_text(text), tagger.findings, schema)


def mask_personal_data(
    docs: DataFrame, tagger: Tagger, text: str = "text"
) -> DataFrame:
    """Replace each PII span in the text with a type placeholder such as `[EMAIL]`, preserving all rows and columns.

    Overlapping spans are merged and take the type of the first. Null texts and texts without spans are unchanged.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    masked = with_computed_columns(
        rows, sanitise_text("text"), tagger.masked, "masked_text string"
    )
    return masked.select(
        F.col("row").withField(text, F.coalesce("masked_text", "text")).alias("row")
    ).select("row.*")


def _is_token_byte(content: np.ndarray) -> np.ndarray:
    in_token = alphanumeric(content, joiners="+-.@_")
    in_token[:-1] |= (content[:-1] == ord("+")) & in_token[1:]
    return in_token


def _word_features(
    word_ids: Iterable[np.ndarray], vocabulary_size: int
) -> list[np.ndarray]:
    return [
        values + sum(_SHAPE_FEATURE_SIZES) + block * (vocabulary_size + 1)
        for block, values in enumerate(word_ids)
    ]


def _examples_from_annotations(batch: pa.StructArray) -> Columns:
    tokens = _Tokens(batch.field("text").cast(pa.string()))
    spans = [
        [Span(**span) for span in row_spans or []]
        for row_spans in batch.field("spans").to_pylist()
    ]
    return _sample_examples(
        tokens, _label_tokens(tokens.words, spans), tokens.keys(np.arange(len(batch)))
    )


def _examples_from_weak_labels(batch: pa.StructArray) -> Columns:
    texts = batch.field("text").cast(pa.string())
    tokens = _Tokens(texts)
    labels = _label_tokens(
        tokens.words, find_matching_spans(texts, FORMAT_PATTERNS + CONTEXT_PATTERNS)
    )
    keys = tokens.keys(np.arange(len(batch)))
    keyed = np.flatnonzero(keys != NO_KEY)
    groups = np.unique(keys[keyed] + tokens.words.text_of[keyed], return_inverse=True)[
        1
    ]
    group_labels = np.zeros(len(keyed), labels.dtype)
    np.maximum.at(group_labels, groups, labels[keyed])
    labels[keyed] = np.where(labels[keyed] > 0, labels[keyed], group_labels[groups])
    return _sample_examples(tokens, labels, keys)


def _label_tokens(words: Words, spans: list[list[Span]]) -> np.ndarray:
    labels = np.zeros(len(words), np.int32)
    for row in (row for row, row_spans in enumerate(spans) if row_spans):
        row_slice = slice(words.offsets[row], words.offsets[row + 1])
        starts = words.characters_before(words.starts[row_slice])
        ends = words.characters_before(words.ends[row_slice])
        for pii_type, start, end in spans[row]:
            labels[row_slice][
                np.searchsorted(ends, start, "right") : np.searchsorted(starts, end)
            ] = (PII_TYPES.index(pii_type) + 1)
    return labels


def _sample_examples(tokens: _Tokens, labels: np.ndarray, keys: np.ndarray) -> Columns:
    """Keep all tokens around entities, and downsample and reweight the rest, sampling repeated tokens together."""
    words = tokens.words
    positions = np.arange(len(words)) - words.offsets[words.text_of]
    weights = np.where(
        keys == NO_KEY,
        _PLAIN_WEIGHT,
        np.where(tokens.shapes & _DIGIT, 1, _KEYED_WEIGHT),
    )
    weights[tokens.around(np.flatnonzero(labels), keys)] = 1
    word_hashes = tokens.spellings[words.codes]
    sampling_hashes = mix64(
        np.where(keys == NO_KEY, word_hashes + positions, keys)
        + (words.counts[words.text_of] << 32)
    )
    indices = np.flatnonzero(sampling_hashes % weights.astype(np.uint64) == 0)

    def to_feature_lists(columns: list[np.ndarray]) -> pa.Array:
        return lists(
            np.arange(len(indices) + 1) * len(columns),
            np.column_stack([column[indices] for column in columns]).ravel(),
        )

    examples = to_struct_array(
        position=positions[indices],
        key=keys[indices],
        label=labels[indices],
        weight=weights[indices].astype(np.float64),
        forms=to_feature_lists(tokens.form_features()),
        words=to_feature_lists(
            [tokens.beside(word_hashes, offset) for offset in _CONTEXT_WORD_OFFSETS]
        ),
    )
    return {"tokens": lists(np.searchsorted(indices, words.offsets), examples)}


def _train_crf(examples: pa.ListArray) -> Tagger:
    tokens = examples.flatten()
    text_ids = offsets_to_segment_ids(examples.offsets.to_numpy())
    position, key, label, weight = (
        tokens.field(name).to_numpy() for name in ("position", "key", "label", "weight")
    )
    shape_features = flatten_lists(tokens.field("forms"))[0].reshape(
        -1, len(_SHAPE_FEATURE_SIZES)
    )
    word_hashes = flatten_lists(tokens.field("words"))[0]

    # Require a minimum document frequency so that the model doesn't memorise any individual's PII.
    distinct_per_text = np.unique(
        np.stack([word_hashes, np.repeat(text_ids, len(_CONTEXT_WORD_OFFSETS))]), axis=1
    )[0]
    vocabulary, doc_frequencies = np.unique(distinct_per_text, return_counts=True)
    vocabulary = pa.array(vocabulary[(doc_frequencies >= 3) & (vocabulary != 0)])
    word_ids = (lookup_indices(pa.array(word_hashes), vocabulary) + 1).reshape(
        -1, len(_CONTEXT_WORD_OFFSETS)
    )
    features = np.column_stack(
        [shape_features, *_word_features(word_ids.T, len(vocabulary))]
    )

    prior = np.zeros(
        (
            sum(_SHAPE_FEATURE_SIZES)
            + len(_CONTEXT_WORD_OFFSETS) * (len(vocabulary) + 1),
            len(PII_TYPES) + 1,
        )
    )
    prior[0, 0] = _OUTSIDE_PRIOR
    return Tagger(
        vocabulary,
        fit_potentials(
            Graph.of(features, text_ids, position, key), label, weight, prior
        ),
    )


def _coverage_mask(spans: list[tuple], length: int) -> np.ndarray:
    covered = np.zeros(length, bool)
    for _, start, end, *_ in spans:
        covered[start:end] = True
    return covered


def _mask_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for pii_type, start, end, *_ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{pii_type.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
