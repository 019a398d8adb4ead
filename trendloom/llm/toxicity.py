"""Toxicity scoring based on fuzzy matches of abusive terms and their context.

The probability that a mention is abusive depends on its term, whether it is misspelled, and its context.
A text is toxic if any of its mentions is abusive (a noisy-OR model).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.llm import toxic_terms
from trendloom.llm.arrays import (
    lists,
    odd_multipliers,
    lengths_to_offsets,
    offsets_to_segment_ids,
    lookup_indices,
    to_struct_array,
    sorted_distinct,
)
from trendloom.llm.fitting import (
    sample_by_row_limit,
    sample_by_size_limit,
    fit_map_weights,
    sigmoid,
)
from trendloom.llm.levenshtein import LevenshteinTrie
from trendloom.llm.tasks import (
    CHUNK_BYTES,
    Columns,
    map_batches,
    iter_chunks,
    sanitise_text,
    with_computed_columns,
)
from trendloom.llm.words import Words, alphanumeric
from trendloom.operators.joins import lookup
from trendloom.sources.scratch import materialize, scratch_scope

CONTEXT_WORDS = 5

# Prior contribution of each context feature to a mention's log-odds of abuse.
_CONTEXT_PRIORS = {
    "quoted": -4.0,
    "reported": -2.5,
    "negated": -2.5,
    "addressed": 1.5,
    "disguised": 1.5,
}

# Prior contribution for a mention whose text contains no other exact match.
_ALONE_PRIOR = 0.0

# Term priors for exact and fuzzy matches. Fuzzy matching on short terms gives many false positives.
_LISTED_PRIOR = (-0.3, -0.5)
_SHORT_LISTED_PRIOR = (-0.3, -2.0)
_LEARNED_MISSPELLING_PRIOR = -4.0

# Prior log-odds that an arbitrary word is abusive.
_ABUSIVE_WORD_LOG_ODDS = -8.0

_MIN_FUZZY_MATCH_LENGTHS = (5, 9)
_TERM_SPREAD, _CONTEXT_SPREAD = 2.5, 1.0
_BACKGROUND_PRIOR = -4.0
_MIN_TOXIC_TEXTS = 3
_NUM_MINHASHES = 4
_MIN_LEARNED_LOG_ODDS = -2.0
_FITTING_STEPS = 80

_MENTION_FIELDS = ", ".join(f"{name}: boolean" for name in _CONTEXT_PRIORS)


@dataclass(frozen=True)
class Lexicon:
    """Terms to match, plus an allowlist of `ordinary` words that resemble a term but aren't misspellings of it."""

    trie: LevenshteinTrie
    ordinary: pa.Array

    @classmethod
    def of(
        cls,
        listed: Sequence[str],
        learned: Sequence[str],
        allowlist: Sequence[str] = (),
    ) -> "Lexicon":
        """Build a lexicon allowing one edit for terms of 5+ letters, and two for listed terms of 9+ letters."""
        edits = {
            term: sum(len(term) >= cutoff for cutoff in _MIN_FUZZY_MATCH_LENGTHS)
            for term in [*listed, *learned]
        }
        edits |= {term: min(edits[term], 1) for term in learned}
        return cls(
            LevenshteinTrie(edits, toxic_terms.LEETSPEAK_MAP),
            pa.array(allowlist, pa.string()),
        )

    def mentions(self, texts: pa.Array) -> Columns:
        """Find the term matches in each text, with their code point offsets and context features."""
        words, vocab = _words(texts)
        term_ids, edits = self.trie.nearest(vocab)
        match_idx = np.flatnonzero(
            ((term_ids >= 0) & (lookup_indices(vocab, self.ordinary) < 0))[words.codes]
        )
        codes = words.codes[match_idx]

        window_idx = match_idx[:, None] + np.arange(-CONTEXT_WORDS, CONTEXT_WORDS + 1)
        text_end_idx = np.searchsorted(words.offsets, match_idx, "right")
        window_idx = np.clip(
            window_idx,
            words.offsets[text_end_idx - 1, None],
            words.offsets[text_end_idx, None] - 1,
        )
        context_words = vocab.take(words.codes[window_idx].ravel())

        def match_cues(listed: Sequence[str]) -> np.ndarray:
            return (
                lookup_indices(context_words, pa.array(listed)).reshape(
                    window_idx.shape
                )
                >= 0
            )

        unique_codes, inverse_idx = np.unique(codes, return_inverse=True)
        obfuscated = [
            _is_obfuscated(vocab[code].as_py(), self.trie.terms[term_ids[code]])
            for code in unique_codes
        ]
        mentions = to_struct_array(
            word=vocab.take(codes),
            term=term_ids[codes],
            edits=edits[codes],
            start=words.characters_before(words.starts[match_idx]),
            end=words.characters_before(words.ends[match_idx]),
            quoted=_is_quoted(words.content, words.starts[match_idx]),
            reported=match_cues(toxic_terms.REPORTING_WORDS).any(axis=1),
            negated=match_cues(toxic_terms.NEGATING_WORDS)[
                :, CONTEXT_WORDS - 3 : CONTEXT_WORDS
            ].any(axis=1),
            addressed=match_cues(toxic_terms.SECOND_PERSON_WORDS).any(axis=1),
            disguised=np.array(obfuscated, bool)[inverse_idx],
        )
        return {"mentions": lists(np.searchsorted(match_idx, words.offsets), mentions)}


@dataclass(frozen=True)
class _Evidence:
    """Per-mention features. `counts` is a mask selecting the first mention for each text, spelling and context."""

    text: np.ndarray
    cell: np.ndarray
    context: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, mentions: pa.StructArray, text_ids: np.ndarray) -> "_Evidence":
        context = np.column_stack(
            [
                mentions.field(name).to_numpy(zero_copy_only=False)
                for name in _CONTEXT_PRIORS
            ]
        )
        codes = mentions.field("word").dictionary_encode().indices.to_numpy()
        keys = (text_ids * len(mentions) + codes) * 2 ** context.shape[
            1
        ] + context @ 2 ** np.arange(context.shape[1])
        is_first = np.zeros(len(mentions), bool)
        is_first[np.unique(keys, return_index=True)[1]] = True
        exact = mentions.field("edits").to_numpy() == 0
        weight_idx = 2 * mentions.field("term").to_numpy() + ~exact
        alone = np.bincount(text_ids, exact)[text_ids] == exact
        return cls(
            text_ids,
            weight_idx,
            np.column_stack([context, alone]).astype(np.float64),
            is_first,
        )

    def hazards(
        self, log_odds: np.ndarray, background: float, texts: int
    ) -> np.ndarray:
        """Return the negative log-probability that each text contains no abuse."""
        return np.logaddexp(0, background) + np.bincount(
            self.text, np.logaddexp(0, log_odds) * self.counts, texts
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds weights for each term (exact and fuzzy match), each context feature, and the background rate."""

    lexicon: Lexicon
    term_weights: np.ndarray
    context_weights: np.ndarray
    background: float

    def scores(self, texts: pa.Array) -> Columns:
        """Return each text's toxicity probability, and its mentions with their abuse probabilities."""
        mentions = self.lexicon.mentions(texts)["mentions"]
        flat_mentions = mentions.flatten()
        evidence = _Evidence.of(
            flat_mentions, offsets_to_segment_ids(mentions.offsets.to_numpy())
        )
        log_odds = (
            self.term_weights.ravel()[evidence.cell]
            + evidence.context @ self.context_weights
        )
        scored_mentions = to_struct_array(
            term=pa.array(self.lexicon.trie.terms, pa.string()).take(
                flat_mentions.field("term")
            ),
            **{
                name: flat_mentions.field(name)
                for name in ("edits", "start", "end", "quoted")
            },
            abuse=sigmoid(log_odds),
        )
        scores = -np.expm1(-evidence.hazards(log_odds, self.background, len(texts)))
        return {
            "score": scores,
            "mentions": lists(mentions.offsets.to_numpy(), scored_mentions),
        }


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace the `score` (probability that the text is toxic) and `mentions` columns.

    Each mention has a `term`, an edit distance (`edits`), `start` and `end` code point offsets, a `quoted` flag
    and an `abuse` probability. Texts without mentions, including null and empty ones, get the background rate.
    Rows are scored independently, so duplicate rows get identical results.
    """
    fields = (
        "term: string, edits: int, start: int, end: int, quoted: boolean, abuse: double"
    )
    return with_computed_columns(
        docs,
        sanitise_text(text_col),
        model.scores,
        f"score double, mentions array<struct<{fields}>>",
    )


@scratch_scope()
def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    listed: Sequence[str] = toxic_terms.INSULTS,
    max_examples: int = 50_000,
    max_mentions: int = 500_000,
    max_terms: int = 1000,
) -> ToxicityModel:
    """Fit a model on `docs` (`doc_id`, `text`) and `labels` (`doc_id`, `toxic` as 0 or 1), ignoring other labels.

    Training samples at most `max_examples` labelled texts with at most `max_mentions` mentions in total.
    Exact duplicates and most near-duplicates count once. Up to `max_terms` words associated with toxic labels
    are added to the `listed` terms. Without labels, the model has only the listed terms and their prior weights.
    """
    valid_labels = labels.select(
        "doc_id", F.col("toxic").cast("int").alias("toxic")
    ).filter("toxic IN (0, 1)")
    texts = docs.select("doc_id", sanitise_text("text").alias("text"))
    sample = lookup(
        texts, sample_by_row_limit(valid_labels, "doc_id", max_examples), ["doc_id"]
    )
    examples = _drop_near_duplicates(sample)

    listed = list(dict.fromkeys(term.lower() for term in listed))
    learned = {
        term: prior
        for term, prior in _learn_toxic_terms(examples, max_terms).items()
        if term not in listed
    }
    schema = f"mentions array<struct<word: string, term: int, edits: int, {_MENTION_FIELDS}>>"
    mentions = with_computed_columns(
        examples, F.col("text"), Lexicon.of(listed, learned).mentions, schema
    ).drop("text")
    table = (
        sample_by_size_limit(mentions, "doc_id", F.size("mentions"), max_mentions)
        .toArrow()
        .sort_by("doc_id")
    )
    return _fit_model(
        table["mentions"].combine_chunks(),
        table["toxic"].to_numpy() == 1,
        listed,
        learned,
    )


def _drop_near_duplicates(df: DataFrame) -> DataFrame:
    """Drop texts that share any MinHash value with an earlier text.

    Otherwise every rare word in a heavily duplicated toxic text would look abusive.
    """
    hashed = with_computed_columns(
        df, F.col("text"), _minhash_signatures, "sketches array<long>"
    )
    hashed = materialize(hashed.withColumn("row", F.monotonically_increasing_id()))
    postings = hashed.select("doc_id", "row", F.explode("sketches").alias("sketch"))
    first_seen = (
        postings.groupBy("sketch")
        .agg(F.min(F.struct("doc_id", "row"))["row"].alias("row"))
        .groupBy("row")
        .count()
    )
    return lookup(
        hashed,
        first_seen.filter(F.col("count") == _NUM_MINHASHES),
        ["row"],
        "left_semi",
    ).select(*df.columns)


def _learn_toxic_terms(examples: DataFrame, max_terms: int) -> dict[str, float]:
    """Return words that occur mostly in toxic texts, with log-odds of abuse discounted for chance association."""
    base_rate = examples.agg(
        (F.zeroifnull(F.sum("toxic")) + 1) / (F.count("*") + 2)
    ).first()[0]
    counts = map_batches(
        examples.select("text", "toxic"),
        _word_counts,
        "word string, toxic long, texts long",
    )
    counts = counts.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts")
    )
    n_toxic = F.col("toxic")
    n_clean = F.col("texts") - F.col("toxic")
    word_rate = (n_toxic + base_rate) / (n_toxic + n_clean + 1)
    log_likelihood_ratio = n_toxic * F.log(word_rate / base_rate) + n_clean * F.log(
        (1 - word_rate) / (1 - base_rate)
    )
    candidates = counts.filter(
        (n_toxic >= _MIN_TOXIC_TEXTS) & (word_rate > (1 + base_rate) / 2)
    )
    abuse_prob = word_rate / (1 + F.exp(-log_likelihood_ratio - _ABUSIVE_WORD_LOG_ODDS))
    top_terms = candidates.orderBy(log_likelihood_ratio.desc(), "word").limit(max_terms)
    return dict(
        top_terms.select("word", F.log(abuse_prob / (1 - abuse_prob))).collect()
    )


def _fit_model(
    mentions: pa.ListArray,
    toxic: np.ndarray,
    listed: list[str],
    learned: dict[str, float],
) -> ToxicityModel:
    flat_mentions = mentions.flatten()
    text_ids = offsets_to_segment_ids(mentions.offsets.to_numpy())
    evidence = _Evidence.of(flat_mentions, text_ids)
    encoded_words = flat_mentions.field("word").dictionary_encode()
    codes = encoded_words.indices.to_numpy()
    misspelled = evidence.counts & (evidence.cell % 2 == 1)
    clean_counts, toxic_counts = (
        np.bincount(
            codes[misspelled & (toxic[text_ids] == label)],
            minlength=len(encoded_words.dictionary),
        )
        for label in (False, True)
    )
    is_benign = (clean_counts > 1) & (clean_counts > toxic_counts)
    evidence = _Evidence.of(
        flat_mentions.filter(~is_benign[codes]), text_ids[~is_benign[codes]]
    )

    priors = [
        (
            _LISTED_PRIOR
            if len(term) > _MIN_FUZZY_MATCH_LENGTHS[0]
            else _SHORT_LISTED_PRIOR
        )
        for term in listed
    ]
    term_priors = np.array(
        priors + [(prior, _LEARNED_MISSPELLING_PRIOR) for prior in learned.values()]
    ).ravel()
    weights, context, background = _fit_noisy_or(evidence, toxic, term_priors)
    keep_idx = np.flatnonzero(weights[len(listed) :, 0] > _MIN_LEARNED_LOG_ODDS)
    allowlist = encoded_words.dictionary.filter(is_benign).to_pylist()
    lexicon = Lexicon.of(
        listed, np.array(list(learned), object)[keep_idx].tolist(), allowlist
    )
    return ToxicityModel(
        lexicon,
        np.vstack([weights[: len(listed)], weights[len(listed) + keep_idx]]),
        context,
        background,
    )


def _fit_noisy_or(
    evidence: _Evidence, toxic: np.ndarray, term_priors: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    n_cells = len(term_priors)

    def gradient(weights: np.ndarray) -> np.ndarray:
        log_odds = weights[evidence.cell] + evidence.context @ weights[n_cells:-1]
        hazards = evidence.hazards(log_odds, weights[-1], len(toxic))
        d_hazard = np.where(toxic, np.exp(-hazards) / -np.expm1(-hazards), -1.0)
        d_mention = d_hazard[evidence.text] * sigmoid(log_odds) * evidence.counts
        d_background = d_hazard.sum() * sigmoid(weights[-1:])
        return np.hstack(
            [
                np.bincount(evidence.cell, d_mention, n_cells),
                d_mention @ evidence.context,
                d_background,
            ]
        )

    prior = np.hstack(
        [term_priors, list(_CONTEXT_PRIORS.values()), _ALONE_PRIOR, _BACKGROUND_PRIOR]
    )
    prior_scale = np.where(
        np.arange(len(prior)) < n_cells, _TERM_SPREAD, _CONTEXT_SPREAD
    )
    weights = fit_map_weights(gradient, prior, prior_scale, _FITTING_STEPS)
    return weights[:n_cells].reshape(-1, 2), weights[n_cells:-1], float(weights[-1])


def _words(texts: pa.Array) -> tuple[Words, pa.Array]:
    """Return the tokens and their lowercase vocabulary. Symbols inside a word, as in `st*pid`, don't split it."""
    words = Words(texts, lambda content: alphanumeric(content, joiners="!$'*@"))
    return words, pc.utf8_lower(words.vocabulary)


def _is_obfuscated(word: str, term: str) -> bool:
    """Check for edits that are rare in benign words: symbols, a plural, or doubled or transposed letters."""
    return word != term and (
        not word.replace("'", "").isalpha() or set(word + "s") == set(term + "s")
    )


def _minhash_signatures(texts: pa.Array) -> Columns:
    words = Words(texts, alphanumeric)
    hashes = words.gram_hashes(5)
    starts = words.offsets[:-1][words.counts > 0]
    minima = np.column_stack(
        [
            np.minimum.reduceat(hashes * mult, starts)
            for mult in odd_multipliers(_NUM_MINHASHES, seed=3)
        ]
    )
    return {
        "sketches": lists(
            lengths_to_offsets((words.counts > 0) * _NUM_MINHASHES),
            minima.view(np.int64).ravel(),
        )
    }


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for chunk in iter_chunks(batch, 2 * CHUNK_BYTES):
            words, vocab = _words(chunk["text"].cast(pa.string()))
            encoded = vocab.dictionary_encode()
            pairs = sorted_distinct(
                encoded.indices.to_numpy().astype(np.int64)[words.codes] * len(chunk)
                + words.text_of
            )
            codes, text_ids = np.divmod(pairs, len(chunk))
            n_toxic = np.bincount(
                codes[chunk["toxic"].to_numpy()[text_ids] == 1],
                minlength=len(encoded.dictionary),
            )
            yield {
                "word": encoded.dictionary,
                "toxic": n_toxic,
                "texts": np.bincount(codes),
            }


def _is_quoted(content: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return a mask of positions between a pair of quotation marks on one line, or on a line starting with `>`."""
    quotes = np.sort(
        np.concatenate(
            [_find_occurrences(content, mark) for mark in toxic_terms.QUOTATION_MARKS]
        )
    )
    line_starts = np.append(0, _find_occurrences(content, "\n") + 1)
    line = np.searchsorted(line_starts, positions, "right")
    start_rank, pos_rank, end_rank = np.searchsorted(
        quotes, [line_starts[line - 1], positions, line_starts[line]]
    )
    return ((pos_rank - start_rank) % 2 == 1) & (end_rank > pos_rank) | (
        content[line_starts[line - 1]] == ord(">")
    )


def _find_occurrences(content: np.ndarray, character: str) -> np.ndarray:
    lead_byte, *continuation_bytes = character.encode()
    positions = np.flatnonzero(content == lead_byte)
    for offset, byte in enumerate(continuation_bytes, start=1):
        positions = positions[content[positions + offset] == byte]
    return positions
