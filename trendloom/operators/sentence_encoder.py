"""Run a pretrained sentence embedding model on executors. Requires `onnxruntime` and `tokenizers`."""

import sys
from collections.abc import Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TOKENS_PER_CALL = 8192
_WORD_CACHE_SIZE = 100_000
_PAIRS_PER_PRODUCT = 20_000

# Round cosine similarities to this many decimals so that floating-point noise in the model rarely breaks a tie.
_DECIMALS = 6


class SentenceEncoder:
    """An ONNX model and its tokenizer. Embeds text by mean-pooling the model output over all tokens."""

    def __init__(self, model_bytes: bytes, tokenizer_json: bytes):
        import onnxruntime
        from tokenizers import Tokenizer

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        self._model = onnxruntime.InferenceSession(model_bytes, options)
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._words: dict[str, np.ndarray] = {}

    def directions(self, texts: Sequence[str]) -> np.ndarray:
        """Return L2-normalized embeddings of the full texts. Texts are batched by token count to avoid padding."""
        tokens = [self._tokenizer.encode(text).ids for text in texts]
        order = sorted(range(len(texts)), key=lambda i: len(tokens[i]))
        pooled = []
        for seq_len, group in groupby((tokens[i] for i in order), len):
            ids, batch_size = np.array(list(group), np.int64), max(
                1, _TOKENS_PER_CALL // seq_len
            )
            pooled += [
                self._mean_states(ids[start : start + batch_size])
                for start in range(0, len(ids), batch_size)
            ]
        embeddings = np.concatenate(pooled)[np.argsort(order)]
        return embeddings / np.maximum(
            np.linalg.norm(embeddings, axis=1, keepdims=True), np.finfo(np.float32).tiny
        )

    def ranked_words(
        self,
        titles: pa.Array,
        words: pa.ListArray,
        stop_words: pa.Array,
        count: int | None,
    ) -> pa.ListArray:
        """Return each title's top `count` words by cosine similarity to the title.

        Words in `stop_words` are excluded, and ties are broken in lexicographic order.
        """
        allowed = pc.invert(pc.is_in(words.flatten(), stop_words))
        candidates = words.flatten().filter(allowed)
        row_ids = pc.list_parent_indices(words).filter(allowed).to_numpy()
        similarities = (
            self._cosines(titles.take(row_ids), candidates)
            if len(row_ids)
            else np.zeros(0)
        )
        order = np.lexsort((pc.rank(candidates).to_numpy(), -similarities, row_ids))
        ranks = np.arange(1, len(row_ids) + 1) - np.searchsorted(row_ids, row_ids)
        in_top_k = ranks <= (count or len(row_ids))
        fields = [
            candidates.take(order[in_top_k]),
            similarities[order[in_top_k]],
            ranks[in_top_k].astype(np.int32),
        ]
        offsets = np.searchsorted(row_ids[in_top_k], np.arange(len(titles) + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, ["keyword", "score", "place"])
        )

    def _cosines(self, titles: pa.Array, words: pa.Array) -> np.ndarray:
        """Return the cosine similarity of each (title, word) pair.

        Each distinct title is embedded once per batch, and word embeddings are cached within the task.
        """
        titles = titles.dictionary_encode()
        words = words.dictionary_encode()
        vocab = words.dictionary.to_pylist()
        if len(self._words) > _WORD_CACHE_SIZE:
            self._words.clear()
        if uncached := [word for word in vocab if word not in self._words]:
            self._words.update(zip(uncached, self.directions(uncached), strict=True))
        title_vecs = self.directions(titles.dictionary.to_pylist())
        word_vecs = np.array([self._words[w] for w in vocab])
        pairs = np.stack([titles.indices.to_numpy(), words.indices.to_numpy()])
        chunks = np.array_split(pairs, len(words) // _PAIRS_PER_PRODUCT + 1, axis=1)
        similarities = [
            np.einsum("ij,ij->i", title_vecs[title], word_vecs[word], dtype=float)
            for title, word in chunks
        ]
        return np.round(np.concatenate(similarities), _DECIMALS)

    def _mean_states(self, ids: np.ndarray) -> np.ndarray:
        inputs = {
            "input_ids": ids,
            "attention_mask": np.ones_like(ids),
            "token_type_ids": np.zeros_like(ids),
        }
        hidden_states = self._model.run(
            None, {spec.name: inputs[spec.name] for spec in self._model.get_inputs()}
        )[0]
        return hidden_states.mean(axis=1, dtype=np.float64).astype(np.float32)
