"""Language model tokens, and the word classes used to partition them across tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from placelink.llm.batches import sizes_to_bounds
from placelink.llm.messages import pack_arrays, unpack_arrays
from placelink.llm.words import Words
from placelink.workspace import materialize_with, release_materialized

# A word is hot if its count exceeds 1 / HOT_WORDS_PER_CLASS of an average class's token count. Both
# constants bound the number of hot words, whose hashes and counts are sent to every task.
HOT_WORDS_PER_CLASS = 4
MAX_HOT_WORDS = 1 << 20

_END_HASH = 0


@dataclass(frozen=True)
class Tokens:
    """Tokenized documents, each with an end token, stored as ``codes`` into sorted ``hashes``."""

    hashes: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray
    doc_ids: pa.Array
    held_out: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> Tokens:
        words = Words.of(batch["text"])
        unsorted_hashes = np.append(words.vocabulary_hashes(), np.uint64(_END_HASH))
        codes = np.insert(words.codes, words.bounds[1:], len(words.vocabulary))
        held_out = batch["held_out"].to_numpy(zero_copy_only=False)
        return cls(
            *_sort_vocabulary(unsorted_hashes, codes),
            sizes_to_bounds(words.counts + 1),
            batch["doc_id"],
            held_out,
        )

    @classmethod
    def unpack(cls, payload: pa.Buffer) -> Tokens:
        hash_deltas, ranks, sizes, ids, is_null, held_out = unpack_arrays(payload)
        hashes, codes = _sort_vocabulary(np.cumsum(hash_deltas).view(np.uint64), ranks)
        doc_ids = pa.array(ids, mask=is_null.astype(bool))
        return cls(
            hashes, codes, sizes_to_bounds(sizes), doc_ids, held_out.astype(bool)
        )

    def pack(self) -> bytes:
        """Serialize to about the size of compressed text by giving frequent words small codes."""
        _, magnitudes = np.frexp(np.bincount(self.codes))
        order = np.argsort(-magnitudes.astype(np.int8), kind="stable")
        ranks = np.empty_like(order)
        ranks[order] = np.arange(len(order))
        hash_deltas = np.diff(self.hashes[order].view(np.int64), prepend=0)
        ids = self.doc_ids
        per_document = [
            np.diff(self.bounds),
            ids.fill_null(0),
            ids.is_null(),
            self.held_out,
        ]
        return pack_arrays(
            hash_deltas,
            ranks[self.codes],
            *(np.array(v, np.int64) for v in per_document),
        )

    @property
    def trains(self) -> np.ndarray:
        """Mask of the tokens that belong to the training set."""
        return np.repeat(~self.held_out, np.diff(self.bounds))


@dataclass(frozen=True)
class WordClasses:
    """Hash-partitions words into ``n_shared`` classes, with a dedicated class for each hot word."""

    n_shared: int
    hot_hashes: np.ndarray
    hot_training_counts: np.ndarray

    @property
    def n_hot(self) -> int:
        return len(self.hot_hashes)

    def __len__(self) -> int:
        return self.n_shared + self.n_hot

    def class_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the class of each word hash. Shared classes come first, in hash order."""
        shared_class = ((hashes >> 32) * self.n_shared >> 32).view(np.int64)
        hot_class = self.n_shared + np.searchsorted(self.hot_hashes, hashes)
        return np.where(_isin_sorted(hashes, self.hot_hashes), hot_class, shared_class)


def build_word_classes(chunks: DataFrame, n_shared: int) -> WordClasses:
    """Find the exact set of hot words in two scans of the packed ``tokens``, with little shuffle.

    The first scan sums only the counts that exceed half the hot threshold within their chunk. Hot
    words still exceed half the threshold overall, which few other words do. The second scan counts
    these candidates exactly.
    """
    if n_shared == 1:
        return WordClasses(1, np.empty(0, np.uint64), np.empty(0, np.int64))
    threshold = 1 / min(HOT_WORDS_PER_CLASS * n_shared, MAX_HOT_WORDS)
    candidates, _ = _find_heavy_hitters(chunks, threshold / 2, None)
    return WordClasses(n_shared, *_find_heavy_hitters(chunks, threshold, candidates))


def _find_heavy_hitters(
    chunks: DataFrame, threshold: float, candidates: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted hashes and training counts of words above a relative frequency threshold."""

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for payload in (payload for batch in batches for payload in batch["tokens"]):
            tokens = Tokens.unpack(payload.as_buffer())
            total_counts = np.bincount(tokens.codes)
            training_counts = np.bincount(
                tokens.codes[tokens.trains], minlength=len(total_counts)
            )
            if candidates is None:
                is_candidate = total_counts > threshold * len(tokens.codes)
            else:
                is_candidate = _isin_sorted(tokens.hashes, candidates)
            columns = {
                "hash": tokens.hashes.view(np.int64),
                "total": total_counts,
                "training": training_counts,
            }
            yield pa.record_batch(columns).filter(is_candidate)
            # A row with a null hash holds the chunk's total token count.
            yield pa.record_batch(
                [pa.nulls(1, pa.int64()), [total_counts.sum()], [0]], list(columns)
            )

    partial_counts = chunks.select("tokens").mapInArrow(
        count_words, "hash long, total long, training long"
    )
    word_counts, metrics = materialize_with(
        partial_counts.groupBy("hash").agg(
            F.sum("total").alias("total"), F.sum("training").alias("count")
        ),
        tokens=F.max("total"),
    )
    heavy_hitters = (
        word_counts.dropna()
        .filter(col("total") > threshold * metrics["tokens"])
        .toArrow()
    )
    release_materialized(word_counts)
    hashes = heavy_hitters["hash"].to_numpy().view(np.uint64)
    return np.sort(hashes), heavy_hitters["count"].to_numpy()[np.argsort(hashes)]


def _sort_vocabulary(
    hashes: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    unique_hashes, inverse = np.unique(hashes, return_inverse=True)
    return unique_hashes, inverse.astype(np.int32)[codes]


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return np.searchsorted(sorted_values, values, "right") > np.searchsorted(
        sorted_values, values
    )
