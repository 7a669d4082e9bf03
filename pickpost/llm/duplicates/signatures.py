"""Shingle sets and LSH banding with circulant MinHash (Li and Li, 2022).

Classic MinHash needs one permutation per signature component. Circulant MinHash applies an initial
permutation to the shingles, then reuses a second one, shifted by one position per component. All
hash values for a shingle therefore form one contiguous window of the second permutation.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pickpost.llm.arrays.ragged import Ragged, split_text_batches
from pickpost.llm.arrays.words import (
    GOLDEN,
    find_runs,
    hash_runs,
    is_space,
    mix64,
    hash_ngrams,
)
from pickpost.llm.corpus import ROW_KEY_FIELD, select_keyed_texts

# Length of both permutations. Shingle collisions only make texts appear more similar.
PLACES = 1 << 20

# Maximum number of shingle windows held in memory at once.
WINDOWS = 512


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate rule: texts match if their word shingles reach ``percent`` Jaccard similarity.

    Texts are lowercased (A-Z only) and split on ASCII whitespace. A text shorter than one shingle
    becomes a single shingle. The band count is chosen so that a pair exactly at the threshold has a
    false negative rate of ``miss_rate``; the rate is far lower for more similar pairs.
    """

    percent: int = 80
    shingle_words: int = 5
    band_rows: int = 6
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be above 0 and at most 100")

    @property
    def bands(self) -> int:
        collision_prob = (self.percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))
            if collision_prob < 1
            else 1
        )

    def shingle_sets(self, column: pa.Array) -> Ragged:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        texts = Ragged.of_texts(pc.ascii_lower(column))
        word_hashes = hash_runs(
            texts.values, *find_runs(texts, ~is_space(texts.values))
        )
        shingles = hash_ngrams(word_hashes, self.shingle_words)
        for row in shingles:
            row.sort()
        is_first = shingles.values != np.roll(shingles.values, 1)
        is_first[shingles.firsts] = True
        return Ragged.of_lengths(
            shingles.values[is_first].view(np.int64), shingles.sums(is_first)
        )


class CirculantHasher:
    def __init__(self, similarity: Similarity):
        rng = np.random.default_rng(similarity.seed)
        self.scatter, self.circle = (
            rng.permutation(PLACES).astype(np.int32) for _ in range(2)
        )
        self._shape = (similarity.bands, similarity.band_rows)
        self._size = math.prod(self._shape)
        wrapped = np.resize(self.circle, PLACES + self._size)
        self._windows = np.lib.stride_tricks.sliding_window_view(wrapped, self._size)

    def signatures(self, shingle_sets: Ragged) -> np.ndarray:
        """Compute MinHash signatures: component ``k`` is a set's minimum ``circle[scatter[shingle] + k]``."""
        signatures = np.full((len(shingle_sets), self._size), PLACES, np.int32)
        for signature, offsets in zip(
            signatures,
            Ragged(self.scatter[shingle_sets.values & PLACES - 1], shingle_sets.bounds),
        ):
            for start in range(0, len(offsets), WINDOWS):
                windows = self._windows[offsets[start : start + WINDOWS]]
                np.minimum(signature, windows.min(axis=0), out=signature)
        return signatures

    def buckets(self, shingle_sets: Ragged) -> Ragged:
        """Return each set's LSH bucket keys, one per signature band."""
        salts = np.arange(self._size, dtype=np.uint64) * GOLDEN
        component_hashes = mix64(
            self.signatures(shingle_sets).astype(np.uint64) + salts
        )
        band_hashes = (
            component_hashes.reshape(len(shingle_sets), *self._shape)
            .sum(axis=2)
            .view(np.int64)
        )
        return Ragged.of_lengths(
            band_hashes.ravel(), np.full(len(shingle_sets), band_hashes.shape[1])
        )


def compute_signatures(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute each row's ``n_shingles``, 128-bit shingle set ``fingerprint`` (null if empty) and ``buckets``."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = CirculantHasher(similarity)
        for batch in split_text_batches(batches):
            shingle_sets = similarity.shingle_sets(batch["text"])
            fingerprints = [
                hashlib.blake2b(row, digest_size=16).digest() if len(row) else None
                for row in shingle_sets
            ]
            buckets = hasher.buckets(shingle_sets).to_lists()
            yield pa.record_batch(
                [
                    batch["row_key"],
                    shingle_sets.lengths,
                    pa.array(fingerprints, pa.binary()),
                    buckets,
                ],
                ["row_key", "n_shingles", "fingerprint", "buckets"],
            )

    schema = (
        f"{ROW_KEY_FIELD}, n_shingles bigint, fingerprint binary, buckets array<bigint>"
    )
    return select_keyed_texts(docs).mapInArrow(hash_batches, schema)
