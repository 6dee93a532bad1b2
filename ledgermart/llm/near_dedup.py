"""Near-duplicate document detection with b-bit MinHash (Li and König, 2010).

1. Compute each document's LSH band keys and packed b-bit signature in a single pass.
2. Deduplicate identical shingle sets, keeping the first document as the representative.
3. Within each LSH bucket, link candidates by the Jaccard similarity estimated from signatures.
4. Within each candidate cluster, verify matches by the exact Jaccard similarity of shingle sets.

Only step 4 shuffles text, and only for documents that have a candidate match. Pages built from the
same template are all candidates without being duplicates. A shingle unique to one document cannot
be in any intersection, so counting unique shingles prunes such pairs without comparing them.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from math import comb
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, greatest, lit

from ledgermart.llm.arrays import (
    to_list_array,
    mix64,
    count_in_segments,
    sizes_to_offsets,
    pack_binary,
    to_struct_array,
    segment_sums,
    unpack_binary,
)
from ledgermart.llm.corpus import Corpus, filter_keys, find_exact_duplicates
from ledgermart.llm.linking import connected_components, link_within_groups
from ledgermart.llm.tasks import iter_block_slices, apply_text_udf
from ledgermart.llm.texts import Texts
from ledgermart.operators.skew import skewed_join
from ledgermart.sources.scratch import materialize, materialize_result

Count = TypeVar("Count", int, np.ndarray, Column)

_SKETCH_SCHEMA = (
    "n_shingles bigint, digest binary, signature binary, buckets array<bigint>"
)


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    A document is represented by its set of shingles of `shingle_words` words, after ASCII
    lowercasing; a shorter text forms a single shingle. Two documents match if their Jaccard
    similarity is at least `min_percent` percent. With the defaults, a pair exactly at the threshold
    misses all bands with a probability of 3 in a million and fails the signature filter with a
    probability of at most `miss_chance`; false negatives are rarer for more similar pairs.
    The chunk sizes bound per-task memory and do not affect the result.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 32
    rows_per_band: int = 5
    bits: int = 2
    miss_chance: float = 1e-7
    documents_per_chunk: int = 512
    shingles_per_chunk: int = 1_000_000

    @property
    def permutations(self) -> int:
        """The number of MinHash values in a signature."""
        return self.bands * self.rows_per_band

    @cached_property
    def min_estimate(self) -> float:
        """The estimate cutoff that rejects a pair at the threshold with probability <= `miss_chance`."""
        size = self.permutations
        collision_prob = 2.0**-self.bits
        match_prob = collision_prob + (1 - collision_prob) * self.min_percent / 100
        binomial_pmf = (
            comb(size, n) * match_prob**n * (1 - match_prob) ** (size - n)
            for n in range(size + 1)
        )
        return self._corrected(
            sum(tail <= self.miss_chance for tail in accumulate(binomial_pmf))
        )

    def suffices(self, overlap: Count, total_size: Count) -> Count:
        """Check the Jaccard threshold, given two sets' intersection size and sum of sizes."""
        return 100 * overlap >= self.min_percent * (total_size - overlap)

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets and 64-bit hashes of each text's distinct shingles."""
        lowercased = Texts(pc.ascii_lower(texts))
        windows = lowercased.windows(self.shingle_words, or_whole=True)
        hashes = lowercased.window_hashes(windows)
        _, is_first = count_in_segments(hashes, windows.offsets)
        return windows.where(is_first).offsets, hashes[is_first]

    def sketch(self, texts: Texts) -> pa.StructArray:
        """Compute each shingle set's size, 128-bit digest, packed signature and LSH buckets."""
        offsets, shingles = self.shingle_sets(texts.array)
        min_hashes = self._minima(offsets, shingles)
        row_offsets = np.arange(len(texts) + 1)
        digests = np.column_stack(
            [segment_sums(shingles, offsets), segment_sums(mix64(shingles), offsets)]
        )
        buckets = min_hashes.reshape(len(texts), self.bands, self.rows_per_band).sum(
            axis=2
        )

        # Store bit planes (bit 0 of every MinHash value, then bit 1) so comparisons need no shifts.
        bit_planes = np.stack(
            [(min_hashes >> bit & 1).astype(bool) for bit in range(self.bits)], axis=1
        )
        bit_planes = np.pad(bit_planes, ((0, 0), (0, 0), (0, -self.permutations % 32)))
        signatures = np.packbits(bit_planes, axis=2)
        return to_struct_array(
            n_shingles=np.diff(offsets),
            digest=pack_binary(2 * row_offsets, digests.ravel()),
            signature=pack_binary(
                self.bits * signatures.shape[2] * row_offsets, signatures.ravel()
            ),
            buckets=to_list_array(
                self.bands * row_offsets, buckets.view(np.int64).ravel()
            ),
        )

    def unpack(self, signatures: pa.Array) -> np.ndarray:
        """Unpack signatures into 32-bit words, indexed by document and bit plane."""
        return unpack_binary(signatures, np.uint32)[1].reshape(
            len(signatures), self.bits, -1
        )

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity for pairs of unpacked signatures."""
        mismatches = np.bitwise_count(np.bitwise_or.reduce(left ^ right, axis=1)).sum(
            axis=1
        )
        return self._corrected(self.permutations - mismatches)

    def _corrected(self, matches: np.ndarray | int) -> np.ndarray | float:
        """Convert a match count to a Jaccard estimate, correcting for low-bit collisions."""
        collision_prob = 2.0**-self.bits
        return (matches / self.permutations - collision_prob) / (1 - collision_prob)

    def _minima(self, offsets: np.ndarray, shingles: np.ndarray) -> np.ndarray:
        """Compute a row of MinHash values per set, rehashed so their low bits are independent."""
        seeds = mix64(np.arange(self.permutations))
        non_empty = np.flatnonzero(np.diff(offsets))
        values = shingles.astype(np.uint32)
        starts = offsets[non_empty]
        permuted = np.empty_like(values)
        min_hashes = np.zeros((len(offsets) - 1, self.permutations), np.uint64)
        for column, (mask, factor) in enumerate(seeds.view(np.uint32).reshape(-1, 2)):
            np.bitwise_xor(values, mask, out=permuted)
            permuted *= factor | 1
            min_hashes[non_empty, column] = np.minimum.reduceat(permuted, starts)
        return mix64(min_hashes + seeds)


def near_duplicate_groups(
    documents: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return one row per document with `doc_id`, `n_shingles`, `component_id` and `kept`.

    `component_id` is the smallest id in the connected component, and only that document is kept.
    A null or blank text has no shingles and matches nothing. Rows with a null or duplicate id are
    treated as separate documents, so one copy of a duplicated row is kept. Other columns are
    ignored.
    """
    return _assign_components(Corpus(documents), minhash).drop("key")


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the documents that `near_duplicate_groups` keeps, with all their columns."""
    corpus = Corpus(documents)
    return corpus.without(_assign_components(corpus, minhash).where(~col("kept")))


def _assign_components(corpus: Corpus, minhash: MinHashConfig) -> DataFrame:
    def build_assignments() -> DataFrame:
        sketch = apply_text_udf(
            minhash.sketch, _SKETCH_SCHEMA, "text", block_bytes=2**19
        ).alias("sketch")
        sketched = corpus.spread_texts().select("key", "doc_id", sketch)
        sketches = materialize(sketched.select("key", "doc_id", "sketch.*"))
        components = connected_components(
            _find_duplicate_edges(
                corpus, sketches.where(col("n_shingles") > 0), minhash
            )
        )
        representatives = materialize(
            components.groupBy("group").agg(F.min("key").alias("first"))
        )
        members = sketches.join(
            skewed_join(components, representatives, ["group"]), "key", "left"
        )
        members = members.withColumn("first", coalesce("first", "key"))
        is_representative = (col("key") == col("first")).alias("kept")
        labeled = corpus.with_ids(members, "first", "component_id")
        return labeled.select(
            "key", "doc_id", "n_shingles", "component_id", is_representative
        )

    return materialize_result(corpus.spark, build_assignments)


def _find_duplicate_edges(
    corpus: Corpus, sketches: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    exact_duplicates = find_exact_duplicates(sketches.select("key", "digest"))
    distinct_sketches = filter_keys(sketches, exact_duplicates, "anti")
    min_weight = lit(1 / minhash.documents_per_chunk)

    bucket = explode("buckets").alias("group")
    bucket_members = distinct_sketches.select("key", bucket, min_weight.alias("weight"))
    signatures = sketches.select("key", "signature")
    candidate_edges = link_within_groups(
        bucket_members,
        signatures,
        lambda batch: _estimated_jaccard_comparator(batch, minhash),
    )

    candidates = corpus.with_texts(connected_components(candidate_edges)).join(
        sketches, "key"
    )
    weight = greatest(col("n_shingles") / minhash.shingles_per_chunk, min_weight)
    candidates = materialize(
        candidates.select(
            "key", "group", weight.alias("weight"), "n_shingles", "signature", "text"
        )
    )
    verified_edges = link_within_groups(
        candidates.select("key", "group", "weight"),
        candidates.select("key", "signature", "text"),
        lambda batch: _exact_jaccard_comparator(batch, minhash),
        lambda keys: _find_dissimilar_keys(
            filter_keys(candidates, keys, "semi"), minhash
        ),
    )
    return verified_edges.union(exact_duplicates.select("key", "source"))


def _find_dissimilar_keys(documents: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Return the keys of documents with too many unique shingles to match one another.

    The overlap of two sets is at most the mean of their non-unique shingle counts. If a set's
    count is too low to match a set of equal size, it can only match a set whose own count passes
    that check.
    """

    def hash_shingles(texts: Texts) -> pa.Array:
        offsets, hashes = minhash.shingle_sets(texts.array)
        return to_list_array(offsets, hashes.view(np.int64))

    shingle = explode(apply_text_udf(hash_shingles, "array<bigint>", "text")).alias(
        "shingle"
    )
    unique_counts = (
        documents.select("key", shingle)
        .groupBy("shingle")
        .agg(F.min("key").alias("key"), count("*").alias("holders"))
        .where("holders = 1")
        .groupBy("key")
        .agg(count("*").alias("n_own"))
    )
    shingle_counts = unique_counts.join(documents.select("key", "n_shingles"), "key")
    size = col("n_shingles")
    return shingle_counts.where(
        ~minhash.suffices(size - col("n_own"), 2 * size)
    ).select("key")


def _estimated_jaccard_comparator(
    batch: pa.RecordBatch, minhash: MinHashConfig
) -> Callable:
    signatures = minhash.unpack(batch["signature"])

    def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            minhash.estimate(signatures[left], signatures[right])
            >= minhash.min_estimate
        )

    return is_similar


def _exact_jaccard_comparator(
    batch: pa.RecordBatch, minhash: MinHashConfig
) -> Callable:
    is_candidate, shingle_sets = _estimated_jaccard_comparator(batch, minhash), []
    for block in iter_block_slices(batch["text"]):
        offsets, shingles = minhash.shingle_sets(batch["text"][block])
        shingle_sets += [
            np.sort(shingle_set) for shingle_set in np.split(shingles, offsets[1:-1])
        ]
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    doc_frequencies, _ = count_in_segments(
        np.concatenate(shingle_sets), sizes_to_offsets([sizes.sum()])
    )
    shared_counts = segment_sums(doc_frequencies > 1, sizes_to_offsets(sizes))

    def meets_threshold(left_set: np.ndarray, right_set: np.ndarray) -> bool:
        overlap = np.count_nonzero(
            left_set.take(left_set.searchsorted(right_set), mode="clip") == right_set
        )
        return minhash.suffices(overlap, len(left_set) + len(right_set))

    def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        max_overlap = np.minimum(shared_counts[left], shared_counts[right])
        is_match = minhash.suffices(
            max_overlap, sizes[left] + sizes[right]
        ) & is_candidate(left, right)
        pairs = zip(left[is_match].tolist(), right[is_match].tolist())
        is_match[np.flatnonzero(is_match)] = [
            meets_threshold(shingle_sets[a], shingle_sets[b]) for a, b in pairs
        ]
        return is_match

    return is_similar
