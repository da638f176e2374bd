"""Link 64-bit fingerprints within a Hamming radius using the generalized pigeonhole principle (Qin et al., 2018).

Split the bits into partitions and give partition i a threshold t_i >= -1 such that the t_i + 1 sum to
radius + 1. Two fingerprints within the radius then differ by at most t_i bits in some partition i. Thresholds
are chosen per fingerprint to minimize the estimated candidate count. Correlated bits share a partition,
which concentrates skew where a threshold of -1 can skip it. Estimates affect only cost, never correctness.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekloom.llm.batches import (
    concat_ranges,
    find_run_starts,
    broadcast_model,
    slice_by_size,
    sum_batch_counts,
    rebatch_by_key,
)
from weekloom.llm.components import local_connected_components
from weekloom.operators.joins import join_side

BITS = 64

# Partitions are split into segments of at most this many bits, each with an exact histogram.
_HISTOGRAM_BITS = 16
# Shuffling one probe costs about as much as comparing this many candidates.
_PROBE_COST = 32
_ENTRIES_PER_BATCH = 1 << 19


def to_bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    """Unpack each fingerprint into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        fingerprints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )


def partition_bits_by_correlation(
    cooccurrences: np.ndarray, total: int, num_partitions: int
) -> list[np.ndarray]:
    """Split the bits into evenly sized partitions, greedily adding the bit most correlated with each partition.

    `cooccurrences` counts, for each pair of bits, how many of the `total` fingerprints have both set.
    """
    frequencies = cooccurrences / max(total, 1)
    covariance = frequencies - np.outer(frequencies.diagonal(), frequencies.diagonal())
    std_products = np.sqrt(np.outer(covariance.diagonal(), covariance.diagonal()))
    abs_correlation = np.abs(covariance) / np.maximum(std_products, 1e-12)
    np.fill_diagonal(abs_correlation, 0)
    unassigned, partitions = list(range(BITS)), []
    for slots in np.array_split(np.arange(BITS), num_partitions):
        bits = [
            unassigned.pop(
                abs_correlation[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(bits) < len(slots):
            bits.append(
                unassigned.pop(
                    abs_correlation[np.ix_(unassigned, bits)].sum(axis=1).argmax()
                )
            )
        partitions.append(np.array(bits))
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Use dynamic programming to find each fingerprint's minimum-cost thresholds whose t + 1 sum to radius + 1.

    ``costs[i, t + 1, f]`` is the cost of threshold t in partition i for fingerprint f, for t from -1 to the radius.
    """
    num_partitions, num_levels, num_fingerprints = costs.shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[: budget + 1] + min_costs[budget::-1] for budget in range(num_levels)
        ]
        choices.append(np.stack([option.argmin(axis=0) for option in options]))
        min_costs = np.stack([option.min(axis=0) for option in options])
    budget = np.full((num_partitions, num_fingerprints), num_levels - 1)
    for partition_id in range(num_partitions - 1, 0, -1):
        budget[partition_id] = choices[partition_id - 1][
            budget[0], np.arange(num_fingerprints)
        ]
        budget[0] -= budget[partition_id]
    return budget - 1


def _split_partition(partition: np.ndarray) -> list[np.ndarray]:
    return np.array_split(partition, math.ceil(len(partition) / _HISTOGRAM_BITS))


def _pack_bits(bits: np.ndarray, segment: np.ndarray) -> np.ndarray:
    return bits[:, segment] @ (1 << np.arange(len(segment)))


def _compute_distance_distribution(
    histogram: np.ndarray, width: int, radius: int
) -> np.ndarray:
    """Return a matrix whose entry [d, v] is the fraction of fingerprints at Hamming distance d from segment value v."""
    values = np.arange(1 << width)
    distribution = np.zeros((radius + 1, len(values)), np.float32)
    distribution[0] = histogram[values] / max(histogram.sum(), 1)
    for bit in range(width):
        distribution[1:] += distribution[:-1, values ^ (1 << bit)]
    return distribution


def _build_bit_masks(bit_sets: Iterable[Iterable[int]]) -> np.ndarray:
    return np.array(
        [sum(1 << int(bit) for bit in bits) for bits in bit_sets], np.uint64
    ).view(np.int64)


@dataclass(frozen=True)
class ProbePlanner:
    """Bit partitions and per-segment distance distributions for planning probes. Size does not grow with the data."""

    radius: int
    total: int
    partitions: list[np.ndarray]
    shares: list[list[np.ndarray]]

    def _costs(self, partition_id: int, bits: np.ndarray) -> np.ndarray:
        """Estimate the combined candidate and probe cost at each threshold, assuming independent segments."""
        distances = range(self.radius + 1)
        candidate_counts = np.eye(self.radius + 1, 1) * np.full(len(bits), self.total)
        for segment, distribution in zip(
            _split_partition(self.partitions[partition_id]), self.shares[partition_id]
        ):
            distance_probs = distribution[:, _pack_bits(bits, segment)]
            candidate_counts = np.stack(
                [
                    (candidate_counts[: d + 1] * distance_probs[d::-1]).sum(axis=0)
                    for d in distances
                ]
            )
        probe_counts = np.array(
            [[math.comb(len(self.partitions[partition_id]), d)] for d in distances]
        )
        return np.vstack(
            [
                np.zeros(len(bits)),
                np.cumsum(candidate_counts + _PROBE_COST * probe_counts, axis=0),
            ]
        )

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        bits = to_bit_matrix(fingerprints)
        return allocate_thresholds(
            np.stack([self._costs(i, bits) for i in range(len(self.partitions))])
        )

    def entries(self, fingerprints: np.ndarray) -> Iterator[pa.RecordBatch]:
        """For each fingerprint, yield one member entry per partition and one probe per bucket within its thresholds."""

        def build_batch(
            partition_id: int,
            hashes: np.ndarray,
            flip_masks: np.ndarray,
            is_probe: bool,
        ) -> pa.RecordBatch:
            signatures = (
                (hashes & _build_bit_masks([self.partitions[partition_id]]))[:, None]
                ^ flip_masks
            ).ravel()
            columns = (
                np.full(len(signatures), partition_id),
                signatures,
                np.repeat(hashes, len(flip_masks)),
            )
            names = ["part", "signature", "fingerprint", "is_probe"]
            return pa.record_batch(
                [*columns, np.full(len(signatures), is_probe)], names
            )

        for partition_id, thresholds in enumerate(self.thresholds(fingerprints)):
            yield build_batch(partition_id, fingerprints, _build_bit_masks([()]), False)
            for threshold in np.unique(thresholds[thresholds >= 0]):
                flip_masks = _build_bit_masks(
                    bits
                    for d in range(threshold + 1)
                    for bits in combinations(self.partitions[partition_id], d)
                )
                queries = fingerprints[thresholds == threshold]
                for chunk in slice_by_size(
                    np.full(len(queries), len(flip_masks)), _ENTRIES_PER_BATCH
                ):
                    yield build_batch(partition_id, queries[chunk], flip_masks, True)


def plan_probes(
    fingerprints: DataFrame, radius: int, num_partitions: int | None = None
) -> ProbePlanner:
    """Build a probe planner from bit correlations and segment histograms, both computed over all fingerprints.

    By default, bit partitions are just wide enough to have four buckets per fingerprint, so that random
    collisions grow linearly rather than quadratically with the data.
    """
    total = fingerprints.count()
    num_partitions = num_partitions or max(
        2, min(radius + 1, BITS // (total.bit_length() + 2))
    )

    def count_cooccurrences(batch: pa.RecordBatch) -> np.ndarray:
        bits = to_bit_matrix(batch["fingerprint"].to_numpy()).astype(np.float64)
        return (bits.T @ bits).astype(np.int64)

    partitions = partition_bits_by_correlation(
        sum_batch_counts(fingerprints, count_cooccurrences, (BITS, BITS)),
        total,
        num_partitions,
    )
    segments = [
        segment for partition in partitions for segment in _split_partition(partition)
    ]

    def count_values(batch: pa.RecordBatch) -> np.ndarray:
        bits = to_bit_matrix(batch["fingerprint"].to_numpy())
        return np.stack(
            [
                np.bincount(_pack_bits(bits, segment), minlength=1 << _HISTOGRAM_BITS)
                for segment in segments
            ]
        )

    histograms = iter(
        sum_batch_counts(
            fingerprints, count_values, (len(segments), 1 << _HISTOGRAM_BITS)
        )
    )
    distributions = [
        [
            _compute_distance_distribution(next(histograms), len(segment), radius)
            for segment in _split_partition(partition)
        ]
        for partition in partitions
    ]
    return ProbePlanner(radius, total, partitions, distributions)


def _assign_tiles(entries: DataFrame, tile_side: int) -> DataFrame:
    """Split each bucket's members and probes into chunks of about `tile_side`, one tile per member/probe chunk pair."""
    entries = entries.select(
        F.xxhash64("part", "signature").alias("bucket"), "fingerprint", "is_probe"
    )
    chunk_counts = entries.groupBy("bucket").agg(
        F.ceil(F.count_if("is_probe") / tile_side).alias("probe_lots"),
        F.ceil(F.count_if(~F.col("is_probe")) / tile_side).alias("member_lots"),
    )
    skewed_buckets = join_side(chunk_counts.filter("probe_lots > 1 OR member_lots > 1"))
    return (
        entries.join(skewed_buckets, "bucket", "left")
        .fillna(1, ["probe_lots", "member_lots"])
        .filter("probe_lots > 0 AND member_lots > 0")
        .withColumn(
            "own",
            F.expr(
                "pmod(xxhash64(fingerprint), if(is_probe, probe_lots, member_lots))"
            ),
        )
        .withColumn(
            "other",
            F.expr("explode(sequence(0, if(is_probe, member_lots, probe_lots) - 1))"),
        )
        .withColumn(
            "tile",
            F.expr(
                "xxhash64(bucket, if(is_probe, own, other), if(is_probe, other, own))"
            ),
        )
        .select("tile", "fingerprint", "is_probe")
    )


def _verify_tiles(tiles: pa.RecordBatch, radius: int) -> Iterator[pa.RecordBatch]:
    """Compare each tile's probes with its members, which must sort first, and yield a spanning forest of the matches."""
    fingerprints = tiles["fingerprint"].to_numpy()
    is_probe = tiles["is_probe"].to_numpy(zero_copy_only=False)
    tile_starts = find_run_starts(tiles["tile"].to_numpy())
    member_counts = np.add.reduceat(~is_probe, tile_starts, dtype=np.int64)
    probe_indices = np.flatnonzero(is_probe)
    tile_indices = np.searchsorted(tile_starts, probe_indices, side="right") - 1
    for chunk in slice_by_size(member_counts[tile_indices], _ENTRIES_PER_BATCH):
        queries = np.repeat(
            fingerprints[probe_indices[chunk]], member_counts[tile_indices[chunk]]
        )
        members = fingerprints[
            concat_ranges(
                tile_starts[tile_indices[chunk]], member_counts[tile_indices[chunk]]
            )
        ]
        is_match = (members < queries) & (
            np.bitwise_count((members ^ queries).view(np.uint64)) <= radius
        )
        yield pa.record_batch(
            list(local_connected_components(queries[is_match], members[is_match])),
            ["node", "root"],
        )


def find_hamming_edges(
    fingerprints: DataFrame,
    radius: int,
    num_partitions: int | None = None,
    tile_side: int = 1024,
) -> DataFrame:
    """Return edges (node, root) over distinct fingerprints with the same connectivity as all pairs within `radius`."""
    fingerprints = fingerprints.select("fingerprint")
    planner = broadcast_model(
        fingerprints.sparkSession, plan_probes(fingerprints, radius, num_partitions)
    )

    def generate_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from planner.value.entries(batch["fingerprint"].to_numpy())

    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in rebatch_by_key(batches, "tile", _ENTRIES_PER_BATCH):
            yield from _verify_tiles(tiles, radius)

    entries = fingerprints.mapInArrow(
        generate_entries,
        "part long, signature long, fingerprint long, is_probe boolean",
    )
    tiles = (
        _assign_tiles(entries, tile_side)
        .repartition("tile")
        .sortWithinPartitions("tile", "is_probe")
    )
    return tiles.mapInArrow(verify_batches, "node long, root long")
