"""Prefilter join inputs with a Bloom filter to avoid shuffling rows that cannot match."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weekloom.operators.joins import null_safe_join

# Each key sets one bit in each 64-bit word of its block. A full block has a false positive rate of about 3%.
_WORD_INDICES = range(8)
_KEYS_PER_BLOCK = 64
# Cap the broadcast bitset at 64 MB. Beyond 67 million keys, false positives increase but there are no false negatives.
_MAX_BLOCKS = 2**20


def _bit_mask_sql(word: int) -> str:
    return f"shiftleft(1L, int(shiftright(_hash, {6 * word}) & 63))"


class KeyBloomFilter:
    """A Bloom filter of the keys in `keys_df`, using one or two bytes per key, for probing rows with the given `schema`.

    Splits rows into `candidates` and `others` without a shuffle. Matching is null-safe, and equal keys get the same result.
    """

    def __init__(self, keys_df: DataFrame, keys: Sequence[str], schema: StructType):
        self.keys = tuple(keys)
        self.size = keys_df.count()
        self._blocks = min(
            2 ** (self.size // _KEYS_PER_BLOCK).bit_length(), _MAX_BLOCKS
        )
        # Cast to the probe side's types, because equal values of different types have different hashes.
        typed_keys = keys_df.select(
            [F.col(key).try_cast(schema[key].dataType).alias(key) for key in keys]
        )
        words = [
            F.expr(f"bit_or({_bit_mask_sql(word)}) AS _word{word}")
            for word in _WORD_INDICES
        ]
        self._bits = F.broadcast(
            self._hashed(typed_keys)
            .groupBy(F.col("_block").alias("_number"))
            .agg(*words)
        )

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the filter, plus any false positives."""
        return self._joined(df, "semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the complement of `candidates`: rows whose key is definitely not in the filter."""
        return self._joined(df, "anti")

    def _hashed(self, df: DataFrame) -> DataFrame:
        hashed = df.withColumn("_hash", F.xxhash64(*self.keys))
        return hashed.withColumn("_block", F.hash("_hash").bitwiseAND(self._blocks - 1))

    def _joined(self, df: DataFrame, how: str) -> DataFrame:
        all_bits_set = " AND ".join(
            f"(_word{word} & {_bit_mask_sql(word)}) <> 0" for word in _WORD_INDICES
        )
        might_contain = F.expr(f"_block = _number AND {all_bits_set}")
        return (
            self._hashed(df)
            .join(self._bits, might_contain, how)
            .drop("_hash", "_block")
        )


def anti_join_keys(
    df: DataFrame,
    excluded: DataFrame,
    keys: Sequence[str],
    broadcast_limit: int = 20_000,
) -> DataFrame:
    """Return the rows whose keys are not in `excluded`, shuffling at most the Bloom filter candidates from `df`."""
    bloom = KeyBloomFilter(excluded, keys, df.schema)
    excluded = excluded.select(*keys)
    if bloom.size <= broadcast_limit:
        return null_safe_join(df, F.broadcast(excluded), keys, "anti")
    return bloom.others(df).union(
        null_safe_join(bloom.candidates(df), excluded, keys, "anti")
    )
