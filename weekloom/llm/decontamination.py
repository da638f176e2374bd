"""Detect benchmark contamination in documents using only built-in Spark functions.

A *window* is a span of consecutive document words with the same length as a benchmark item, starting at any word.
It matches the item if their SimHash fingerprints are within a Hamming radius and it contains enough of the item's
shingles by weight. Candidate pairs come only from a multi-index over fingerprint blocks.

Windows with too few benchmark shingles cannot pass verification against any item, so they are pruned before
fingerprinting without affecting the result. Identical windows are deduplicated, then fingerprinted and
verified once, regardless of how many documents contain them.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekloom.llm.documents import DOCUMENT_KEY, text_hash
from weekloom.operators.joins import null_safe_join, join_salted, join_side
from weekloom.sources.scratch import materialize, materialize_and_cleanup

# Integer weights keep sums independent of aggregation order.
_MAX_SHINGLE_WEIGHT = 1_000_000
# Maximum number of 64-bit Bloom filter blocks. With ten million shingles, the false positive rate is 1 in 16.
_FILTER_BLOCKS = 1 << 20
_BROADCAST_ROWS = 500_000
# SimHash weights each word by its byte length, capped at this value. The most common words are the shortest,
# and would otherwise make the fingerprints of unrelated texts similar.
_MAX_WORD_WEIGHT = 4

_UNSPACED_SCRIPTS = """Han Hiragana Katakana Bopomofo Yi Thai Lao Khmer Myanmar Tai_Le New_Tai_Lue Tai_Tham Tai_Viet
    Balinese Javanese""".split()
# Japanese closing, iteration, prolonged sound and voicing marks are letters with no specific Unicode script.
_JAPANESE_SIGNS = r"\x{3006}\x{3031}-\x{3035}\x{30FC}\x{FF70}\x{FF9E}\x{FF9F}"
_UNSPACED_CHAR_CLASS = (
    "".join(rf"\p{{Is{name}}}" for name in _UNSPACED_SCRIPTS) + _JAPANESE_SIGNS
)
# None of these are below U+0E00, so checking that range first skips the script lookup for most characters.
_WORD_PATTERN = (
    r"[[\p{L}\p{N}]&&[[\x00-\x{DFF}][^" + _UNSPACED_CHAR_CLASS + r"]]]+|[\p{L}\p{N}]"
)


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds and fingerprint block layout.

    Changing one word affects n shingles of n words each. Items shorter than `short_item_words` therefore use shingles
    with one word fewer, and an item shorter than that shingle size is a single shingle. The defaults tolerate one word
    substitution, insertion or deletion in items of about 11 words or more, and two in items of about 32 or more.
    """

    shingle_words: int = 3
    short_item_words: int = 20
    min_similarity: float = 0.8
    radius: int = 23
    blocks: int = 8
    block_bits: int = 16

    def __post_init__(self):
        if self.shingle_words < 2 or not 0 < self.min_similarity <= 1:
            raise ValueError(
                "shingles need two words, and the similarity must lie in (0, 1]"
            )
        if (
            self.radius < 0
            or not 1 <= self.blocks <= 64
            or not 1 <= self.block_bits <= 24
        ):
            raise ValueError(
                "the radius must be 0 or more, and a fingerprint has 1 to 64 blocks of 1 to 24 bits"
            )

    def shingle_size(self, item_length: Column) -> Column:
        return F.least(
            item_length,
            self.shingle_words - (item_length < self.short_item_words).cast("int"),
        )


def tokenize_words(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens so that matching ignores case, punctuation and layout.

    In scripts without spaces between words, such as Chinese, Japanese and Thai, each character is a token.
    """
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)


def simhash(words: Column, config: MatchConfig) -> Column:
    """Return the SimHash as an array of blocks. Each bit is a weighted majority vote of the distinct words' hashes."""

    def compute_weighted_hashes(block: Column) -> Column:
        def hash_word(word: Column) -> Column:
            weight = F.least(F.octet_length(word), F.lit(_MAX_WORD_WEIGHT))
            return F.struct(
                F.xxhash64(word, block).alias("hash"), weight.alias("weight")
            )

        return F.transform(F.array_distinct(words), hash_word)

    def compute_block(hashes: Column) -> Column:
        def append_bit(bits: Column, bit: Column) -> Column:
            def add_vote(acc: Column, word: Column) -> Column:
                return acc + word["weight"] * (2 * F.bit_get(word["hash"], bit) - 1)

            return 2 * bits + (F.aggregate(hashes, F.lit(0), add_vote) > 0).cast("int")

        return F.aggregate(
            F.sequence(F.lit(config.block_bits - 1), F.lit(0)), F.lit(0), append_bit
        )

    return F.transform(
        F.transform(
            F.sequence(F.lit(0), F.lit(config.blocks - 1)), compute_weighted_hashes
        ),
        compute_block,
    )


def _generate_hash_and_words() -> Column:
    """Emit text_hash and words from a generator so they are evaluated once per document, not once per exploded row."""
    return F.inline(
        F.array(F.struct("text_hash", tokenize_words(F.col("text")).alias("words")))
    )


def _shingle_hash_at(position: Column, size: Column, config: MatchConfig) -> Column:
    """Hash up to `size` elements of the `words` column, starting at `position`."""
    return F.xxhash64(
        *[
            F.when(size > i, F.get("words", position + i))
            for i in range(config.shingle_words)
        ]
    )


def _distinct_shingles(config: MatchConfig) -> Column:
    """Return the distinct shingle hashes of the `words` column, with the shingle size derived from `length`."""
    size = config.shingle_size(F.col("length"))
    positions = F.sequence(F.lit(0), F.size("words") - size)
    return F.array_distinct(
        F.transform(
            positions, lambda position: _shingle_hash_at(position, size, config)
        )
    )


def _explode_blocks(rows: DataFrame, config: MatchConfig) -> DataFrame:
    """Return one row per fingerprint block. The key packs length, block index and, in the low bits, block value."""
    key_prefix = F.col("length").cast("long") * config.blocks + F.col("block")
    blocks = rows.select("*", F.posexplode("fingerprint").alias("block", "bits"))
    return blocks.withColumn(
        "key", F.shiftleft(key_prefix, config.block_bits) + F.col("bits")
    )


def _joined(
    rows: DataFrame, side: DataFrame, key: str, salt_columns: Sequence[str]
) -> DataFrame:
    """Join a benchmark table, broadcasting it if its row count is small and salting hot keys otherwise."""
    side = materialize(side)
    if side.count() <= _BROADCAST_ROWS:
        return rows.join(F.broadcast(side), key)
    return join_salted(materialize(rows), side, key, salt_columns)


def _build_weighted_items(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return each distinct item's length, fingerprint, weighted shingles and minimum shingle count for a match.

    Shingles shared by many items are down-weighted so that question template phrases contribute little.
    """
    items = materialize(
        benchmark.groupBy(tokenize_words(F.col("text")).alias("words"))
        .agg(F.min("item_id").alias("item_id"))
        .withColumns(
            {"length": F.size("words"), "fingerprint": simhash(F.col("words"), config)}
        )
        .filter("length > 0")
        .withColumn("item", F.monotonically_increasing_id())
    )
    shingles = items.select(
        "item", F.explode(_distinct_shingles(config)).alias("shingle")
    )
    weights = shingles.groupBy("shingle").agg(
        (_MAX_SHINGLE_WEIGHT / (1 + F.log(F.count("*")))).cast("long").alias("weight")
    )
    by_item = Window.partitionBy("item")
    preceding_weight = F.sum("weight").over(
        by_item.orderBy(F.desc("weight"), "shingle")
    ) - F.col("weight")
    weighted_shingles = (
        shingles.join(materialize(weights), "shingle")
        .withColumn(
            "is_needed",
            preceding_weight / F.sum("weight").over(by_item) < config.min_similarity,
        )
        .groupBy("item")
        .agg(
            F.collect_list(F.struct("shingle", "weight")).alias("shingles"),
            F.count_if("is_needed").alias("needed"),
        )
    )
    return materialize(items.drop("words").join(weighted_shingles, "item"))


def _build_block_index(items: DataFrame, config: MatchConfig) -> DataFrame:
    """Index each item under every block value within `radius // blocks` bits of its own.

    Fingerprints that exceed this distance in every block also exceed the radius, so there are no false negatives.
    """
    distances = range(config.radius // config.blocks + 1)
    bits = [1 << bit for bit in range(config.block_bits)]
    flip_masks = [
        sum(flipped)
        for distance in distances
        for flipped in combinations(bits, distance)
    ]
    variants = _explode_blocks(items, config).withColumn(
        "flip", F.explode(F.lit(flip_masks))
    )
    return variants.selectExpr("key ^ flip AS key", "item")


def _apply_bloom_filter(
    shingles: DataFrame, benchmark_shingles: DataFrame
) -> DataFrame:
    """Keep rows whose shingle passes a Bloom filter of the benchmark shingles, with no false negatives.

    The filter size is bounded, which avoids shuffling the whole corpus when the benchmark is too large to broadcast.
    """
    block = F.shiftrightunsigned("shingle", 32) % _FILTER_BLOCKS
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_filter = materialize(
        benchmark_shingles.groupBy(block.alias("block")).agg(
            F.bit_or(mask).alias("bits")
        )
    )
    might_contain = (block == F.col("block")) & (F.col("bits").bitwiseAND(mask) == mask)
    return shingles.join(F.broadcast(bloom_filter), might_contain, "semi")


def _find_candidate_ranges(
    texts: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return each document's start ranges for windows with enough benchmark shingles, omitting documents with none."""
    min_hits = items.groupBy("length").agg(F.min("needed").cast("int").alias("needed"))
    benchmark_shingles = (
        items.select("length", F.explode("shingles.shingle").alias("shingle"))
        .distinct()
        .join(min_hits, "length")
    )
    size = config.shingle_size(F.col("length"))
    shingle_sizes = items.agg(F.collect_set(size)).first()[0] or [1]
    shingle_hashes = F.array(
        *[_shingle_hash_at(F.col("position"), F.lit(n), config) for n in shingle_sizes]
    )
    shingles = (
        texts.select("doc_id", _generate_hash_and_words())
        .withColumn(
            "position",
            F.explode(
                F.when(F.size("words") > 0, F.sequence(F.lit(0), F.size("words") - 1))
            ),
        )
        .select(*DOCUMENT_KEY, "position", F.explode(shingle_hashes).alias("shingle"))
    )
    hits = (
        _joined(
            _apply_bloom_filter(shingles, benchmark_shingles),
            benchmark_shingles,
            "shingle",
            DOCUMENT_KEY,
        )
        .groupBy(*DOCUMENT_KEY, "length", "needed")
        .agg(F.sort_array(F.collect_set("position")).alias("hits"))
    )

    def get_start_range(hit: Column, index: Column) -> Column:
        """Return the start range of candidate windows whose first benchmark shingle is at `hit`."""
        last_required_hit = F.get("hits", index + F.col("needed") - 1)
        min_start = last_required_hit + size - F.col("length")
        first = F.when(
            last_required_hit.isNotNull(),
            F.greatest(min_start, F.get("hits", index - 1) + 1, F.lit(0)),
        )
        return F.struct("length", first.alias("first"), hit.alias("last"))

    start_ranges = F.filter(
        F.transform("hits", get_start_range),
        lambda bounds: bounds["first"] <= bounds["last"],
    )
    candidate_ranges = hits.select(
        *DOCUMENT_KEY, F.explode(start_ranges).alias("starts")
    )
    return candidate_ranges.groupBy(*DOCUMENT_KEY).agg(
        F.collect_list("starts").alias("starts")
    )


def _extract_windows(
    docs: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the position and words of each candidate window, with a content digest for deduplication."""
    texts = docs.select("doc_id", text_hash(), F.col("text").cast("string"))
    candidate_ranges = join_side(
        _find_candidate_ranges(texts, items, config), F.size("starts")
    )
    return materialize(
        null_safe_join(texts, candidate_ranges, DOCUMENT_KEY, "inner")
        .select("doc_id", _generate_hash_and_words(), "starts")
        .select(*DOCUMENT_KEY, "words", F.inline("starts"))
        .withColumn("start", F.explode(F.sequence("first", "last")))
        .select(
            *DOCUMENT_KEY,
            "start",
            "length",
            F.slice("words", F.col("start") + 1, F.col("length")).alias("words"),
        )
        .withColumn("digest", F.unhex(F.sha2(F.concat_ws(" ", "length", "words"), 256)))
    )


def _find_candidate_pairs(
    windows: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    """Pair fingerprinted windows with same-length items from the block index and compute their Hamming distance."""
    distances = F.zip_with(
        "fingerprint",
        "item_fingerprint",
        lambda left, right: F.bit_count(left.bitwiseXOR(right)),
    )
    within_block_radius = F.transform(
        distances, lambda distance: distance <= config.radius // config.blocks
    )
    block_matches = _joined(
        _explode_blocks(windows, config),
        _build_block_index(items, config),
        "key",
        ["digest"],
    )
    return (
        _joined(
            block_matches,
            items.selectExpr("item", "fingerprint AS item_fingerprint"),
            "item",
            ["digest"],
        )
        # A pair may match in several blocks; deduplicate by keeping the first.
        .filter(
            F.array_position(within_block_radius, True) - 1 == F.col("block")
        ).withColumn(
            "distance",
            F.aggregate(distances, F.lit(0), lambda acc, distance: acc + distance),
        )
    )


def _verify_candidates(
    windows: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the matching items and their similarity for each distinct window digest."""
    # Fingerprinting is expensive relative to the data size, so fix the partition count to prevent coalescing.
    num_partitions = int(windows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct_windows = (
        windows.select("digest", "length", "words")
        .distinct()
        .repartition(num_partitions, "digest")
    )
    fingerprinted = materialize(
        distinct_windows.withColumn("fingerprint", simhash(F.col("words"), config))
    )
    candidates = _find_candidate_pairs(fingerprinted, items, config).filter(
        F.col("distance") <= config.radius
    )

    def sum_weights(shingles: Column) -> Column:
        return F.aggregate(
            shingles,
            F.lit(0).cast("long"),
            lambda acc, shingle: acc + shingle["weight"],
        )

    def get_shared_shingles(window_shingles: Column) -> Column:
        return F.filter(
            "shingles",
            lambda shingle: F.array_contains(window_shingles, shingle["shingle"]),
        )

    # Bind the window's shingles to a lambda variable so they are evaluated only once.
    shared_shingles = F.transform(
        F.array(_distinct_shingles(config)), get_shared_shingles
    )[0]
    return (
        candidates.join(
            join_side(items.select("item", "item_id", "shingles"), F.size("shingles")),
            "item",
        )
        .withColumn(
            "similarity", sum_weights(shared_shingles) / sum_weights(F.col("shingles"))
        )
        .filter(F.col("similarity") >= config.min_similarity)
        .select("digest", "item", "item_id", "similarity")
    )


def _find_best_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    items = _build_weighted_items(benchmark, config)
    windows = _extract_windows(docs, items, config)
    return (
        join_salted(
            windows,
            materialize(_verify_candidates(windows, items, config)),
            "digest",
            DOCUMENT_KEY,
        )
        .groupBy(*DOCUMENT_KEY, "item", "item_id", "length")
        .agg(
            F.max(F.struct("similarity", (-F.col("start")).alias("earliness"))).alias(
                "best"
            )
        )
        .select(
            *DOCUMENT_KEY,
            "item_id",
            (-F.col("best.earliness")).alias("start"),
            "length",
            "best.similarity",
        )
    )


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the best window's start and length in words for each document and matching item (item_id, text).

    `similarity` is the fraction of the item's shingle weight found in the window; ties go to the earliest window.
    A window may extend past the end of its text. Items with identical words are deduplicated, keeping the
    smallest id. There is no minimum item length, but items that are null or have no words never match.
    """
    return materialize_and_cleanup(
        docs.sparkSession, lambda: _find_best_matches(docs, benchmark, config)
    )


def _aggregate_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    matches_by_doc = find_benchmark_matches(docs, benchmark, config).groupBy(
        *DOCUMENT_KEY
    )
    matches = F.sort_array(
        F.collect_list(F.struct("start", "length", "item_id", "similarity"))
    )
    return join_side(matches_by_doc.agg(matches.alias("matches")), F.size("matches"))


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return doc_id, contaminated, n_items, the highest similarity (0 if none) and the matches for each row.

    Matches come from `find_benchmark_matches`. Null and empty texts are never flagged, and an empty benchmark flags
    nothing. Duplicate rows are preserved, other columns are ignored, and empty input produces an empty result.
    """
    flagged = null_safe_join(
        docs.select("doc_id", text_hash()),
        _aggregate_matches(docs, benchmark, config),
        DOCUMENT_KEY,
    )
    return flagged.withColumn("matches", F.coalesce("matches", F.array())).select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").cast("long").alias("n_items"),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("similarity"),
        "matches",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows that match no benchmark item, preserving all columns."""
    keyed_docs = docs.select("doc_id", text_hash(), F.struct("*").alias("document"))
    return null_safe_join(
        keyed_docs, _aggregate_matches(docs, benchmark, config), DOCUMENT_KEY, "anti"
    ).select("document.*")
