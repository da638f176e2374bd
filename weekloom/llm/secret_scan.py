"""Detect secrets in text using regex patterns and a randomness score.

Two character-level Markov chains are trained on labelled samples, one on random strings and one on ordinary
identifiers. A sequence of key-like characters is flagged as a secret if it is far more likely under the first.
"""

import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekloom.llm.batches import make_text_udf, sum_batch_counts
from weekloom.llm.documents import text_or_empty

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

# Patterns for credential assignments, AWS access key IDs, and long hexadecimal strings.
_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_ASSIGNED_CHARS = 6
_ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX_PATTERN = re.compile(r"[0-9a-f]{24,}")

# Markov chain states, grouped by character class. State 0 represents all other characters and string boundaries.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+",
    "/",
    "_",
    "-",
)
_ALPHABET = "".join(_CHAR_CLASSES)
_STATE_TO_CLASS = np.repeat(
    np.arange(len(_CHAR_CLASSES) + 1), [1, *map(len, _CHAR_CLASSES)]
)
_BYTE_TO_STATE = bytes(_ALPHABET.find(chr(byte)) + 1 for byte in range(256))
_NUM_STATES = len(_STATE_TO_CLASS)

# Words that are common in identifiers but may be missing from a prose corpus.
_CODE_WORDS = """account adapter application array async backup buffer build cache callback check class client column
    command component config connection context controller count create custom database debug default delete display
    document download element error event exception export factory field file filter format function get global group
    handler header http image import index input instance item java job json key layout length library link list load
    local lock manager map max message method min model module name network node number object offset option output
    package parameter parse path policy private project property proxy public query queue request resource response
    result schema server service session set size source static status string system table task template test thread
    timeout type update upload user util validate value version view window work wrapper write xml zip zone""".split()
# Technical terms with digits, so the chain learns that digits can appear in the middle of an identifier.
_CODE_WORDS += "amd64 cp1252 ec2 float32 h264 i18n int16 ipv4 iso8601 log4j md5 oauth2 s3 utf16 v1 win32".split()

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"


def _encode_states(text: str) -> np.ndarray:
    return np.frombuffer(f" {text} ".encode().translate(_BYTE_TO_STATE), np.uint8)


@dataclass(frozen=True)
class SecretModel:
    """Per-transition log2 likelihood ratios (random strings vs. identifiers) and detection thresholds."""

    log_ratios: np.ndarray
    min_chars: int = 16
    min_bits: float = 16.0
    min_bits_per_char: float = 0.6

    def log_ratio(self, candidate: str) -> float:
        states = _encode_states(candidate)
        return float(self.log_ratios[states[:-1], states[1:]].sum())

    def is_random(self, candidate: str) -> bool:
        """Return whether `candidate` scores as random. Strings with no letters or few distinct characters never do."""
        if len(set(candidate)) < self.min_chars // 2 or not any(
            map(str.isalpha, candidate)
        ):
            return False
        return self.log_ratio(candidate) >= max(
            self.min_bits, self.min_bits_per_char * len(candidate)
        )

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        detections = [
            ("access", *match.span()) for match in _ACCESS_KEY_PATTERN.finditer(text)
        ]
        detections += [("hex", *match.span()) for match in _HEX_PATTERN.finditer(text)]
        if "=" in text or ":" in text:
            assignments = _ASSIGNMENT_PATTERN.finditer(text)
            detections += [
                ("assign", *match.span())
                for match in assignments
                if len(match[2]) >= _MIN_ASSIGNED_CHARS
            ]
        covered = bytearray(len(text))
        for _, start, end in detections:
            covered[start:end] = b"\1" * (end - start)
        for match in re.finditer(
            rf"[{re.escape(_ALPHABET)}]{{{self.min_chars},}}=*", text
        ):
            if covered.find(0, *match.span()) >= 0 and self.is_random(
                match[0].rstrip("=")
            ):
                detections.append(("random", *match.span()))
        return sorted(detections, key=lambda span: (span[1], KINDS.index(span[0])))


def generate_labelled_samples(docs: DataFrame, max_documents: int = 500) -> DataFrame:
    """Generate synthetic training samples (text, is_random) from at most `max_documents` documents.

    Selects the doc_ids with the lowest hashes and deduplicates them by keeping the minimum text. Identifiers are built
    by joining their words in common naming styles, and random strings by encoding hashes in common key formats.
    """
    id_hash = F.xxhash64("doc_id")
    hash_cutoff = (
        docs.select(id_hash.alias("lot"))
        .orderBy("lot")
        .limit(max_documents)
        .agg(F.max("lot"))
        .first()[0]
    )
    word_pattern = r"\b([A-Za-z]{2,14})\b"
    word_pairs = F.regexp_extract_all(
        text_or_empty(), F.lit(f"{word_pattern} {word_pattern}"), 0
    )
    sampled_docs = (
        docs.filter(id_hash <= F.lit(hash_cutoff))
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"))
    )
    # A few documents explode into many samples, so repartition first to keep the work parallel.
    num_partitions = (
        min(max_documents, docs.sparkSession.sparkContext.defaultParallelism) or 1
    )
    seeds = sampled_docs.repartition(num_partitions).select(
        "doc_id", F.posexplode(word_pairs).alias("place", "pair")
    )
    seeds = seeds.withColumn("seed", F.xxhash64("doc_id", "place", "pair"))

    def choose(salt: str, *options: Column) -> Column:
        return F.elt(
            (F.pmod(F.xxhash64("seed", F.lit(salt)), len(options)) + 1).cast("int"),
            *options,
        )

    def choose_code_word(salt: str) -> Column:
        return F.get(
            F.lit(_CODE_WORDS), F.pmod(F.hash("seed", F.lit(salt)), len(_CODE_WORDS))
        )

    middle = choose("middle", F.lower("pair"), choose_code_word("second"))
    words = F.concat_ws(
        " ", choose_code_word("first"), middle, choose_code_word("last")
    )
    seeds = seeds.select(
        "seed",
        words.alias("words"),
        F.sha2(F.col("seed").cast("string"), 256).alias("digest"),
    )
    pascal_case = F.translate(F.initcap("words"), " ", "")
    joined = [F.translate("words", " ", separator) for separator in ("", "_", "-", "/")]
    styles = [
        *joined,
        F.upper(joined[1]),
        pascal_case,
        F.concat(choose_code_word("verb"), pascal_case),
    ]
    number = F.pmod("seed", 2100).cast("string")
    suffix = choose(
        "suffix",
        F.lit(""),
        F.lit(""),
        F.lit(""),
        number,
        F.concat(F.lit("_"), number),
        F.lit("-v2"),
    )
    base64 = F.base64(F.unhex("digest"))
    base36 = F.concat(
        *[F.conv(F.substring("digest", start, 15), 16, 36) for start in (1, 16, 31)]
    )
    keys = [
        base64,
        F.translate(base64, "+/", "-_"),
        base36,
        F.lower(base36),
        F.col("digest"),
        F.upper("digest"),
    ]
    samples = F.array(
        F.concat(choose("style", *styles), suffix), choose("encoding", *keys)
    )
    return seeds.select(F.posexplode(samples)).selectExpr(
        "col AS text", "pos = 1 AS is_random"
    )


def _transition_probabilities(counts: np.ndarray, backoff: float) -> np.ndarray:
    """Estimate transition probabilities, interpolated with a character-class model weighted by `backoff`."""
    membership = np.eye(_STATE_TO_CLASS.max() + 1)[_STATE_TO_CLASS]
    class_probs = membership.T @ (counts + 0.01) @ membership
    class_probs /= class_probs.sum(axis=1, keepdims=True) * membership.sum(axis=0)
    prior = class_probs[np.ix_(_STATE_TO_CLASS, _STATE_TO_CLASS)]
    return (1 - backoff) * (counts + prior) / (
        counts.sum(axis=1, keepdims=True) + 1
    ) + backoff * prior


def train_secret_model(samples: DataFrame, backoff: float = 0.1) -> SecretModel:
    """Train both Markov chains on all samples (text, is_random) with a non-null label.

    If either class has no samples, the model detects only the regex patterns.
    """

    def count_transitions(batch: pa.RecordBatch) -> np.ndarray:
        labels = batch["is_random"].to_numpy(zero_copy_only=False)
        counts = np.zeros((2, _NUM_STATES, _NUM_STATES), np.int64)
        for label in (0, 1):
            states = _encode_states(
                " ".join(batch["text"].filter(labels == label).to_pylist())
            )
            np.add.at(counts[label], (states[:-1], states[1:]), 1)
        counts[:, 0, 0] = 0
        return counts

    labelled = samples.filter("is_random IS NOT NULL").select(
        text_or_empty().alias("text"), "is_random"
    )
    identifier_counts, random_counts = sum_batch_counts(
        labelled, count_transitions, (2, _NUM_STATES, _NUM_STATES)
    )
    return SecretModel(
        np.log2(
            _transition_probabilities(random_counts, backoff)
            / _transition_probabilities(identifier_counts, backoff)
        )
        * (identifier_counts.any() and random_counts.any())
    )


def find_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Return doc_id and the detected spans (kind, start, end) for each row, sorted by start and then `KINDS` order.

    Offsets are in code points, end exclusive. Each pattern's matches are leftmost and non-overlapping. The model adds
    spans of kind "random" unless the patterns already cover them. Null and empty texts have no spans. Duplicate rows
    are preserved, other columns are ignored, and empty input returns an empty result.
    """
    return docs.select(
        "doc_id",
        make_text_udf(model.spans, _SPANS_SCHEMA)(text_or_empty()).alias("spans"),
    )


def redact_secrets(
    docs: DataFrame, model: SecretModel, placeholder: str = "[SECRET]"
) -> DataFrame:
    """Replace secrets in the text column with `placeholder`, merging overlapping spans.

    All rows and columns are preserved. Null texts stay null.
    """

    def redact(text: str) -> str | None:
        parts, position = [], 0
        for _, start, end in model.spans(text):
            if start >= position:
                parts.append(text[position:start])
            position = max(position, end)
        return placeholder.join([*parts, text[position:]]) if parts else None

    return docs.withColumn(
        "text", F.coalesce(make_text_udf(redact, "string")(text_or_empty()), "text")
    )
