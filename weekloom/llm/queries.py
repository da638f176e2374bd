"""Queries that run the corpus operators with production settings, each taking (spark, data_dir).

The ``documents``, ``pages``, ``benchmark`` and ``embeddings`` tables are read from ``<data_dir>/<name>.parquet``.
Large outputs are reported as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekloom.llm.batches import configure_arrow_batch_size
from weekloom.llm.class_lm import score_documents, train_class_model
from weekloom.llm.curriculum import (
    compute_document_sizes,
    plan_samples,
    assign_schedules_round_robin,
    compute_source_targets,
    summarize_document_usage,
)
from weekloom.llm.decontamination import flag_contaminated
from weekloom.llm.documents import is_held_out
from weekloom.llm.encoding import vocabulary_path
from weekloom.llm.language import identify_languages, train_language_model
from weekloom.llm.main_text import extract_main_text
from weekloom.llm.near_duplicates import find_near_duplicate_groups
from weekloom.llm.packing import chunk_documents, pack_pieces
from weekloom.llm.passages import find_shared_passages, with_passage_word_count
from weekloom.llm.quality import clean_lines
from weekloom.llm.repeats import remove_repeats
from weekloom.llm.secret_scan import (
    PATTERN_KINDS,
    find_secrets,
    generate_labelled_samples,
    train_secret_model,
)
from weekloom.llm.token_counts import count_tokens
from weekloom.llm.whitening import Grid, fit_whitening, identity_error, whiten

COUNTING_VOCABULARY = "byte_bpe_50k.json"
PACKING_VOCABULARY = "word_bpe_49k.json"
TOKEN_LIMIT = 512
# Source weights start equal and shift during training so that they average 3, 1 and 2.
MIXING_SCHEDULES = ((2, 3.25, 3.5), (2, 0.75, 0.5), (2, 2, 2))
EMBEDDING_GRID = Grid(scale=64, zero_point=1_000_000)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table. Repartition single-file input, which may be one row group that only one task can read."""
    configure_arrow_batch_size(spark)
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return (
        df.repartition(spark.sparkContext.defaultParallelism)
        if len(df.inputFiles()) == 1
        else df
    )


def _with_holdout_flag(df: DataFrame, n_folds: int) -> DataFrame:
    return df.select("doc_id", is_held_out(n_folds).alias("held_out"), *df.columns[1:])


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language and language spans with a model trained on 80% of the documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return _with_holdout_flag(
        identify_languages(docs, train_language_model(docs.filter(~is_held_out(5)))), 5
    )


def class_lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's probability and perplexity with a model trained on 90% of the documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return _with_holdout_flag(
        score_documents(docs, train_class_model(docs.filter(~is_held_out(10)))), 10
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, reporting the match count and similarity."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return flag_contaminated(
        read_corpus_table(spark, data_dir, "documents"), benchmark
    ).drop("matches")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, filter flags, and removed line and character counts."""
    cleaned = clean_lines(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.withColumn(
        "n_removed_lines", F.size("removed_lines").cast("long")
    ).drop("removed_lines", "text")


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings and return per-document statistics plus the remainder's digest and valid UTF-8 text.

    has_repeated_passage flags documents that share more than 50 consecutive words with another document, even if
    the passage has too few bytes to be removed.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    removed_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    passages = find_shared_passages(docs, min_words=51)
    return with_passage_word_count(remove_repeats(docs), passages).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        (F.col("n_passage_words") > 0).alias("has_repeated_passage"),
        "n_passage_words",
        (F.size("spans") > 0).alias("is_cut"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("kept_text"),
    )


def _format_spans(spans: Column) -> Column:
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(entries, ",")


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans as kind:start:end, with counts and a digest of the pattern-based matches."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_secrets(
        docs, train_secret_model(generate_labelled_samples(docs))
    ).select(
        "doc_id",
        *[
            F.size(_filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        F.sha2(_format_spans(_filter_spans_by_kind(*PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("spans")).alias("spans"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed `TOKEN_LIMIT`."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        vocabulary_path(COUNTING_VOCABULARY),
    )
    over_limit = (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each document chunk's position in the packed sequences and the CRC-32 of its token IDs."""
    chunks = chunk_documents(docs, vocabulary_path(PACKING_VOCABULARY))
    return pack_pieces(
        chunks.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `build_packing_manifest` on all documents."""
    return build_packing_manifest(read_corpus_table(spark, data_dir, "documents"))


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and placement in a mix of 150% of the corpus, capped at two epochs."""
    sizes = compute_document_sizes(read_corpus_table(spark, data_dir, "documents"))
    targets = compute_source_targets(
        sizes,
        assign_schedules_round_robin(sizes, MIXING_SCHEDULES),
        share=1.5,
        max_epochs=2,
    )
    return summarize_document_usage(sizes, targets, plan_samples(sizes, targets))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 32 whitened components per valid vector, with explained variance ratios and the fit error.

    deviation is n ** 2 times the quantized vector's squared distance from the mean. It is exact, or null if it
    overflows a long.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    model = fit_whitening(embeddings, components=32, grid=EMBEDDING_GRID)
    whitened = whiten(embeddings, model)
    n = F.lit(model.count).cast("long")
    means, remainders = (
        F.lit(list(part))
        for part in zip(*[divmod(total, model.count or 1) for total in model.sums])
    )
    scaled_diffs = F.transform(
        "point",
        lambda x, i: F.try_subtract(F.try_multiply(n, x - means[i]), remainders[i]),
    )
    deviation = F.aggregate(
        scaled_diffs,
        F.lit(0).cast("long"),
        lambda acc, x: F.try_add(acc, F.try_multiply(x, x)),
    )
    exploded = whitened.withColumn("deviation", deviation).select(
        "vec_id", "deviation", F.posexplode("whitened")
    )
    return exploded.select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.lit(model.explained.tolist())
        .cast("array<double>")[F.col("pos")]
        .alias("explained"),
        F.lit(identity_error(whitened, model)).alias("identity_error"),
    )
