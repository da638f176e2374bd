"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of (spark, docs, sf_dir). All stages except the last preserve their input columns,
including extra ones. Every stage handles null values, duplicate rows and empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekloom.llm.batches import configure_arrow_batch_size
from weekloom.llm.decontamination import drop_contaminated
from weekloom.llm.encoding import vocabulary_path
from weekloom.llm.language import filter_by_language_score, train_language_model
from weekloom.llm.near_duplicates import drop_near_duplicates
from weekloom.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from weekloom.llm.queries import (
    PACKING_VOCABULARY,
    read_corpus_table,
    build_packing_manifest,
)
from weekloom.llm.secret_scan import (
    generate_labelled_samples,
    redact_secrets,
    train_secret_model,
)
from weekloom.sources.scratch import materialize, materialize_and_cleanup, scratch_scope
from weekloom.sources.tables import overwrite_table


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written mainly in one of the labelled languages. Null and empty texts are dropped."""
    configure_arrow_batch_size(spark)
    return filter_by_language_score(docs, train_language_model(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest doc_id in each near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute n_chars if present. No documents are dropped."""
    redacted_df = redact_secrets(
        docs, train_secret_model(generate_labelled_samples(docs))
    )
    return (
        redacted_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted_df
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return each piece with its position in a training sequence."""
    return build_packing_manifest(docs)


STAGES = [
    ("language_id", language_id),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("secret_scan", secret_scan),
    ("packing", packing),
]


def _run_stages(num_stages: int, spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the first `num_stages` stages, materializing each result to shared storage until the next one completes."""
    if not num_stages:
        return read_corpus_table(spark, sf_dir, "documents")
    _, stage = STAGES[num_stages - 1]
    return materialize_and_cleanup(
        spark, lambda: stage(spark, _run_stages(num_stages - 1, spark, sf_dir), sf_dir)
    )


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table and return the packing manifest. Use `publish` to also save the data."""
    return _run_stages(len(STAGES), spark, sf_dir)


@scratch_scope()
def publish(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Run the pipeline, write three training tables under `output` and return the ``sequences`` table.

    ``documents`` holds the cleaned documents, ``sequences`` the padded token id sequences, and ``pieces`` the
    position of each document within those sequences. Load them with `read_table`.
    """
    docs = overwrite_table(
        _run_stages(len(STAGES) - 1, spark, sf_dir), f"{output}/documents"
    )
    pieces_df = materialize(
        pack_pieces(chunk_documents(docs, vocabulary_path(PACKING_VOCABULARY)))
    )
    overwrite_table(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"),
        f"{output}/pieces",
    )
    return overwrite_table(assemble_sequences(pieces_df), f"{output}/sequences")
