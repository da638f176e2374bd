from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    generate_prose,
)
from weekloom.llm.encoding import vocabulary_path
from weekloom.llm.queries import PACKING_VOCABULARY
from weekloom.sources.scratch import materialize
from weekloom.sources.tables import read_table

BENCHMARK_ITEM = generate_prose(40, 30)


@pytest.fixture
def data_dir(spark, tmp_path):
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_cleaning_stage_filters_or_redacts_documents(spark, data_dir):
    rows = [
        (1, generate_prose(1, 900)),
        (2, "1234 5678"),
        (3, generate_prose(1, 900) + " kalo"),
        (
            4,
            f"{generate_prose(4, 50)} {BENCHMARK_ITEM.upper()} {generate_prose(5, 50)}",
        ),
        # Dummy password, used only for this test.
        (5, f"{generate_prose(6, 50)} password=hunter2!"),
    ]
    docs_df, doc_ids_by_stage = (
        make_documents_df(spark, rows).selectExpr(
            "*", "bigint(length(text)) AS n_chars"
        ),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, data_dir))
        assert result_df.dtypes == docs_df.dtypes
        docs_df = result_df
        doc_ids_by_stage.append(sorted(row.doc_id for row in docs_df.collect()))
    assert doc_ids_by_stage == [[1, 3, 4, 5], [1, 4, 5], [1, 5], [1, 5]]
    expected_texts = rows[0][1], f"{generate_prose(6, 50)} [SECRET]!"
    assert set(collect_multiset(docs_df, "text", "n_chars")) == {
        (text, len(text)) for text in expected_texts
    }


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd rows", "no rows"])
def test_pipeline_end_to_end(spark, data_dir, rows):
    make_documents_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    pieces = corpus_pipeline.run(spark, data_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(
        piece.doc_tokens for piece in pieces if piece.start == 0
    )
    packed_doc_ids = {piece.doc_id for piece in pieces}
    assert packed_doc_ids == {doc_id for doc_id, _ in rows} - {1, 2, 3, 11}


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[1:]])
def test_downstream_stages_handle_null_and_empty_texts_in_isolation(
    spark, data_dir, odd_documents, name
):
    result_df = dict(corpus_pipeline.STAGES)[name](spark, odd_documents, data_dir)
    if name == "packing":
        # The tokenizer drops whitespace, so whitespace-only text also encodes to just the EOS token.
        assert collect_multiset(result_df.filter("doc_tokens = 1"), "doc_id") == {
            (1,): 1,
            (2,): 1,
            (3,): 1,
            (None,): 1,
        }
    elif name == "near_dedup":
        row_counts = collect_multiset(result_df, "doc_id", "text")
        assert set(row_counts) <= set(EDGE_CASE_ROWS) and set(row_counts.values()) == {
            1
        }
        assert sum(not (text or "").strip() for _, text in row_counts) == 1
    else:
        assert collect_multiset(result_df, "doc_id", "text") == Counter(EDGE_CASE_ROWS)


def test_published_sequences_match_token_ids_of_cleaned_texts(
    spark, data_dir, tmp_path
):
    # Dummy password, used only for this test.
    rows = [
        (1, generate_prose(1, 900)),
        (2, f"{generate_prose(6, 50)} password=hunter2!"),
        (3, BENCHMARK_ITEM),
    ]
    make_documents_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    sequences = corpus_pipeline.publish(spark, data_dir, f"{tmp_path}/corpus").collect()
    tokens_by_sequence = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequences
    }
    tokens_by_doc = {}
    for piece in (
        read_table(spark, f"{tmp_path}/corpus/pieces").orderBy("start").collect()
    ):
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            tokens_by_sequence[piece.sequence_id][
                piece.offset : piece.offset + piece.length
            ]
        )
    tokenizer = Tokenizer.from_file(vocabulary_path(PACKING_VOCABULARY))
    published_docs = collect_multiset(
        read_table(spark, f"{tmp_path}/corpus/documents"), "doc_id", "text"
    )
    assert published_docs == Counter(
        [rows[0], (2, f"{generate_prose(6, 50)} [SECRET]!")]
    )
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in published_docs
    }
    # The tokenizer does not preserve case or whitespace, and it adds end-of-word markers.
    assert (
        tokenizer.decode(tokens_by_doc[2][:-1])
        .replace("</w>", "")
        .replace(" ", "")
        .endswith("[secret]!")
    )
