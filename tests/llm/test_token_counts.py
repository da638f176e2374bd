import json
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, collect_multiset, make_documents_df
from weekloom.llm import encoding, queries
from weekloom.llm.encoding import Encoder, vocabulary_path
from weekloom.llm.token_counts import count_tokens

VOCABULARIES = [queries.COUNTING_VOCABULARY, queries.PACKING_VOCABULARY]
CHARACTERS = " \n\t.,'!<|1éß×я漢😀Σİ\u00a0\u0085\u2003\u3000\u180e\u0301\x1c\x00"
FRAGMENTS = [*CHARACTERS, "  ", "the", "Word", "'ll", "l", "s", "<|endoftext|>"]


def generate_edge_case_texts(n_texts, fragment_limit):
    rng = random.Random(9)
    return [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(fragment_limit)))
        for _ in range(n_texts)
    ]


def reference_token_counts(rows, vocabulary_name):
    tokenizer = Tokenizer.from_file(vocabulary_path(vocabulary_name))
    texts = [text or "" for _, text in rows]
    encodings = tokenizer.encode_batch(texts, add_special_tokens=False)
    return Counter(
        (row[0], len(text.encode()), len(ids))
        for row, text, ids in zip(rows, texts, encodings)
    )


@pytest.mark.parametrize("name", VOCABULARIES)
def test_cached_encoding_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(encoding, "_REMEMBERED_WORDS", 3000)
    encoder = Encoder(vocabulary_path(name))
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    for texts in (
        generate_edge_case_texts(4000, 25),
        generate_edge_case_texts(4000, 6),
        [""],
    ):
        actual = [
            np.frombuffer(ids, "<u4").tolist()
            for ids in encoder.encode(pa.array(texts)).to_pylist()
        ]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


@pytest.mark.parametrize("name", VOCABULARIES)
def test_chunked_token_counts_match_unchunked_counts(spark, name):
    rows = list(
        enumerate(
            [
                *generate_edge_case_texts(300, 400),
                "a" * 999 + " b" * 900,
                " " * 700 + "x",
                "<|endoftext|>" * 90,
            ]
        )
    )
    result_df = count_tokens(
        make_documents_df(spark, rows),
        vocabulary_path(name),
        chunk_chars=61,
        overlap_chars=45,
    )
    assert collect_multiset(
        result_df, "doc_id", "n_bytes", "n_tokens"
    ) == reference_token_counts(rows, name)
    assert result_df.filter("n_chunks > 5").count() > 50


def test_overlaps_widen_only_where_alignment_fails(spark):
    rows = [(1, "word " * 1200), (2, "x" * 300 + " word" * 1140)]
    result_df = count_tokens(
        make_documents_df(spark, rows),
        vocabulary_path(VOCABULARIES[0]),
        chunk_chars=100,
        overlap_chars=50,
    )
    assert set(collect_multiset(result_df, "doc_id", "n_chunks")) == {(1, 60), (2, 4)}


def test_rejects_vocabulary_without_safe_split_points(tmp_path):
    tokenizer_config = json.loads(
        Path(vocabulary_path(VOCABULARIES[0])).read_text(encoding="utf-8")
    )
    (tmp_path / "whole.json").write_text(
        json.dumps(tokenizer_config | {"pre_tokenizer": None})
    )
    with pytest.raises(ValueError, match="safe to cut"):
        Encoder(str(tmp_path / "whole.json"))


def test_sample_documents_match_reference(spark, sample_dir, sample_documents):
    expected = reference_token_counts(
        [(doc["doc_id"], doc["text"]) for doc in sample_documents], VOCABULARIES[0]
    )
    actual = collect_multiset(
        queries.token_counts(spark, sample_dir),
        "doc_id",
        "n_bytes",
        "n_tokens",
        "over_limit",
    )
    assert actual == Counter((*row, row[2] > 512) for row in expected)


def test_edge_case_rows_and_empty_input(odd_documents, no_documents):
    result_df = count_tokens(odd_documents, vocabulary_path(VOCABULARIES[0]))
    assert collect_multiset(
        result_df, "doc_id", "n_bytes", "n_tokens"
    ) == reference_token_counts(EDGE_CASE_ROWS, VOCABULARIES[0])
    assert count_tokens(no_documents, vocabulary_path(VOCABULARIES[0])).collect() == []
