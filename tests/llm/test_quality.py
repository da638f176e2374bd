import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    generate_prose,
)
from weekloom.llm import queries
from weekloom.llm.quality import clean_lines

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def reference_metrics(doc_id, text):
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_each_rule_removes_matching_lines_and_keeps_prose(spark):
    lines = [
        ("Home | News | About us", "navigation"),
        (generate_prose(1, 80), None),
        ("", None),
        ("Read more", "navigation"),
        ("Weiterlesen »", "navigation"),
        ("Tous droits réservés.", "boilerplate"),
        ("This site uses cookies.", "boilerplate"),
        ("$$$ cheap ### pills ***.", "symbols"),
        ("BUY!! NOW!! TODAY!!", "exclamations"),
        ("Buy Buy Buy Buy this this this now. now. now.", "stutter"),
        ("It was very very very good.", None),
        ("words without an end", "unpunctuated"),
        ("Really?", None),
        ("Really?", "duplicate"),
        (f'{generate_prose(2, 70)} She said "either a | b."', None),
    ]
    result = clean_lines(
        make_documents_df(spark, [(1, "\n".join(line for line, _ in lines))])
    ).first()
    assert [tuple(line) for line in result.removed_lines] == [
        (i, rule) for i, (_, rule) in enumerate(lines) if rule
    ]
    assert (
        result.text == "\n".join(line for line, rule in lines if not rule)
        and result.kept
    )


def test_drops_document_only_above_loss_threshold(spark):
    sixty_chars = " ".join(f"{number}." for number in range(10, 30))
    docs_df = make_documents_df(
        spark,
        [(n_symbols, f"{sixty_chars}\n{'#' * n_symbols}") for n_symbols in (40, 41)],
    )
    assert collect_multiset(clean_lines(docs_df), "doc_id", "base_failed", "kept") == {
        (40, False, True): 1,
        (41, False, False): 1,
    }


def test_kept_flag_for_documents_with_mixed_quality_lines(spark):
    def count_non_whitespace_chars(lines):
        return len("".join("".join(lines).split()))

    rng = random.Random(1)
    rows = []
    expected = Counter()
    bad_lines = [
        "Home | News | Shop",
        "All rights reserved.",
        "### $$$ ***",
        "WOW!! YES!!",
        "no end in sight",
    ]
    for doc_id in range(200):
        good_lines = [
            generate_prose(rng.random(), rng.randint(5, 25))
            for _ in range(rng.randint(1, 3))
        ]
        lines = good_lines + rng.choices(bad_lines, k=rng.randint(0, 20))
        rows.append((doc_id, "\n".join(rng.sample(lines, len(lines)))))
        expected[
            doc_id,
            not reference_metrics(*rows[-1])[-1]
            and 10 * count_non_whitespace_chars(good_lines)
            >= 6 * count_non_whitespace_chars(lines),
        ] += 1
    assert (
        collect_multiset(clean_lines(make_documents_df(spark, rows)), "doc_id", "kept")
        == expected
    )
    assert 40 < sum(kept for _, kept in expected) < 160


def test_sample_documents_match_reference_metrics_and_labels(
    spark, sample_dir, sample_documents
):
    result_df = queries.line_quality(spark, sample_dir)
    assert collect_multiset(result_df, *BASE_COLUMNS) == Counter(
        reference_metrics(doc["doc_id"], doc["text"]) for doc in sample_documents
    )
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    good_rows, bad_rows = (
        [rows_by_id[label["doc_id"]] for label in labels if label["quality"] == quality]
        for quality in (1, 0)
    )
    assert np.mean([row.kept for row in good_rows if not row.base_failed]) > 0.98
    assert np.mean([row.kept for row in bad_rows]) < 0.05


def test_edge_case_rows_and_empty_input(odd_documents, no_documents):
    assert collect_multiset(clean_lines(odd_documents), *BASE_COLUMNS) == Counter(
        reference_metrics(*row) for row in EDGE_CASE_ROWS
    )
    assert clean_lines(odd_documents).filter("base_failed AND kept").isEmpty()
    assert clean_lines(no_documents).collect() == []


def test_keeps_prose_and_removes_menus_in_unsegmented_scripts(spark):
    # These lines are synthetic test data.
    lines = [
        "วันนี้อากาศดีมาก เราจึงออกไปเดินเล่นที่สวน",
        "条件概率P(A|B)表示在事件乙已经发生的情况下事件甲发生的可能性。",
        "首页|新闻|体育|联系我们",
        "หน้าแรก",
    ]
    (row,) = clean_lines(make_documents_df(spark, [(1, "\n".join(lines))])).collect()
    assert [tuple(removed) for removed in row.removed_lines] == [
        (2, "navigation"),
        (3, "unpunctuated"),
    ]
