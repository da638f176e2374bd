import math
import random
from collections import Counter
from operator import ne

import pytest
import regex
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    generate_prose,
)
from weekloom.llm import decontamination, queries
from weekloom.llm.decontamination import (
    MatchConfig,
    find_benchmark_matches,
    drop_contaminated,
    flag_contaminated,
)


def words_of(text):
    return regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())


def get_shingles(words, item_words):
    size = min(len(item_words), 2 if len(item_words) < 20 else 3)
    return {
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    }


def reference_fingerprint(words, config):
    bits = []
    for block in range(config.blocks):
        seeds = {word: xxh64_intdigest(word.encode(), 42) for word in words}
        hashes = {
            word: xxh64_intdigest(block.to_bytes(4, "little"), seed)
            for word, seed in seeds.items()
        }
        for bit in range(config.block_bits):
            votes = [
                min(len(word.encode()), 4) * (1 if value >> bit & 1 else -1)
                for word, value in hashes.items()
            ]
            bits.append(sum(votes) > 0)
    return bits


def brute_force_matches(docs, items, config):
    item_freq = Counter(
        shingle
        for _, text in items
        for shingle in get_shingles(words_of(text), words_of(text))
    )
    for item_id, item_text in items:
        item_words = words_of(item_text)
        weights = {
            shingle: int(1e6 / (1 + math.log(item_freq[shingle])))
            for shingle in get_shingles(item_words, item_words)
        }
        for doc_id, text in docs:
            words, matches = words_of(text), []
            for start in range(len(words)):
                window = words[start : start + len(item_words)]
                similarity = sum(
                    weights.get(shingle, 0)
                    for shingle in get_shingles(window, item_words)
                ) / sum(weights.values())
                if similarity >= config.min_similarity:
                    if (
                        sum(
                            map(
                                ne,
                                reference_fingerprint(window, config),
                                reference_fingerprint(item_words, config),
                            )
                        )
                        <= config.radius
                    ):
                        matches.append((similarity, -start))
            if matches:
                yield doc_id, item_id, -max(matches)[1], max(matches)[0]


def make_benchmark_df(spark, items):
    return spark.createDataFrame(
        [(*item, "extra") for item in items], "item_id long, text string, words string"
    )


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(min_similarity=0.5, radius=7, blocks=4)]
)
def test_matches_agree_with_brute_force(spark, matching):
    rng = random.Random(3)
    template = "which of the following is the right answer to"
    items = [
        (
            item_id,
            f"{template * (item_id % 2)} {generate_prose(100 + item_id, 5 + 9 * (item_id // 2))}",
        )
        for item_id in range(16)
    ]
    docs = []
    for doc_id in range(64):
        injected_words = items[doc_id % 16][1].upper().split()
        for _ in range(doc_id // 16):
            pos = rng.randrange(len(injected_words))
            injected_words[pos : pos + rng.randint(0, 1)] = ["other"] * rng.randint(
                0, 1
            )
        docs.append(
            (
                doc_id,
                " ".join(
                    [
                        generate_prose(doc_id, rng.choice((0, 30))),
                        *injected_words,
                        generate_prose(-doc_id, doc_id % 3 * 9),
                    ]
                ),
            )
        )
    expected = Counter(brute_force_matches(docs, items, matching))
    matches_df = find_benchmark_matches(
        make_documents_df(spark, docs), make_benchmark_df(spark, items), matching
    )
    assert (
        collect_multiset(matches_df, "doc_id", "item_id", "start", "similarity")
        == expected
    )
    assert 16 < len(expected) and any(match[3] < 1 for match in expected)


def test_flags_sample_documents_containing_benchmark_items(
    spark, sample_dir, sample_documents
):
    items = [
        " ".join(words_of(row.text))
        for row in spark.read.parquet(f"{sample_dir}/benchmark.parquet").collect()
    ]
    texts = {doc["doc_id"]: " ".join(words_of(doc["text"])) for doc in sample_documents}
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    actual = queries.benchmark_contamination(spark, sample_dir).collect()
    assert {row.doc_id: row.contaminated for row in actual} == expected and any(
        expected.values()
    )


def test_items_of_one_to_four_words_require_exact_match(spark):
    items = [
        (1, "Quokka?"),
        (2, "define entropy"),
        (3, "who wrote Hamlet"),
        (4, "What is the time?"),
        (5, "?!"),
    ]
    docs = [
        (
            item_id,
            f"{generate_prose(item_id, item_id % 2 * 30)} {text.upper()} {generate_prose(0, item_id // 3 * 9)}",
        )
        for item_id, text in items
    ]
    docs.append((6, "quokkas define no entropy, Hamlet wrote who what is the date"))
    matches_df = find_benchmark_matches(
        make_documents_df(spark, docs), make_benchmark_df(spark, items)
    )
    assert collect_multiset(matches_df, "doc_id", "item_id", "length") == {
        (item_id, item_id, item_id): 1 for item_id in range(1, 5)
    }


def test_detects_sample_items_with_one_word_substituted_inserted_or_deleted(
    spark, sample_dir
):
    rng = random.Random(5)
    benchmark_df = spark.read.parquet(f"{sample_dir}/benchmark.parquet")
    texts = [row.text for row in benchmark_df.collect()] * 5
    docs = []
    for edit_type, (num_removed, added_words) in enumerate(
        [(1, ["different"]), (0, ["different"]), (1, [])]
    ):
        for words in map(words_of, texts):
            pos = rng.randrange(2, len(words) - 2)
            words[pos : pos + num_removed] = added_words
            docs.append(
                (
                    edit_type,
                    " ".join(
                        [
                            generate_prose(len(docs), 20),
                            *words,
                            generate_prose(-len(docs), 20),
                        ]
                    ),
                )
            )
    flagged_counts = collect_multiset(
        flag_contaminated(make_documents_df(spark, docs), benchmark_df).filter(
            "contaminated"
        ),
        "doc_id",
    )
    assert all(
        flagged_counts[edit_type,] >= 0.95 * len(texts) for edit_type in range(3)
    )


def test_index_returns_few_false_positive_candidates(spark, sample_documents):
    passages = {
        " ".join(words_of(doc["text"])[100:130])
        for doc in sample_documents
        if len(doc["text"]) > 2000
    }
    items_df = decontamination._build_weighted_items(
        make_benchmark_df(spark, list(enumerate(passages))), MatchConfig()
    )
    windows_df = items_df.selectExpr("item AS digest", "length", "fingerprint")
    false_positives_df = decontamination._find_candidate_pairs(
        windows_df, items_df, MatchConfig()
    ).filter("digest <> item")
    assert (
        len(passages) > 200 and false_positives_df.count() < 0.05 * len(passages) ** 2
    )


def test_matches_embedded_items_in_scripts_without_spaces(spark):
    # The questions and their surrounding text are synthetic test data.
    items = [
        (1, "哪一条河最长，它流经哪些城市？"),
        (2, "コーヒーはどこでつくられますか"),
        (3, "แมวของเราชอบกินอะไร"),
        (4, "用Python3写サーバーAPI"),
    ]
    docs = [(item_id, f"请看这里{text}然后回答") for item_id, text in items] + [
        (5, items[0][1]),
        (6, "哪一条路最短"),
    ]
    matches_df = find_benchmark_matches(
        make_documents_df(spark, docs), make_benchmark_df(spark, items)
    )
    expected = [
        (1, 1, 4, 13, 1.0),
        (2, 2, 4, 15, 1.0),
        (3, 3, 4, 18, 1.0),
        (4, 4, 4, 8, 1.0),
        (5, 1, 0, 13, 1.0),
    ]
    assert collect_multiset(
        matches_df, "doc_id", "item_id", "start", "length", "similarity"
    ) == Counter(expected)


def test_edge_case_rows_and_items(spark, odd_documents):
    last_words = " ".join(EDGE_CASE_ROWS[12][1].split()[-20:])
    items = [
        (None, generate_prose(3, 30)),
        (1, generate_prose(1, 30)),
        (2, generate_prose(1, 30)),
        (3, None),
        (4, "One"),
        (5, last_words),
    ]
    flagged = flag_contaminated(
        odd_documents, make_benchmark_df(spark, items)
    ).collect()
    assert len(flagged) == len(EDGE_CASE_ROWS)
    actual = Counter(
        (row.doc_id, match.item_id) for row in flagged for match in row.matches
    )
    assert actual == {(7, 1): 2, (-8, 1): 1, (None, None): 1, (4, 4): 1, (2**62, 5): 1}
    clean_df = drop_contaminated(odd_documents, make_benchmark_df(spark, items))
    assert (
        clean_df.columns == odd_documents.columns
        and clean_df.count() == len(EDGE_CASE_ROWS) - 6
    )


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_skewed_item_with_saturated_filter(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_FILTER_BLOCKS", 2)
    monkeypatch.setattr(decontamination, "_BROADCAST_ROWS", -1)
    items = [(item_id, generate_prose(1000 + item_id, 25)) for item_id in range(4)]
    docs = [
        (
            doc_id,
            f"{generate_prose(doc_id, doc_id % 40)} {items[0][1] * (doc_id % 3 == 0)}",
        )
        for doc_id in range(300)
    ]
    expected = Counter(brute_force_matches(docs, items, MatchConfig()))
    matches_df = find_benchmark_matches(
        make_documents_df(spark, docs), make_benchmark_df(spark, items)
    )
    assert (
        collect_multiset(matches_df, "doc_id", "item_id", "start", "similarity")
        == expected
        and len(expected) == 100
    )


def test_empty_tables(spark, odd_documents, no_documents):
    assert (
        flag_contaminated(
            no_documents, make_benchmark_df(spark, [(1, generate_prose(1, 30))])
        ).collect()
        == []
    )
    assert collect_multiset(
        flag_contaminated(odd_documents, make_benchmark_df(spark, [])), "contaminated"
    ) == {(False,): len(EDGE_CASE_ROWS)}
