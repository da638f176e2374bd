import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import get_executed_plan, make_df
from tests.llm.corpus import EDGE_CASE_ROWS, collect_multiset
from weekloom.llm import queries
from weekloom.llm.curriculum import (
    compute_document_sizes,
    summarize_mix_by_phase,
    build_training_stream,
    plan_samples,
    assign_schedules_round_robin,
    compute_source_targets,
    schedule_inverse_cdf,
    summarize_document_usage,
)


def reference_targets(sizes, weights, budget, max_epochs):
    """Compute targets iteratively: allocate by weight, cap sources at their epoch limit and redistribute the rest."""
    targets = dict.fromkeys(sizes, 0.0)
    uncapped = {source for source in sizes if weights.get(source)}
    while uncapped:
        remaining = budget - sum(
            target for source, target in targets.items() if source not in uncapped
        )
        targets |= {
            source: remaining * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        capped = {
            source: limit
            for source in uncapped
            if targets[source] > (limit := max_epochs * sizes[source])
        }
        if not capped:
            break
        targets |= capped
        uncapped -= capped.keys()
    return targets


def reference_cumulative_share(schedule, times):
    """Evaluate a schedule's CDF at `times` by numerical integration (midpoint rule)."""
    edges = np.linspace(0, 1, 120_001)
    weights = np.interp(
        (edges[1:] + edges[:-1]) / 2, np.linspace(0, 1, len(schedule)), schedule
    )
    return np.interp(times, edges, np.r_[0, np.cumsum(weights)] / weights.sum())


def make_corpus_df(spark, sources_and_sizes):
    rows = [
        (doc_id, "word\n" * size, source)
        for doc_id, (source, size) in enumerate(sources_and_sizes)
    ]
    return make_df(spark, "doc_id long, text string, source string", rows)


def make_schedules_df(spark, schedules):
    return make_df(spark, "source string, schedule array<double>", list(schedules))


@pytest.mark.parametrize(("share", "max_epochs"), [(0.3, 1), (1.5, 2), (4, 2.5)])
def test_targets_match_iterative_redistribution(spark, share, max_epochs):
    rng = random.Random(2)
    sizes = {None: 700, "empty": 0, "unscheduled": 90} | {
        f"s{n}": rng.randrange(3 ** (n % 8), 3000) for n in range(40)
    }
    weights = {
        source: rng.choice([0, 0.5, 1, 3, 20])
        for source in sizes
        if source != "unscheduled"
    } | {None: 1}
    schedules_df = make_schedules_df(
        spark, [(source, [0, weight, 2 * weight]) for source, weight in weights.items()]
    )
    targets_df = compute_source_targets(
        compute_document_sizes(make_corpus_df(spark, sizes.items())),
        schedules_df,
        share,
        max_epochs,
    )
    expected = reference_targets(
        sizes, weights, share * sum(sizes.values()), max_epochs
    )
    assert {row.source: row.target for row in targets_df.collect()} == pytest.approx(
        expected
    )


def test_schedule_inverse_cdf_inverts_reference_cdf(spark):
    schedules = [
        [1, 1],
        [0, 2],
        [2, 0],
        [0, 0, 5, 1],
        [3, 0, 0, 0, 3],
        [4, 1, 0, 0],
        [1, 1 + 1e-13],
    ]
    rows = [
        (schedule, fraction)
        for schedule in schedules
        for fraction in (1e-6, 0.1, 0.5, 0.77, 1.0)
    ]
    df = make_df(spark, "schedule array<double>, met double", rows)
    for schedule, fraction, time in df.withColumn(
        "time", schedule_inverse_cdf(df.schedule, df.met)
    ).collect():
        assert 0 < time <= 1 and reference_cumulative_share(
            schedule, time
        ) == pytest.approx(fraction, abs=1e-8)


def test_stream_follows_schedules_regardless_of_partitioning(
    spark, configure, tmp_path
):
    rng = random.Random(3)
    schedules = {"fading": [6, 0], "late": [0, 0, 4], None: [1]}
    docs = make_corpus_df(
        spark,
        [
            (rng.choice(["fading", "fading", "late", None]), rng.randint(1, 20))
            for _ in range(3000)
        ],
    )

    def build_plan(df):
        sizes_df = compute_document_sizes(df)
        targets_df = compute_source_targets(
            sizes_df,
            make_schedules_df(spark, schedules.items()),
            share=1.2,
            max_epochs=2,
        )
        return {
            row.source: round(row.target) for row in targets_df.collect()
        }, plan_samples(sizes_df, targets_df)

    columns = "doc_id", "epoch", "length", "position"
    baseline_plan = collect_multiset(build_plan(docs)[1], *columns)
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    quotas, samples_df = build_plan(docs.repartition(5))
    build_training_stream(docs, samples_df).write.parquet(f"{tmp_path}/mix")
    files = sorted(tmp_path.glob("mix/*.parquet"))
    stream = [row for file in files for row in pq.read_table(file).to_pylist()]
    assert (
        len(files) > 1
        and Counter(tuple(map(row.get, columns)) for row in stream) == baseline_plan
    )

    lengths = [len(row["text"].split()) for row in stream]
    assert [row["position"] for row in stream] == [0, *accumulate(lengths)][:-1]
    for source, schedule in schedules.items():
        actual_cumsum = np.cumsum(
            [row["length"] * (row["source"] == source) for row in stream]
        )
        expected_cumsum = quotas[source] * reference_cumulative_share(
            schedule, [row["time"] for row in stream]
        )
        assert (
            actual_cumsum[-1] == quotas[source]
            and np.abs(actual_cumsum - expected_cumsum).max() <= 10.01
        )
    fading_samples = [
        (row["epoch"], row["doc_id"]) for row in stream if row["source"] == "fading"
    ]
    epoch_orders = [
        [doc_id for epoch, doc_id in fading_samples if epoch == i] for i in (0, 1)
    ]
    assert [epoch for epoch, _ in fading_samples] == [0] * docs.filter(
        "source = 'fading'"
    ).count() + [1] * len(epoch_orders[1])
    assert (
        len(set(fading_samples)) == len(fading_samples)
        and epoch_orders[0][:20] != epoch_orders[1][:20]
    )


def test_shuffles_samples_once_and_texts_twice_without_broadcast(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = make_corpus_df(spark, [("a", 3), ("b", 5)])
    samples_df = compute_document_sizes(docs).selectExpr(
        "*", "0 AS epoch", "2L AS length", "0.5D AS time", "2 * doc_id AS position"
    )
    stream_df = build_training_stream(docs, samples_df)
    assert [row.text for row in stream_df.collect()] == [
        "word\nword"
    ] * 2 and get_executed_plan(stream_df).count("Exchange") == 3


def test_curriculum_mix_meets_targets_on_sample_data(
    spark, sample_dir, sample_documents
):
    docs = {
        doc["doc_id"]: (doc["source"], len(doc["text"].encode().split()))
        for doc in sample_documents
    }
    sizes = Counter()
    for source, size in docs.values():
        sizes[source] += size
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(sizes))}
    targets = reference_targets(sizes, weights, 1.5 * sizes.total(), 2)
    sampled_words = defaultdict(int)
    rows = queries.curriculum_mix(spark, sample_dir).collect()
    for row in rows:
        source, size = docs[row.doc_id]
        assert (row.size, row.source_size, row.target) == (
            size,
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert 0 <= row.taken <= 2 * size
        sampled_words[source] += row.taken
    assert len(rows) == len(docs) and sampled_words == pytest.approx(targets, abs=0.5)


def test_assigns_schedules_round_robin_in_code_point_order_with_nulls_last(spark):
    sizes_df = compute_document_sizes(
        make_corpus_df(
            spark, [(source, 1) for source in ("😀", None, "a", "\uffff", "B", "")]
        )
    )
    assignments = {
        row.source: row.schedule[0]
        for row in assign_schedules_round_robin(
            sizes_df, [[0], [1], [2], [3]]
        ).collect()
    }
    assert assignments == {"": 0, "B": 1, "a": 2, "\uffff": 3, "😀": 0, None: 1}


@pytest.mark.parametrize(
    "schedules", [[[1], [2]], [[1, -1]], [[float("nan")]], [[1, None]], [[]], [None]]
)
def test_rejects_invalid_schedules(spark, schedules):
    with pytest.raises(ValueError, match="'a' needs exactly one schedule"):
        compute_source_targets(
            compute_document_sizes(make_corpus_df(spark, [("a", 1)])),
            make_schedules_df(spark, [("a", schedule) for schedule in schedules]),
        )


@pytest.mark.parametrize("rows", [len(EDGE_CASE_ROWS), 0], ids=["odd rows", "no rows"])
def test_two_full_epochs_sample_every_row_twice(odd_documents, rows):
    docs = odd_documents.withColumns(
        {"source": F.col("lang"), "target": F.lit("extra")}
    ).limit(rows)
    sizes_df = compute_document_sizes(docs)
    targets_df = compute_source_targets(
        sizes_df,
        assign_schedules_round_robin(sizes_df, [[1, 2]]),
        share=2,
        max_epochs=2,
    )
    samples_df = plan_samples(sizes_df, targets_df)
    word_counts = [
        (doc_id, len((text or "").encode().split()))
        for doc_id, text in EDGE_CASE_ROWS[:rows]
    ]
    expected = Counter((doc_id, size, 2 * size) for doc_id, size in word_counts)
    assert (
        collect_multiset(
            summarize_document_usage(sizes_df, targets_df, samples_df),
            "doc_id",
            "size",
            "taken",
        )
        == expected
    )
    non_empty_rows = [
        row for row, (_, size) in zip(EDGE_CASE_ROWS, word_counts) if size
    ]
    assert collect_multiset(
        build_training_stream(docs, samples_df), "doc_id", "text"
    ) == Counter(non_empty_rows * 2)


def test_phase_totals_match_schedules_within_one_document(spark):
    rng = random.Random(5)
    schedules = {"fading": [6, 0], "late": [0, 0, 9], None: [1], "barred": [0]}
    sizes_df = compute_document_sizes(
        make_corpus_df(
            spark,
            [(rng.choice(list(schedules)), rng.randint(0, 20)) for _ in range(1200)],
        )
    )
    targets_df = compute_source_targets(
        sizes_df, make_schedules_df(spark, schedules.items()), share=1, max_epochs=2
    )
    report = (
        summarize_mix_by_phase(targets_df, plan_samples(sizes_df, targets_df), phases=7)
        .orderBy("phase")
        .collect()
    )
    for source, target in targets_df.select("source", "target").collect():
        rows = [row for row in report if row.source == source]
        shares = (
            np.diff(reference_cumulative_share(schedules[source], np.linspace(0, 1, 8)))
            if target
            else np.zeros(7)
        )
        assert [row.demanded for row in rows] == pytest.approx(
            round(target) * shares, abs=1e-3
        )
        assert sum(row.supplied for row in rows) == round(target)
        assert max(abs(row.supplied - row.demanded) for row in rows) <= 20
    late_source_epochs = [row.last_epoch for row in report if row.source == "late"]
    assert (
        late_source_epochs[:4] == [None, None, None, 0] and late_source_epochs[-1] == 1
    )
