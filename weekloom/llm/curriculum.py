"""Mixing sources to target weights that change over the course of training.

A *schedule* lists a source's weights at evenly spaced times from the start of training (0) to its end (1), with
straight lines in between. Its integral decides how many words the source supplies. Its running integral is the
source's cumulative demand, and inverting that at the words drawn so far gives each document the time at which it is
due. Sorting by that time makes the mix follow the schedules in every stretch of training.

Only ids and sizes are shuffled until the texts are fetched. Sums over sources and over a source's documents run
across range partitions, so neither a very large source nor very many of them meet in one task or on the driver.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekloom.functions.numbers import array_sum, is_finite
from weekloom.llm.documents import DOCUMENT_KEY, WORD_PATTERN, text_hash, text_or_empty
from weekloom.operators.joins import null_safe_join, join_salted
from weekloom.operators.partitioning import with_row_number, with_running_sums
from weekloom.sources.scratch import materialize


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, text_hash, source, size in words, and a number `row` that tells repeated rows apart.

    Words lie between ASCII white space, and a null text has none. Other columns are ignored.
    """
    size = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    sizes = docs.select("doc_id", text_hash(), F.col("source").cast("string"), size)
    return materialize(sizes.withColumn("row", F.monotonically_increasing_id()))


def assign_schedules_round_robin(
    sizes: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Deal `schedules` out in turn to the sources, in code point order with the null source last."""
    sources = materialize(
        sizes.select("source", F.isnull("source").alias("is_null")).distinct()
    )
    choices = F.array(
        *[F.lit([float(weight) for weight in schedule]) for schedule in schedules]
    )
    turn = ((F.col("number") - 1) % len(schedules)).cast("int")
    return with_row_number(sources, ["is_null", "source"], "number").select(
        "source", choices[turn].alias("schedule")
    )


def _validate_schedules(schedules: DataFrame) -> DataFrame:
    """The schedules with two weights at least: a single one holds from start to end."""
    schedules = materialize(
        schedules.select(
            F.col("source").cast("string"), F.col("schedule").cast("array<double>")
        )
    )
    is_usable = (F.size("schedule") > 0) & F.forall(
        "schedule", lambda weight: (weight >= 0) & is_finite(weight)
    )
    is_faulty = (F.count("*") > 1) | (F.count_if(is_usable) == 0)
    fault = (
        schedules.groupBy("source")
        .agg(is_faulty.alias("is_faulty"))
        .filter("is_faulty")
        .first()
    )
    if fault:
        raise ValueError(
            f"the source {fault.source!r} needs exactly one schedule, of finite weights from 0 up"
        )
    constant = F.concat("schedule", "schedule")
    return schedules.withColumn(
        "schedule",
        F.when(F.size("schedule") == 1, constant).otherwise(F.col("schedule")),
    )


def _segment_areas(schedule: Column) -> Column:
    """The area under each straight piece of a schedule, taking the piece's duration as 1."""
    later = F.slice(schedule, 2, F.size(schedule))
    return F.transform(later, lambda weight, piece: (schedule[piece] + weight) / 2)


def compute_source_targets(
    sizes: DataFrame, schedules: DataFrame, share: float = 1.0, max_epochs: float = 1.0
) -> DataFrame:
    """Per source of `document_sizes`: source_size, schedule, its integral `weight`, and the `target` in words.

    `schedules` holds source and schedule; null is a source like any other, and one without a schedule supplies nothing.
    The sources divide `share` times all sizes among them by weight. No target exceeds `max_epochs` times its source's
    size: the excess goes to the others by weight, and if all reach their limit the mix is smaller than asked for.
    """
    if not (0 <= share < float("inf") and 0 < max_epochs < float("inf")):
        raise ValueError(
            "the share must be 0 or more and the number of epochs more than 0"
        )
    schedule = F.col("schedule")
    sources = materialize(
        null_safe_join(
            sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
            _validate_schedules(schedules),
            ["source"],
        )
        .withColumn("schedule", F.coalesce(schedule, F.lit([0.0, 0.0])))
        .withColumn(
            "weight", array_sum(_segment_areas(schedule)) / (F.size(schedule) - 1)
        )
    )
    total, supply = (
        sources.selectExpr("sum(source_size)", "sum(IF(weight > 0, source_size, 0))")
        .fillna(0)
        .first()
    )
    # Suppose that a source and all that last longer stay below their limits, and the others reach them. That fixes
    # the words per unit of weight. A wrong supposition gives too few, so the greatest outcome is the true one.
    endurance = F.struct(F.col("source_size") / F.col("weight"), "source").desc()
    lasting = with_running_sums(
        sources.filter("weight > 0"),
        endurance,
        [],
        {"sizes": "source_size", "weights": "weight"},
    )
    outcome = (share * total - float(max_epochs) * (supply - F.col("sizes"))) / F.col(
        "weights"
    )
    per_weight = lasting.agg(F.max(outcome)).first()[0] or 0.0
    return sources.withColumn(
        "target",
        F.least(per_weight * F.col("weight"), float(max_epochs) * F.col("source_size")),
    )


def schedule_cdf(schedule: Column, time: Column) -> Column:
    """The share of a schedule's integral that is reached at a time from 0 to 1; null if all its weights are 0."""

    def area_so_far(last: Column, piece: Column) -> Column:
        passed = F.least(
            F.greatest(time * (F.size(schedule) - 1) - piece, F.lit(0.0)), F.lit(1.0)
        )
        return passed * (schedule[piece] + (last - schedule[piece]) * passed / 2)

    so_far = F.transform(F.slice(schedule, 2, F.size(schedule)), area_so_far)
    return F.try_divide(array_sum(so_far), array_sum(_segment_areas(schedule)))


def schedule_inverse_cdf(schedule: Column, met: Column) -> Column:
    """The time from 0 to 1 at which the share `met`, above 0 and at most 1, of a schedule's integral is reached."""

    def spend(left: Column, area: Column) -> Column:
        """Pass over whole pieces until one covers what is left of the demand."""
        is_inside = (
            left["is_found"]
            | (left["demand"] <= area)
            | (left["piece"] == F.size(schedule) - 2)
        )
        passed = left.withField("demand", left["demand"] - area).withField(
            "piece", left["piece"] + 1
        )
        return F.when(is_inside, left.withField("is_found", F.lit(True))).otherwise(
            passed
        )

    def solve(left: Column) -> Column:
        """The root of a quadratic, in the form that also holds for a constant weight."""
        piece, demand = left["piece"], left["demand"]
        first = schedule[piece]
        rise = schedule[piece + 1] - schedule[piece]
        reached = F.sqrt(F.greatest(first * first + 2 * rise * demand, F.lit(0.0)))
        return (
            piece + F.least(F.try_divide(2 * demand, first + reached), F.lit(1.0))
        ) / (F.size(schedule) - 1)

    demand = (met * array_sum(_segment_areas(schedule))).alias("demand")
    return F.aggregate(
        _segment_areas(schedule),
        F.struct(demand, F.lit(0).alias("piece"), F.lit(False).alias("is_found")),
        spend,
        solve,
    )


def _join_source_targets(
    rows: DataFrame, targets: DataFrame, *columns: str
) -> DataFrame:
    # Inside a struct, null equals null.
    key = F.struct("source").alias("source_key")
    return join_salted(
        rows.select("*", key), targets.select(key, *columns), "source_key", ["row"]
    ).drop("source_key")


def plan_samples(sizes: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """One row per use of a document: its `document_sizes`, epoch, length, time and position.

    A source goes through its documents in a new random order in each epoch, until it has supplied its target, rounded
    to whole words. length is the document's size, except that each source's last draw stops at the target. time is
    when the middle of the draw is due, and position counts the words of all draws before it; draws due at the same time
    go by source. Documents without words are never drawn. The plan depends on the rows and the `seed` alone.
    """
    supplying = targets.withColumn("quota", F.round("target").cast("long")).filter(
        "quota > 0"
    )
    epochs = F.sequence(F.lit(0), F.expr("int((quota - 1) div source_size)"))
    offered = _join_source_targets(
        sizes.filter("size > 0"), supplying, "source_size", "quota", "schedule"
    )
    shuffled = F.struct(
        "epoch", F.xxhash64(F.lit(seed), "epoch", *DOCUMENT_KEY), *DOCUMENT_KEY, "row"
    )
    queued = with_running_sums(
        offered.withColumn("epoch", F.explode(epochs)),
        shuffled,
        ["source"],
        {"supplied": "size"},
    )
    timed = materialize(
        queued.withColumn("before", F.col("supplied") - F.col("size"))
        .filter("before < quota")
        .withColumn("length", F.expr("least(size, quota - before)"))
        .withColumn(
            "time",
            schedule_inverse_cdf(
                F.col("schedule"), F.expr("(before + length / 2) / quota")
            ),
        )
        .select(*sizes.columns, "epoch", "length", "time", "before")
    )
    placed = with_running_sums(
        timed, F.struct("time", "source", "before"), [], {"end": "length"}
    )
    return placed.withColumn("position", F.col("end") - F.col("length")).drop(
        "before", "end"
    )


def summarize_document_usage(
    sizes: DataFrame, targets: DataFrame, draws: DataFrame
) -> DataFrame:
    """Per document: doc_id, size, source_size, target, the words `taken` by all its draws, and their positions.

    Repeated rows and rows with a null id are documents of their own, and an empty table gives an empty result.
    """
    uses = draws.groupBy("row").agg(
        F.sum("length").alias("taken"), F.collect_list("position").alias("positions")
    )
    return _join_source_targets(
        sizes.join(uses, "row", "left"), targets, "source_size", "target"
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "coalesce(taken, 0) AS taken",
        "sort_array(coalesce(positions, array())) AS positions",
    )


def summarize_mix_by_phase(
    targets: DataFrame, draws: DataFrame, phases: int = 10
) -> DataFrame:
    """Per source and equal stretch of time, numbered from 0: the words `demanded` and `supplied`, and the last epoch.

    This shows before training where documents are too long for their schedule, and when a source starts to repeat.
    A draw counts wholly in the phase of its middle, so supply and demand differ by at most the source's longest
    document. last_epoch is null in a phase without draws. A source that supplies nothing has its rows too.
    """
    if phases < 1:
        raise ValueError("training has one phase at least")
    start, end = (
        schedule_cdf(F.col("schedule"), (F.col("phase") + edge) / phases)
        for edge in (0, 1)
    )
    demand = targets.withColumn(
        "phase", F.explode(F.sequence(F.lit(0), F.lit(phases - 1)))
    ).select(
        "source",
        "phase",
        F.coalesce(F.round("target") * (end - start), F.lit(0.0)).alias("demanded"),
    )
    phase = (
        F.least(F.floor(F.col("time") * phases), F.lit(phases - 1))
        .cast("int")
        .alias("phase")
    )
    supply = draws.groupBy("source", phase).agg(
        F.sum("length").alias("supplied"), F.max("epoch").alias("last_epoch")
    )
    return null_safe_join(demand, supply, ["source", "phase"]).fillna(0, ["supplied"])


def build_training_stream(docs: DataFrame, draws: DataFrame) -> DataFrame:
    """The training stream: position, time, source, epoch, doc_id, length and text, range-sorted by position.

    Written out, its files are in training order. The text of a draw that stops early ends with its last word.
    Texts are shuffled twice: once to merge repeated rows and meet their draws, and once into their place.
    """
    # Unless both keys have the very same type, the join converts one and shuffles its side again.
    key = (
        F.struct(*DOCUMENT_KEY)
        .cast(draws.select(*DOCUMENT_KEY).schema.toNullable())
        .alias("document")
    )
    texts = (
        docs.select("doc_id", text_hash(), text_or_empty().alias("text"))
        .select(key, "text")
        .dropDuplicates(["document"])
    )
    up_to_each_word = F.split("text", r"(?<=\S)(?=\s)")
    shortened = F.array_join(
        F.slice(up_to_each_word, 1, F.col("length").cast("int")), ""
    )
    text = (
        F.when(F.col("length") < F.col("size"), shortened)
        .otherwise(F.col("text"))
        .alias("text")
    )
    drawn = draws.select("*", key).join(texts, "document")
    return drawn.select(
        "position", "time", "source", "epoch", "doc_id", "length", text
    ).orderBy("position")
