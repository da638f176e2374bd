"""ABC classification of series by their share of the product group's yearly volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekloom.functions.weeks import iso_year
from weekloom.operators.gaps import drop_week53
from weekloom.operators.joins import join_summary, null_safe_join
from weekloom.operators.partitioning import with_running_sums
from weekloom.schema import SERIES_KEY
from weekloom.sources.scratch import materialize

_PEER_GROUP_KEYS = ("product_seg2", "iso_year")


def abc_classes(
    sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Compute each series' yearly volume, rank, share, cumulative_share and ABC class within its product group.

    A series is class A if higher-volume series account for less than `a_percent` of the total positive volume, B if
    less than `b_percent`, and C otherwise. Tied volumes get the same metrics. A non-positive volume is class C with
    null shares. Product groups can be arbitrarily large, so running sums over distinct volumes use range partitions.
    """
    by_series_year = drop_week53(sales).groupBy(
        *SERIES_KEY, iso_year("yearweek").alias("iso_year")
    )
    volumes = materialize(by_series_year.agg(F.sum("qty").alias("volume")))
    ties = volumes.groupBy(*_PEER_GROUP_KEYS, "volume").agg(
        F.count("*").alias("ties"), F.expr("sum(greatest(volume, 0D)) held")
    )
    ranked = with_running_sums(
        ties,
        F.desc("volume"),
        _PEER_GROUP_KEYS,
        {"series_so_far": "ties", "held_so_far": "held"},
    )
    totals = volumes.groupBy(*_PEER_GROUP_KEYS).agg(
        F.expr("sum(greatest(volume, 0D)) AS total")
    )
    metrics = join_summary(ranked, totals, _PEER_GROUP_KEYS).selectExpr(
        *_PEER_GROUP_KEYS,
        "volume",
        "series_so_far - ties + 1 AS volume_rank",
        "IF(volume > 0, volume / total, NULL) AS share",
        "IF(volume > 0, held_so_far / total, NULL) AS cumulative_share",
        f"""CASE WHEN volume <= 0 THEN 'C'
                 WHEN 100 * (held_so_far - held) < {a_percent:d} * total THEN 'A'
                 WHEN 100 * (held_so_far - held) < {b_percent:d} * total THEN 'B'
                 ELSE 'C' END AS abc_class""",
    )
    return null_safe_join(volumes, metrics, (*_PEER_GROUP_KEYS, "volume"))
