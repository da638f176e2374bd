"""Small synthetic corpora for tests."""

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """row word words count start end length fingerprint score spans text_hash document piece size found least
    sequence_id offset n_tokens kept""".split()


def generate_prose(
    seed, num_words, syllables=("ka", "lo", "mi", "ren", "tu", "vas", "é", "do", "shi")
):
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(
        word + "." * (i % 9 == 8 or i == num_words - 1) for i, word in enumerate(words)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "One"),
    (5, "TWO words"),
    (
        6,
        "ÉCOLE İstanbul ΣΑΣ \u017f K \u00a0no\u2003break\x1c \x00nul 😀 e\u0301 漢字かな",
    ),
    (7, generate_prose(1, 120)),
    (7, generate_prose(1, 120)),
    (7, generate_prose(2, 90)),
    (None, generate_prose(3, 100)),
    (None, None),
    (-8, generate_prose(1, 120) + "\n" + generate_prose(4, 5)),
    (2**62, generate_prose(5, 30_000)),
    (9, "la " * 4000),
    (10, "x" * 40_000),
    (11, "12345 67890 ?!"),
]


def make_documents_df(spark, rows, langs=None):
    """Create a three-partition DataFrame from (doc_id, text) rows, with extra columns to test name collisions."""
    table = pa.table(
        {
            "doc_id": pa.array([row[0] for row in rows], pa.int64()),
            "text": pa.array([row[1] for row in rows], pa.string()),
            "lang": pa.array(
                langs or [("xx", None)[i % 2] for i in range(len(rows))], pa.string()
            ),
        }
    )
    return (
        spark.createDataFrame(table)
        .withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})
        .repartition(3)
    )


def collect_multiset(df, *columns):
    return Counter(tuple(row) for row in df.select(*columns).collect())
