"""Small test corpora. All texts are synthetic."""

import random

from pyspark.sql import functions as F

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu".split()

# Names that collide with the operators' output or intermediate columns.
CLASHING_COLUMNS = (
    "score",
    "notes",
    "Notes_",
    "document",
    "row",
    "count",
    "kept",
    "fingerprint",
    "node",
    "line",
    "version",
    "toxic",
    "terms",
    "n_words",
    "license",
    "folder",
    "block",
    "shard",
    "a.b",
)


def random_text(seed, num_words, syllables=SYLLABLES):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def replace_random_words(text, seed, num_edits):
    """Return ``text`` after ``num_edits`` random word substitutions."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = random_text(rng.random(), 1)
    return " ".join(words)


LONG_TEXT = "\n".join(random_text(f"long {line}", 4000) for line in range(12))

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r\n"),
    (4, "x"),
    (5, "12 345 -- !!"),
    (6, "Größe ÉTÉ 東京 \U0001f600 a b\x00c"),
    (7, random_text("repeated", 120)),
    (7, random_text("repeated", 120)),
    (8, random_text("first under one id", 90)),
    (8, random_text("second under one id", 90)),
    (None, random_text("nameless", 90)),
    (None, None),
    (-9, LONG_TEXT),
]


def documents(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` pairs or texts, which use their index as the ID."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return spark.createDataFrame(rows, "doc_id bigint, text string")


def with_clashing_columns(df):
    return df.withColumns({name: F.lit("theirs") for name in CLASHING_COLUMNS})


def edge_case_documents(spark):
    return with_clashing_columns(documents(spark, EDGE_CASE_ROWS))


def as_multiset(rows):
    """Return the rows as a sorted list of tuples for order-independent comparison."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return sorted(map(tuple, rows), key=repr)
