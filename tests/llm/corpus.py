"""Small synthetic test documents, including edge cases."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "row_key",
        "id",
        "first",
        "count",
        "draw",
        "place",
        "shard",
        "slot",
        "ids",
        "kept",
    ),
    *("fingerprint", "n_words", "n_tokens", "redacted", "position", "_shards", "a.b"),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS  ",
    "three short words",
    "İstanbul ΟΔΟΣ Straße ǅ ﬁn e\u0301 \u0301x \u212a",
    "no\u00a0break\u2003em \u00a0 \u2028 x\x85 y\x1c \x1fz \u3000a",
    "漢字とかな、한글 😀👩‍👩‍👧 \U0010ffff \x00\x7f",
    "it's  they'LL 'd ''s 12 345.67 ²½ ...!? a.b,c\n\n\nnext  \n line",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>  <|endoftext|><|endoftext|>\n",
    "a" * 3000 + " " + "ab" * 700 + "=" * 500,
]


def prose(seed: int, words: int = 120) -> str:
    """Generate deterministic text from synthetic words, with punctuation and line breaks."""
    rng = random.Random(seed)
    syllables = [
        "an",
        "er",
        "in",
        "th",
        "on",
        "ou",
        "re",
        "st",
        "é",
        "ing",
        "tion",
        "ü",
    ]

    def generate_word() -> str:
        separator = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 2, 1])[0]
        return "".join(rng.choices(syllables, k=rng.randint(1, 4))) + separator

    return "".join(generate_word() for _ in range(words)).strip().capitalize()


def make_edge_case_rows(
    texts: list[str | None] = (),
) -> list[tuple[int | None, str | None]]:
    """Build (id, text) rows from ``texts`` plus edge cases, a long text, and null/duplicate IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, prose(-1, 70_000)]))
    return [
        *rows,
        *[(-5, prose(-2))] * 3,
        (-5, prose(-3)),
        (None, prose(-4)),
        (None, None),
    ]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (id, text[, lang[, source]]) rows, plus conflicting extra columns."""
    padded_rows = [
        (*row, None, None)[:4] + (row[1] and len(row[1]) or 0,) for row in rows
    ]
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    extra_columns["tags"] = F.create_map(F.lit("origin"), F.lit("test"))
    return (
        spark.createDataFrame(padded_rows, DOCUMENTS_SCHEMA)
        .repartition(partitions)
        .withColumns(extra_columns)
    )


def make_empty_documents_df(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], DOCUMENTS_SCHEMA)


def min_per_component(values: list, links: list[tuple[int, int]]) -> list:
    """Find the minimum non-null value in each node's connected component by graph traversal."""
    neighbours = [[] for _ in values]
    for left, right in links:
        neighbours[left].append(right)
        neighbours[right].append(left)
    min_by_node = {}
    for start in range(len(values)):
        if start not in min_by_node:
            component, stack = {start}, [start]
            while stack:
                unvisited = set(neighbours[stack.pop()]) - component
                component |= unvisited
                stack += unvisited
            non_null_values = [
                values[node] for node in component if values[node] is not None
            ]
            min_by_node |= dict.fromkeys(component, min(non_null_values, default=None))
    return [min_by_node[node] for node in range(len(values))]
