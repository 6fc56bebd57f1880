"""Helpers for building small synthetic test corpora from random syllables."""

import random
from collections import defaultdict
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ba ce di fo gu ha ji ko lu me ni po ré sa tu vo wi xa yö zu".split()

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "node label digest fingerprint row_id doc key keys size range point record bucket positions "
    "spans rating grade score n_shingles component_id start piece a.b"
).split()


class TextGenerator(random.Random):
    """Generates random text and perturbs it with word substitutions or typos."""

    def word(self, syllables: list[str] = SYLLABLES) -> str:
        return "".join(self.choices(syllables, k=self.randint(1, 4)))

    def text(self, num_words: int, syllables: list[str] = SYLLABLES) -> str:
        return " ".join(self.word(syllables) for _ in range(num_words))

    def reworded(self, text: str, num_edits: int) -> str:
        words = text.split(" ")
        for _ in range(num_edits):
            words[self.randrange(len(words))] = self.word() + "q"
        return " ".join(words)

    def mistyped(self, text: str) -> str:
        index = self.randrange(len(text))
        return text[:index] + "q" + text[index + 1 :]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_docs_df(spark, list(enumerate(texts)))


def create_docs_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with extra columns to expose name collisions."""
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a constant column for each name in ``CONFLICTING_COLUMNS``."""
    return df.coalesce(3).withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    neighbours, component_ids = defaultdict(list), {}
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids
