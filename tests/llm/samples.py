"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
FUNCTION_WORDS = "the of and to a in is that it for".split()
SYLLABLES = "ba re tion ing er an st ly ou wh ble nd".split()

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "text_hash key size count kept keep_id group_size fingerprint component_id score label quality "
    "row_no content seed tokens at item_id name word rank lot taught token_ids spans a.`b`"
).split()


def prose(rng: Random, n_words: int, syllables: list[str] = SYLLABLES) -> str:
    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(FUNCTION_WORDS)
        return "".join(rng.choices(syllables, k=rng.randint(1, 4)))

    return " ".join(generate_word() for _ in range(n_words))


LONG_TEXT = prose(Random(0), 400_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "one"),
    (5, "tied words here"),
    (5, "tied words here"),
    (5, "another text under the same id"),
    (None, "a text without an id"),
    (None, "tied words here"),
    (-6, "ÉCOLE 😀 \N{NO-BREAK SPACE}\0 中文"),
    (7, LONG_TEXT),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame with three partitions. ``lang`` and ``source`` default to null."""
    return make_df(
        spark, DOCUMENT_SCHEMA, [(*row, None, None)[:4] for row in rows]
    ).repartition(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMNS])


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
