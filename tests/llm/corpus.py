"""Small synthetic text corpora for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cursorsift.sources.tables import small_table

# Column names that the operators use internally, plus two that require quoting.
CLASHING_NAMES = (
    "row id document spans lines first text_hash _salt fingerprint component_id place score "
    "features fold margin prediction probability label words seeds tainted pool shard n_bytes "
    "n_tokens ids start key payload vector draw a.b odd`name"
).split()


def random_text(seed: int, n_words: int, letters: str = "abdeghiklmnoprstu") -> str:
    """Generate random words, deterministic per seed and with little overlap between seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(n_words)
    )


LONG_TEXT = "\n".join(random_text(-line, 10) for line in range(1000, 13_000))

EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\n\n "),
    (4, "12 + 30 = 42!"),
    (5, LONG_TEXT),
    (6, "Ünïcödé ΣΑΣ İ ﬁ 日本語 😀 é \x00 a  b ▁ ▁c <|endoftext|> </s> <unk>\r\n"),
    (7, "a repeated row"),
    (7, "a repeated row"),
    (8, "one text under a shared id"),
    (8, "another under the same"),
    (None, "a row without an id"),
    (None, None),
    (-9, "a repeated row"),
]


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a (doc_id, text) DataFrame with multiple partitions."""
    return small_table(spark, list(rows), "doc_id long, text string").repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in ``CLASHING_NAMES``, with the name as its value."""
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_NAMES))
