"""Small document tables that tests build: invented words, with the odd rows that real tables hold."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, keep_id long, score double, kind string"


def words(chance: random.Random, n: int, letters: str = "abdegilmnorstu") -> list[str]:
    return ["".join(chance.choices(letters, k=chance.randint(2, 9))) for _ in range(n)]


def table(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """One document for each text, with columns whose names clash with those of results."""
    rows = [(i, t, "en", None, None, -1, 0.5, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def twice(df: DataFrame) -> DataFrame:
    """Every row repeated, and one more row that has no id."""
    return df.unionByName(df).unionByName(df.limit(1).selectExpr(f"cast(null as long) as {df.columns[0]}", *df.columns[1:]))


ODD = [None, "", " ", "\n\t \r", "a", "a", " a ", "a b c", "A B  C", "é ß ﬁ 漢字 \U0001f600 x", "0" * 5000, "word " * 4000]
