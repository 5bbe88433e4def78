"""Made-up texts for the tests of the corpus operators; nothing here is real."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = ["ba", "ko", "mi", "ru", "te", "so", "la", "ni", "pe", "du"]
SCHEMA = "doc_id long, text string, lang string, row long, part string, label double"


def prose(seed: int, words: int) -> str:
    random = np.random.default_rng(seed)
    return " ".join("".join(random.choice(SYLLABLES, random.integers(1, 5))) for _ in range(words))


def documents(spark: SparkSession, texts: list[tuple[int | None, str | None]]) -> DataFrame:
    """A table with further columns, some null, whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None, 7, "x", None) for i, t in texts], SCHEMA).repartition(3)
