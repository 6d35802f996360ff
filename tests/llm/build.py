"""Builders for small test corpora."""

from __future__ import annotations

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def table(
    spark: SparkSession,
    schema: str,
    rows: Sequence[tuple],
    clashing: Sequence[str] = (),
) -> DataFrame:
    """Build a DataFrame, adding a string column for each name in `clashing` to test column name collisions."""
    fields = to_arrow_schema(StructType.fromDDL(schema))
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(fields.names, row)) for row in rows], fields)
    )
    return df.withColumns({name: F.lit("extra") for name in clashing})


def documents(
    spark: SparkSession, texts: Sequence[str | None], clashing: Sequence[str] = ()
) -> DataFrame:
    """Build a documents DataFrame with sequential `doc_id` values starting at 0."""
    return table(spark, "doc_id bigint, text string", list(enumerate(texts)), clashing)


def prose(
    seed: int, words: int = 80, syllables: str = "ka lo mi ne su ra te vi"
) -> str:
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    tokens = [
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(words)
    ]
    return " ".join(
        " ".join(tokens[start : start + 9]).capitalize() + "."
        for start in range(0, words, 9)
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
