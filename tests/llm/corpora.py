"""Small test corpora and shared assertions. All text is synthetic."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from itertools import accumulate
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from rackrank.llm.packing import SequenceCapacity

SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu é ñe".split()
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "doc",
    "version",
    "finding",
    "listed",
    "start",
    "count",
    "node",
    "shard",
    "row",
    "copy",
    "given",
    "a.`b",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate text of random, mostly unique words, ending in a full stop."""
    rng = Random(seed)
    return (
        " ".join(
            "".join(rng.choices(SYLLABLES, k=rng.randint(2, 6)))
            for _ in range(num_words)
        )
        + "."
    )


def apply_random_edits(text: str, rng: Random, num_edits: int) -> str:
    """Randomly substitute, insert or delete words in the text."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randint(0, 1)] = [
            f"x{rng.randrange(50)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def frame(
    spark: SparkSession,
    rows: Iterable[tuple],
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Create a DataFrame from (id, text) tuples."""
    schema = pa.schema({id_column: pa.int64(), text_column: pa.string()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def add_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add `CONFLICTING_COLUMNS` and `extra_columns` as string columns, each holding its own name."""
    return df.select(
        "*", *(lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns))
    )


def preserves_conflicting_columns(rows: Iterable[Row]) -> bool:
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "InArrow", "InPandas"))


def assert_valid_packing(
    segments: Iterable[Row], capacity: SequenceCapacity = SequenceCapacity()
) -> int:
    """Assert that every sequence is contiguous and within capacity, and return the number of sequences."""
    sequences = defaultdict(list)
    for segment in segments:
        sequences[segment.sequence_id].append((segment.offset, segment.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert list(offsets) == list(accumulate(lengths, initial=0))[:-1]
        assert all(
            [sum(lengths), len(lengths), sum(length**2 for length in lengths)]
            <= capacity.limits
        )
    return len(sequences)
