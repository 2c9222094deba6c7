"""Synthetic text and tables for tests, plus small brute-force reference implementations."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "north": "ka ri sto ven ulf grim tor bj ok rn skal dy".split(),
    "south": "lla ción mi ño es ta que ri ba do sé pu".split(),
    "east": "ба ни ско ве лю жи да тр ой ым щу ка".split(),
}

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMN_NAMES = """
    fingerprint component_id node parent root size count row place nameless ids decoded start length
    offset sequence_id is_leftover doc_key seed seeds spans kept removed no_text score statistics
    positive terms text_hash gram digest cell tile side home position path_rank ancestor word term
    _salt _term _word n_docs
""".split()


def generate_text(rng: random.Random, n_words: int, language: str = "north") -> str:
    """Generate sentences of synthetic words, in which short words repeat frequently."""
    words = []
    for _ in range(n_words):
        word = "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        words.append(word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 1, 1])[0])
    return "".join(words).capitalize().rstrip(" ,.\n") + "."


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str, partitions: int = 3
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    df = spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))
    return df.repartition(partitions)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    return table(spark, rows, "doc_id bigint, text string", partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns
    ]
    return df.withColumns(dict.fromkeys(extra_columns, lit("extra")))


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last."""
    return sort_nulls_last(map(tuple, df.collect()))


def sort_nulls_last(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def reference_connected_components(
    nodes: Iterable[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    neighbours = {node: [] for node in nodes}
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    component_ids = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids
