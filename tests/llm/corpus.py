"""Small test corpora and helpers. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for output or intermediate columns.
COLLIDING_COLUMN_NAMES = """
    block candidates chunk count decoded digest document fingerprint grade identity kept key kind
    lane lang_pred lot n_tokens place position range rank recipe record repeat root row score secret
    sha256 slot slots spans start token_ids toxic url_key value words
""".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random pseudo-words mixed with English stop words."""
    rng = random.Random(seed)

    def random_word() -> str:
        pseudo_word = "".join(
            rng.choices(["ka", "lo", "mi", "ner", "su", "tä", "vo", "ri"], k=4)
        )
        return rng.choice(
            [
                "the",
                "a",
                "of",
                *[pseudo_word] * 6,
                f"{pseudo_word}.",
                f"{pseudo_word}.\n",
            ]
        )

    return " ".join(random_word() for _ in range(num_words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "...!? 12",
    "One",
    "Ünï ΟΔΟΣ İstanbul é ́ straße ǅ 日本語のテキスト 😀👍🏽 a b   c\x00d",
    "x" * 70_001,
    generate_text(0, 70_000),
]


def create_documents_df(
    spark: SparkSession, texts: list, ids: list | None = None, **columns
) -> DataFrame:
    """Create a documents DataFrame with three partitions. IDs default to a sequence from 0."""
    arrays = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        **{name: pa.array(values, pa.string()) for name, values in columns.items()},
    }
    return spark.createDataFrame(pa.table(arrays)).repartition(3)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could collide with an operator's own columns or need quoting."""
    return df.withColumns(
        dict.fromkeys([*COLLIDING_COLUMN_NAMES, "odd.name"], F.lit("extra"))
    )


def read_sample_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def index_by_key(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect the rows into a dict indexed by ``key``, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def brute_force_connected_components(nodes: list, are_linked) -> dict:
    """Map each node to the smallest node in its connected component by checking all pairs."""
    roots = {}
    for start in sorted(nodes):
        frontier = [] if start in roots else [start]
        roots.setdefault(start, start)
        while frontier:
            node = frontier.pop()
            neighbors = [
                other
                for other in nodes
                if other not in roots and are_linked(node, other)
            ]
            roots |= dict.fromkeys(neighbors, start)
            frontier += neighbors
    return roots
