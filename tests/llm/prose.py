"""Synthetic test documents generated from random syllables."""

import random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ka lo mi ne su ta ri po ve da zu fi ho be gé ñu".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "_salt salt size block bucket row route start stop kept removed others absent digest key shard slot "
    "fingerprint root node component_id matches label payload original vector copies verdict ids name"
).split()


def words(seed, num_words: int, syllables=SYLLABLES) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(seed, num_words: int, syllables=SYLLABLES) -> str:
    return " ".join(words(seed, num_words, syllables))


def apply_random_edits(text: str, seed, num_edits: int) -> str:
    rng, tokens = random.Random(seed), text.split(" ")
    for replacement in words(f"edit {seed}", num_edits):
        tokens[rng.randrange(len(tokens))] = replacement
    return " ".join(tokens)


def make_edge_case_documents(first_id: int = 9000) -> list[tuple]:
    """Build rows covering nulls, empty, blank, very long and unusual texts, and duplicate rows and doc_ids."""
    texts = [
        None,
        "",
        " \t\n",
        "12 34 !?",
        "x",
        "naïve 東京 🙂\u00a0 \u3000 İß\x00\x1c it's  two",
        "a" * 3000,
    ]
    texts += [generate_text("long", 30_000), generate_text("twice", 40)]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        rows[-1],
        (rows[-1][0], generate_text("same id", 40)),
        (None, generate_text("no id", 40)),
        (None, None),
    ]


def make_documents_df(
    spark: SparkSession, rows, schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Build a DataFrame with extra columns that expose name collisions and quoting bugs in operators."""
    df = spark.createDataFrame(rows, schema).coalesce(3)
    return df.withColumns(
        {name: lit(name) for name in [*CONFLICTING_COLUMNS, "dotted.name"]}
    )


def ordered(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against the sample documents and return the sorted rows."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return ordered(connection.sql(sql).fetchall())


def min_id_per_component(ids: list, has_edge) -> list:
    """Label each index with the minimum non-null id in its connected component, as defined by ``has_edge(i, j)``."""
    labels = [None] * len(ids)
    unvisited = set(range(len(ids)))
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbors = {
                candidate for candidate in unvisited if has_edge(node, candidate)
            }
            unvisited -= neighbors
            component += neighbors
        for node in component:
            labels[node] = min(
                (ids[member] for member in component if ids[member] is not None),
                default=None,
            )
    return labels
