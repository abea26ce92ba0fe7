"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally, added to test inputs to catch name collisions.
COLLIDING_COLUMN_NAMES = (
    "digest keep_id group_size listed_id copies first_id count size length start offset spans runs ids "
    "score draw half quality label_rows signature anchor passage source_key target seat shard space cell _salt"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "x",
    "one two",
    "\0\0\0",
    "東京 ΟΔΟΣ é é 🙂",
    "w" * 5000,
    "12 34 .",
]


def make_random_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate space-separated random words from the given alphabet."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_replacements: int = 1) -> str:
    """Return the text with `num_replacements` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{seed}"
    return " ".join(words)


def assign_ids(texts: list) -> dict:
    """Key the texts by IDs that are sparse, unordered and possibly negative."""
    return dict(
        zip(
            random.Random(0).sample(
                range(-len(texts), 10 * len(texts) + 1), len(texts)
            ),
            texts,
        )
    )


def make_documents_df(
    spark: SparkSession, texts: dict, **extra_columns: list
) -> DataFrame:
    """Build a multi-partition DataFrame with the given string columns, plus colliding ones operators must preserve."""
    string_columns = {
        name: pa.array(values, pa.string())
        for name, values in {"text": texts.values(), **extra_columns}.items()
    }
    table = pa.table({"doc_id": pa.array(texts.keys(), pa.int64()), **string_columns})
    return with_colliding_columns(spark.createDataFrame(table).repartition(4))


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select(*(lit("mine").alias(name) for name in COLLIDING_COLUMN_NAMES), "*")


def load_texts(data_dir: str) -> dict:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def collect_by_key(df: DataFrame, *columns) -> dict:
    """Collect the given columns as tuples keyed by the DataFrame's first column, which must be unique."""
    rows = df.select(df.columns[0], *columns).collect()
    values_by_key = {row[0]: tuple(row[1:]) for row in rows}
    assert len(values_by_key) == len(rows)
    return values_by_key
