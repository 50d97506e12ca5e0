"""Small synthetic test corpora and helpers for comparing results with reference SQL."""

import random
import re
import string
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "score",
        "lang_pred",
        "secrets",
        "shard",
        "slot",
        "size",
        "key",
        "row",
        "count",
        "block",
    ),
    *(
        "range",
        "number",
        "label",
        "rank",
        "set_id",
        "start",
        "taken",
        "times",
        "odd.name",
    ),
)

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower(text):
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").translate(_TO_LOWER)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed,
    n_words,
    syllables=("ta", "ri", "mon", "ke", "lu", "sa", "ve", "nor", "di", "pa"),
):
    """Generate text from synthetic words of one to four syllables."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


EDGE_CASE_ROWS = [
    (9001, None, None, None),
    (9002, "", "en", ""),
    (9003, " \t\n\v\f\r ", "en", "web"),
    (9004, "One", None, "web"),
    (9005, "Éclair ÄÖÜ 東京 🙂 İ a\x00b", "fr", "Web"),
    (9006, generate_text("long", 60_000), "en", "web"),
    (9007, "x" * 200_000, "en", None),
    (9008, generate_text("twice", 40), "en", "news"),
    (9008, generate_text("twice", 40), "en", "news"),
    (9008, generate_text("same id", 40), "de", "news"),
    (None, generate_text("twice", 40), "en", "news"),
    (None, generate_text("no id", 40), "en", "news"),
    (None, None, None, None),
]


def make_documents_table(rows):
    """Build an Arrow table from ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` tuples."""
    padded_rows = [(*row, "en", "web")[:4] if len(row) == 2 else row for row in rows]
    records = [
        dict(zip(DOCUMENTS_SCHEMA.names, (*row, len(row[1] or ""))))
        for row in padded_rows
    ]
    return pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)


def documents(spark, rows, n_partitions=2):
    return spark.createDataFrame(make_documents_table(rows)).repartition(n_partitions)


def with_conflicting_columns(df):
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def write_corpus(folder, rows, labels=(), benchmark=(), embeddings=()):
    """Write the four corpus tables to Parquet files from tuples."""
    schemas = {
        "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
        "benchmark": {"item_id": pa.int64(), "text": pa.string()},
        "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
    }
    for (name, schema), records in zip(
        schemas.items(), (labels, benchmark, embeddings)
    ):
        table = pa.Table.from_pylist(
            [dict(zip(schema, row)) for row in records], pa.schema(schema)
        )
        pq.write_table(table, folder / f"{name}.parquet")
    pq.write_table(make_documents_table(rows), folder / "documents.parquet")
    return str(folder)


def query_duckdb(data_dir, sql, **extra_tables):
    """Run ``sql`` against a corpus in DuckDB and return the rows."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(sql).fetchall()


def collect_multiset(df):
    """Collect a DataFrame's rows as a multiset, counting duplicates and ignoring order."""
    return Counter(map(tuple, df.collect()))
