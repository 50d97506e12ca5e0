"""Five-stage pipeline that turns raw documents into training shards.

Each stage takes ``(spark, docs, data_dir)``, where ``data_dir`` holds the corpus's Parquet tables,
and processes the full output of the previous stage. All but the last return exactly ``COLUMNS``,
dropping any other columns. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from monthmill.llm.decontamination import drop_contaminated
from monthmill.llm.jaccard_join import drop_near_duplicates
from monthmill.llm.mixing import repeat_documents
from monthmill.llm.queries import N_SHARDS, read_table, build_standard_mix
from monthmill.llm.sharding import assign_shards, write_shards
from monthmill.llm.toxicity import drop_toxic, train_toxicity
from monthmill.session import ScratchStorage, start_session

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Spark's default Arrow batch holds up to 64 MB of text, which both the JVM and Python buffer.
_ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 2 * 2**20


def _prepare_stage_input(docs: DataFrame) -> DataFrame:
    """Select the document columns and set a small Arrow batch size if the session has none."""
    conf = docs.sparkSession.conf
    if conf.get(_ARROW_BATCH_CONFIG_KEY, None) is None:
        conf.set(_ARROW_BATCH_CONFIG_KEY, _ARROW_BATCH_BYTES)
    return docs.select(*COLUMNS)


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a classifier on the corpus's labelled documents and drop those it predicts as toxic.

    Each row is scored on its full text only. Null text is treated as empty.
    """
    training_docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    labels = read_table(spark, data_dir, "labels", "doc_id", "toxic")
    return drop_toxic(_prepare_stage_input(docs), train_toxicity(training_docs, labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id per group (nulls last).

    Rows whose text is null or has no words are always kept.
    """
    return drop_near_duplicates(_prepare_stage_input(docs))


def remove_contaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop rows that contain a word 10-gram from a benchmark item, or an entire shorter item."""
    benchmark = read_table(spark, data_dir, "benchmark", "item_id", "text")
    return drop_contaminated(_prepare_stage_input(docs), benchmark)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match the standard mix's source weights.

    Null is treated as a separate source. Documents with no words carry no weight and are dropped.
    """
    docs = _prepare_stage_input(docs)
    return repeat_documents(docs, build_standard_mix(docs))


def cut_into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign every row, including repeats, a byte-balanced ``shard`` and a ``slot`` within it."""
    return assign_shards(_prepare_stage_input(docs), N_SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_to_weights),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, writing each result to shared storage as Parquet.

    This limits recomputation after an executor loss to part of one stage. Each intermediate result
    is deleted once the next is written, and the final result is returned.
    """
    scratch = ScratchStorage()
    docs = read_table(spark, data_dir, "documents", *COLUMNS)
    previous_outputs = []
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, data_dir))
        scratch.release(*previous_outputs)
        previous_outputs = [docs]
    return docs


def main() -> None:
    """Run the pipeline from the command line, and write one folder per shard."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data", help="the folder of documents, labels and benchmark")
    parser.add_argument("out", help="a new folder for the shards")
    args = parser.parse_args()
    write_shards(run(start_session(), args.data), args.out)


if __name__ == "__main__":
    main()
