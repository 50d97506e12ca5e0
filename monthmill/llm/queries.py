"""Report queries that each apply a single operator to the full corpus.

Each query takes a Spark session and the directory containing the Parquet tables ``documents``
(doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``embeddings`` (vec_id, embedding). Queries that train a model hold out one
fold of the documents, so results can be evaluated against labels unseen in training. Documents
with a null id are never held out.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from monthmill.llm.decontamination import (
    build_index,
    compute_contamination,
    find_matches,
)
from monthmill.llm.jaccard_join import find_near_duplicate_groups
from monthmill.llm.language import identify_language, train_language_model
from monthmill.llm.mixing import MixPlan, mix_sources
from monthmill.llm.neighbours import build_code_index, find_nearest_neighbours
from monthmill.llm.ppm import score_likelihood, train_ppm
from monthmill.llm.quality import score_quality, train_quality
from monthmill.llm.secret_scan import PATTERNS, find_secrets
from monthmill.llm.sharding import assign_shards, record_size, write_shards
from monthmill.llm.toxicity import score_toxicity, train_toxicity
from monthmill.session import new_scratch_path

N_SHARDS = 24

# Standard mix: weights cycle over the sources in order; the budget is a multiple of corpus size.
MIX_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MIX_MAX_EPOCHS = 2


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, *columns: str
) -> DataFrame:
    """Read the given columns from a corpus table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet").select(*columns)


def build_standard_mix(docs: DataFrame) -> MixPlan:
    """Mix the sources in ``docs`` using the standard weights, budget and epoch limit."""
    return mix_sources(
        docs,
        lambda sources: dict(zip(sources, cycle(MIX_WEIGHTS))),
        budget=MIX_BUDGET,
        max_epochs=MIX_MAX_EPOCHS,
    )


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, with one third held out."""
    docs = _read_with_holdout_flag(spark, data_dir, n_folds=3, held_out=1)
    labels = read_table(spark, data_dir, "labels", "doc_id", "quality")
    return _select_predictions(
        score_quality(docs, train_quality(docs.filter("NOT held_out"), labels))
    )


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, with one fifth held out."""
    docs = _read_with_holdout_flag(spark, data_dir, n_folds=5, held_out=0)
    labels = read_table(spark, data_dir, "labels", "doc_id", "toxic")
    return _select_predictions(
        score_toxicity(docs, train_toxicity(docs.filter("NOT held_out"), labels))
    )


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's most likely language, with one quarter held out."""
    docs = _read_with_holdout_flag(spark, data_dir, "lang", n_folds=4, held_out=2)
    predictions = identify_language(
        docs, train_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def score_document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's PPM and unigram log10 probabilities, with one seventh held out."""
    fold_config = {"n_folds": 7, "held_out": 2}
    docs = _read_with_holdout_flag(spark, data_dir, **fold_config)
    model = train_ppm(docs.filter("NOT held_out"))
    return score_likelihood(docs, model).select(
        "doc_id",
        _is_held_out(**fold_config).alias("held_out"),
        *("n_tokens", "n_known"),
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        *("base_score", "score", "bits_per_byte"),
    )


def mix_document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the standard mix, and their first block."""
    mix = build_standard_mix(
        read_table(spark, data_dir, "documents", "doc_id", "source", "text")
    )
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_position"
    )


def find_benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    index = build_index(read_table(spark, data_dir, "documents", "doc_id", "text"))
    matches = find_matches(
        index, read_table(spark, data_dir, "benchmark", "item_id", "text")
    )
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return compute_contamination(index, matches).select(
        *("doc_id", "n_words", "n_hit"),
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shards of roughly equal byte size and return a manifest."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    written = write_shards(
        assign_shards(docs, N_SHARDS), new_scratch_path(spark, "shards")
    )
    return written.select(
        "doc_id",
        record_size().alias("size"),
        crc32(col("text").cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        *("shard", "slot"),
        lit(None).cast("int").alias("grown_shard"),
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents", "doc_id", "text")
    )


def find_nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours, excluding itself, of each vector with id divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings", "vec_id", "embedding")
    return find_nearest_neighbours(
        build_code_index(vectors), vectors.filter("vec_id % 50 = 0")
    )


def scan_document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, and count and hash its regex matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    return find_secrets(
        read_table(spark, data_dir, "documents", "doc_id", "text")
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def _is_held_out(n_folds: int, held_out: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(held_out)


def _read_with_holdout_flag(
    spark: SparkSession, data_dir: str, *more: str, n_folds: int, held_out: int
) -> DataFrame:
    docs = read_table(spark, data_dir, "documents", "doc_id", "text", *more)
    return docs.withColumn("held_out", _is_held_out(n_folds, held_out))


def _select_predictions(scored: DataFrame) -> DataFrame:
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", "held_out", "score", predicted)
