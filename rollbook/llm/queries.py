"""Queries that run each corpus operator on its full input table in a folder of Parquet tables."""

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm import secret_scan
from rollbook.llm.columns import text_or_empty
from rollbook.llm.fingerprints import build_lexicon, with_fingerprints
from rollbook.llm.language import train_language_model, with_language
from rollbook.llm.markov import train_randomness_model
from rollbook.llm.minhash import MinHasher
from rollbook.llm.mixing import Source, Weights, plan_mix
from rollbook.llm.near_duplicates import near_duplicate_groups
from rollbook.llm.sharding import write_shards
from rollbook.llm.suites import with_suite_leaks
from rollbook.llm.token_counts import with_token_counts
from rollbook.llm.token_records import read_token_records, write_token_records
from rollbook.llm.url_filter import ALLOW, BLOCK, index_url_rules, with_url_verdicts
from rollbook.sources.paths import SharedPath
from rollbook.sources.records import table_path
from rollbook.sources.scratch import materialize, resolve_output_folder

END_ID = 2
CONTEXT_TOKENS = 1024
LANGUAGE_FOLDS = 5
# Files in this size range benefit from multiple cores but often have a single Parquet row group.
MODEST_FILE_BYTES = range(4 * 2**20, 128 * 2**20)

# Default URL filter rules, as (host, path, verdict).
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read a table. Text in one medium-sized file is repartitioned to avoid running as one task."""
    path = table_path(folder, name)
    df = spark.read.parquet(path)
    if "text" in df.columns and len(df.inputFiles()) == 1:
        if SharedPath(spark, path).size() in MODEST_FILE_BYTES:
            return materialize(df.repartition(spark.sparkContext.defaultParallelism))
    return df


def _utf8_size() -> Column:
    return F.octet_length(text_or_empty()).cast("long").alias("n_bytes")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and top match scores."""
    documents = read_table(spark, folder)
    benchmark = read_table(spark, folder, "benchmark")
    return with_suite_leaks(documents, benchmark).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        F.coalesce(F.array_max("leaks.cosine"), F.lit(0.0)).alias("cosine"),
        F.coalesce(F.array_max("leaks.overlap"), F.lit(0.0)).alias("overlap"),
        F.array_contains("leaks.answer_found", True).alias("answer_found"),
    )


def write_and_digest_token_records(
    documents: DataFrame, out_dir: str | None = None
) -> DataFrame:
    """Write token records, read them back and return doc_id, start, n_tokens and ids_crc32."""
    spark = documents.sparkSession
    output_path = resolve_output_folder(spark, out_dir)
    write_token_records(documents, output_path, END_ID)
    return read_token_records(spark, output_path, packed=True).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def token_record_digests(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Write all documents as binary token records and return their offsets, sizes and checksums."""
    return write_and_digest_token_records(read_table(spark, folder), out_dir)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's host, path, longest matching default rule and allow/block verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    verdicts = with_url_verdicts(
        read_table(spark, folder, "pages"), index_url_rules(rules)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language, score and whether it was held out of training.

    One fifth of the ids, plus rows with a null id, are held out to measure accuracy.
    """
    documents = read_table(spark, folder)
    fold = F.crc32(F.col("doc_id").cast("string")) % LANGUAGE_FOLDS
    held_out = F.coalesce(fold == 0, F.lit(True))
    predictions = with_language(
        documents, train_language_model(documents.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's I-Match fingerprint, using a lexicon built from the same corpus."""
    documents = read_table(spark, folder)
    return with_fingerprints(documents, build_lexicon(documents)).select(
        "doc_id", "fingerprint"
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 1,024-token context."""
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    token_counts = with_token_counts(read_table(spark, folder))
    return token_counts.select("doc_id", _utf8_size(), "n_tokens", over_limit)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of its regex spans, and all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def count_secrets(kind: str) -> Column:
        return F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    documents = read_table(spark, folder)
    model = train_randomness_model(secret_scan.generate_labelled_samples(documents))
    return secret_scan.with_secrets(documents, model).select(
        "doc_id",
        *map(count_secrets, secret_scan.PATTERNS),
        F.sha2(format_spans(filter_by_kind(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets(secret_scan.RANDOM_KIND),
    )


def stepped_weights(sources: Sequence[Source]) -> Weights:
    """Assign the repeating weights 1, 2, 3 to the sources in order."""
    return dict(zip(sources, cycle((1, 2, 3))))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's size, source size, source target and amount sampled, all in words."""
    word_counts = plan_mix(read_table(spark, folder), stepped_weights).taken()
    return word_counts.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def document_shards(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Write all documents to size-limited shards and return each one's shard and byte size."""
    sharded = write_shards(
        read_table(spark, folder), resolve_output_folder(spark, out_dir)
    )
    depth = F.length(F.substring_index("shard", "-", 1)) - 1
    return sharded.select("doc_id", "shard", depth.alias("depth"), _utf8_size())


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group (Jaccard threshold 0.85, three-word shingles)."""
    return near_duplicate_groups(
        read_table(spark, folder), 0.85, MinHasher(shingle_words=3)
    )
