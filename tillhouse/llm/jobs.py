"""Ready-to-run jobs that each apply one operator to a full table in a data directory and report per-row results.

Large outputs, such as token ids and deduplicated texts, are reported as digests so that runs are cheap to compare.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    octet_length,
    sha2,
    transform,
)

from tillhouse.llm.archive_reader import read_index, read_records, resolve_revisits
from tillhouse.llm.archive_writer import write_packages
from tillhouse.llm.bpe import ID_TYPE, ByteBpe, tokenizer_file
from tillhouse.llm.credentials import STRONG_KINDS, find_secrets
from tillhouse.llm.graph_search import GraphIndex
from tillhouse.llm.language_id import LanguageIdentifier
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.personal_data import PATTERN_KINDS, find_personal_data
from tillhouse.llm.repeats import remove_repeats
from tillhouse.llm.simhash import near_duplicate_groups
from tillhouse.llm.threshold_search import ThresholdIndex
from tillhouse.sources.tables import resolve_output_folder, get_table_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``embeddings`` or ``pages`` table from ``data_dir``."""
    return spark.read.parquet(get_table_path(data_dir, name))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the graph index for the 10 nearest neighbours of every vector whose id is divisible by 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return GraphIndex.build(embeddings).nearest(
        embeddings.filter(col("vec_id") % 100 == 0), k=10
    )


def web_archive_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages in ZIP packages, read them back by byte range, and report each page's record."""
    packages = write_packages(
        read_corpus_table(spark, data_dir, "pages"),
        resolve_output_folder(spark, output_dir),
    )
    size = octet_length("payload").cast("long").alias("payload_bytes")
    records = read_records(read_index(packages))
    metadata = records.select(
        "page_id",
        size,
        "payload_digest",
        "record_type",
        "record_id",
        "refers_to_record",
    )
    return resolve_revisits(metadata, ["payload_bytes", "payload_digest"]).drop(
        "record_id", "refers_to_record"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest of the pattern matches."""
    return _span_report(find_personal_data(_read_texts(spark, data_dir)), PATTERN_KINDS)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credential spans, with counts and a digest of the ``STRONG_KINDS`` matches."""
    return _span_report(
        find_secrets(_read_texts(spark, data_dir)), [kind.name for kind in STRONG_KINDS]
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the corpus into sequences of 1,024 tokens and report the position of each document piece."""
    return piece_report(
        pack_documents(
            _read_texts(spark, data_dir),
            tokenizer_file(PACKING_TOKENIZER, tokenizer_dir),
        )
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 50 bytes or more, keeping each only in its first document, and report the removals."""
    deduped = remove_repeats(_read_texts(spark, data_dir), min_length=50)
    return deduped.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        sha2("kept", 256).alias("kept_sha256"),
    )


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 20 quantized inner products for every vector whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return ThresholdIndex.build(embeddings, scale=64).highest(
        embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language. A third of the documents, marked ``held_out``, are excluded from training."""
    held_out = (
        (crc32(col("doc_id").cast("string").cast("binary")) % 3)
        .eqNullSafe(1)
        .alias("held_out")
    )
    docs = read_corpus_table(spark, data_dir).select("doc_id", held_out, "text", "lang")
    predictions = LanguageIdentifier.fit(docs.filter("NOT held_out")).identify(docs)
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the first document in its cluster (Hamming distance <= 4)."""
    groups = near_duplicate_groups(
        _read_texts(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded bytes."""
    tokenized = ByteBpe.load(
        tokenizer_file(MULTILINGUAL_RANKS, tokenizer_dir)
    ).round_trip(_read_texts(spark, data_dir))
    return tokenized.select(
        "doc_id",
        (octet_length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def piece_report(pieces: DataFrame, *more: str) -> DataFrame:
    """Report packed pieces with a checksum of their token ids, plus any extra columns named in ``more``."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *more,
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir).select("doc_id", "text")


def _span_report(detections: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    counts = (
        F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
        for kind in base_kinds
    )
    digest = sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256")
    return detections.select(
        "doc_id", *counts, digest, format_spans(col("spans")).alias("spans")
    )
