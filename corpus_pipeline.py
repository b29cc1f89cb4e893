"""Pipeline that turns a table of raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. Its result is materialized as
Parquet and read back, so no stage is recomputed and losing an executor only reruns that executor's tasks.
Every stage except the last preserves its input schema. See each operator for how it handles edge-case rows.

Run it as ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``, with ``TOKENIZER_DIR`` set. With ``--work-dir``,
an interrupted run resumes after its last completed stage.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, expr, isnotnull, struct, when

from tillhouse.llm.bpe import tokenizer_file
from tillhouse.llm.jobs import PACKING_TOKENIZER, piece_report, read_corpus_table
from tillhouse.llm.language_id import LanguageIdentifier
from tillhouse.llm.packing import assemble_sequences, pack_documents
from tillhouse.llm.personal_data import redact_personal_data
from tillhouse.llm.repeats import remove_repeats
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.scratch import ScratchDirectory, short_lived_stages
from tillhouse.session import create_session_builder
from tillhouse.sources.journal import Journal
from tillhouse.sources.tables import write_table

logger = logging.getLogger(__name__)

SEQUENCE_LENGTH = 1024


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop documents with no letters or no known language."""
    identified = LanguageIdentifier.fit(docs).identify(_wrap_rows(docs))
    return identified.filter("NOT rejected").select("row.*")


def keep_first_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicate documents, keeping the one with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id, and drop documents emptied as a result."""
    deduped = remove_repeats(_wrap_rows(docs), min_length=50).filter(
        "n_removed = 0 OR kept_text != ''"
    )
    return _unwrap_rows(
        deduped.withColumn("text", when(isnotnull("text"), col("kept_text"))),
        docs,
        "n_removed > 0",
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data with placeholders such as ``[EMAIL]``. No document is dropped."""
    return _unwrap_rows(
        redact_personal_data(_wrap_rows(docs)), docs, "text != row.text"
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into fixed-length sequences and return the pieces with their token ``ids``."""
    return piece_report(
        pack_documents(docs, tokenizer_file(PACKING_TOKENIZER), SEQUENCE_LENGTH), "ids"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_first_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces."""
    docs = read_corpus_table(spark, sf_dir)
    previous_dir = None
    for name, apply_stage in STAGES:
        scratch_dir = ScratchDirectory(spark, name)
        with short_lived_stages(spark):
            docs = scratch_dir.store(apply_stage(spark, docs, sf_dir))
        if previous_dir:
            previous_dir.release()
        previous_dir = scratch_dir
    return docs


def run_resumably(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Like ``run``, but checkpoint each stage's output in ``work_dir`` and skip stages that have already completed.

    The journal in ``work_dir`` records the completed ``stages`` with their paths and row counts, which shows how many
    rows each one dropped. If an input file has changed, all stages rerun. Nothing in ``work_dir`` is ever deleted.
    """
    docs = read_corpus_table(spark, sf_dir)
    journal = Journal(spark, work_dir)
    version = _hash_file_metadata(docs)
    if journal.state.get("input_version") != version:
        journal.commit(input_version=version, stages={})
    for name, apply_stage in STAGES:
        if name not in journal.state["stages"]:
            with short_lived_stages(spark):
                path = journal.write(apply_stage(spark, docs, sf_dir), name)
            stage_metadata = {"path": path, "rows": spark.read.parquet(path).count()}
            journal.commit(stages=journal.state["stages"] | {name: stage_metadata})
        checkpoint = journal.state["stages"][name]
        logger.info(
            "The stage %s has left %d rows in %s",
            name,
            checkpoint["rows"],
            checkpoint["path"],
        )
        docs = spark.read.parquet(checkpoint["path"])
    return docs


def main(argv: list[str] | None = None) -> None:
    """Write the training sequences of a folder's documents, and a table of the pieces that they are made of."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir", help="the folder of documents.parquet")
    parser.add_argument(
        "output_dir", help="where to write sequences.parquet and pieces.parquet"
    )
    parser.add_argument(
        "--work-dir",
        help="a shared folder that keeps each stage's table, so that a run can resume",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or create_session_builder().getOrCreate()
    if args.work_dir:
        pieces = run_resumably(spark, args.data_dir, args.work_dir)
    else:
        pieces = run(spark, args.data_dir)
    write_table(pieces.drop("ids"), args.output_dir, "pieces")
    write_table(
        assemble_sequences(pieces, SEQUENCE_LENGTH), args.output_dir, "sequences"
    )


def _hash_file_metadata(source_df: DataFrame) -> int:
    """Hash the paths, sizes and modification times of the rows' source files without reading any data columns."""
    file_hashes = source_df.selectExpr(
        "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"
    )
    return (
        file_hashes.toDF("version").distinct().agg(bit_xor("version")).first()[0] or 0
    )


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the operators' input columns and nest the full ``row`` in a struct to avoid column name collisions."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def _unwrap_rows(edited_df: DataFrame, docs: DataFrame, changed: str) -> DataFrame:
    """Flatten ``row`` with the edited ``text``, recomputing ``n_chars`` where the ``changed`` predicate is true."""
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(expr(changed), length).otherwise(col("row.n_chars"))
        )
    return edited_df.select(row.alias("row")).select("row.*")


if __name__ == "__main__":
    main()
