"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the ``documents`` schema. Each stage's output is checkpointed as Parquet in
the shared directory, so losing an executor never triggers recomputation of an earlier stage.

Texts are never truncated, extra columns pass through regardless of their names, and empty input
produces empty output.

Stages that send text to Python workers cap the session's Arrow batch size in bytes. A stage called
directly leaves the limit set because its result is evaluated lazily; ``run`` resets it.

    spark-submit corpus_pipeline.py DATA_FOLDER NEW_OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, input_file_name, length, regexp_extract

from tallyreel.llm.batches import set_arrow_batch_limit, arrow_batch_limit
from tallyreel.llm.language import fit_languages
from tallyreel.llm.line_dedup import dedup_lines
from tallyreel.llm.mixing import apply_mix_plan
from tallyreel.llm.near_dedup import drop_near_duplicates
from tallyreel.llm.packing import pack_documents, explode_pieces
from tallyreel.llm.queries import curriculum
from tallyreel.llm.tokens import Vocabulary
from tallyreel.session import build_session
from tallyreel.sources.scratch import IterationCheckpoint, scratch_scope
from tallyreel.sources.tables import table_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that do not match any language labelled in the corpus.

    Texts that are null or contain no letters are also dropped. A null ``lang`` only excludes a row
    from training. Duplicate rows are either all kept or all dropped.
    """
    set_arrow_batch_limit(spark)
    return docs.filter(~fit_languages(docs).predict("text")["rejected"])


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents that end up empty.

    Null and blank texts are also dropped. Null ids sort first, and duplicate rows produce
    identical output.
    """
    deduped = dedup_lines(docs).filter(col("text").rlike(r"\S"))
    return deduped.withColumn("n_chars", length("text").cast("bigint"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents sharing 80% of their 5-word shingles and keep each cluster's smallest id.

    Duplicate rows are reduced to one. Documents with a null id or no words are never matched.
    """
    set_arrow_batch_limit(spark)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target and sort documents into training order.

    A null source is treated as its own source, and duplicate rows as separate documents. Documents
    with no words are never sampled. Sort ties are broken by hash.
    """
    return apply_mix_plan(docs, curriculum(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document tokens into sequences, assigning sequence ids in input file order.

    All rows are packed, including duplicates. Null or empty text yields only the end token id.
    """
    set_arrow_batch_limit(spark)
    n_files = max(len(docs.inputFiles()), 1)
    return explode_pieces(
        pack_documents(docs, Vocabulary(), phase=_file_number(), n_phases=n_files)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    checkpoint = IterationCheckpoint()
    for _, stage in STAGES:
        with scratch_scope(), arrow_batch_limit(spark):
            docs = checkpoint.save(stage(spark, docs, sf_dir))
    return docs


def _file_number() -> Column:
    """Extract the part number from the input file name, or null if the row is not from a part file.

    Spark numbers the part files of a sorted table in sort order.
    """
    return regexp_extract(input_file_name(), r"/part-(\d+)[^/]*$", 1).try_cast("int")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus_pipeline"), args.data).write.parquet(args.output)
