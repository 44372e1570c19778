"""Queries that run each corpus operator on its full table with production settings.

Every query takes ``(spark, data_dir)``. The directory contains these Parquet tables::

    documents(doc_id, text, lang, source, n_chars)    labels(doc_id, quality)
    pages(page_id, url, html)                         embeddings(vec_id, embedding, label)
    conversations(conv_id, turn, role, text)
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    crc32,
    isnull,
    length,
    lit,
    size,
    sort_array,
)

from tallyreel.llm import language, mixing, packing, quality
from tallyreel.llm.embedding_dedup import find_embedding_duplicates
from tallyreel.llm.html_extraction import deduce_templates, extract_main_text
from tallyreel.llm.line_dedup import dedup_lines
from tallyreel.llm.near_dedup import near_duplicate_groups
from tallyreel.llm.odd_sketch import SimilarityConfig
from tallyreel.llm.tokens import Vocabulary
from tallyreel.llm.vector_search import nearest_neighbours
from tallyreel.operators import ordered
from tallyreel.sources.scratch import materialize
from tallyreel.sources.tables import table_path


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = _read(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = language.fit_languages(docs.filter(~held_out))
    prediction = model.predict("text").alias("guess")
    return docs.select("doc_id", held_out, prediction).select(
        "doc_id", "held_out", "guess.*"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out 20% of the labels."""
    docs = _read(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    forest = quality.fit_quality(
        docs, _read(spark, data_dir, "labels").filter(~held_out)
    )
    scored = docs.select(
        "doc_id", held_out, quality.quality_score(forest, "text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.3).cast("int"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    pages = _read(spark, data_dir, "pages")
    texts = extract_main_text(pages, deduce_templates(pages))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other vectors by inner product for each vector with an id divisible by 20."""
    vectors = _read(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(col("vec_id") % 20 == 0), k=20)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and the training steps that use it."""
    plan = curriculum(_read(spark, data_dir, "documents"))
    base_cols = ["doc_id", "size", "source_size", "target"]
    sampled = (
        mixing.assign_training_order(plan)
        .groupBy(*base_cols, "source", "end")
        .agg(
            F.sum("size").alias("taken"),
            sort_array(collect_list("step")).alias("steps"),
        )
        .select(*base_cols, "taken", "source", "steps")
    )
    unsampled = plan.filter(size("positions") == 0).select(
        *base_cols, lit(0), "source", array()
    )
    return sampled.union(unsampled)


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line, and report which were removed."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    return dedup_lines(docs, removed="removed").withColumn("n_removed", size("removed"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity on 4-word shingles."""
    docs = _read(spark, data_dir, "documents")
    return near_duplicate_groups(docs, similarity=SimilarityConfig(shingle_words=4))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each piece."""
    sequences = packing.pack_documents(
        _read(spark, data_dir, "documents"), Vocabulary()
    )
    return packing.explode_pieces(sequences).drop("ids")


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors within each label at a cosine similarity threshold of 0.93."""
    return find_embedding_duplicates(
        _read(spark, data_dir, "embeddings"), min_cosine=0.93, within="label"
    )


def curriculum(docs: DataFrame) -> DataFrame:
    """Materialize a mixing plan for 150% of the corpus, with at most two epochs per source.

    Sources are sorted by name, nulls last, and given average weights of 3, 1, 2, 3, 1, 2 and so on.
    Training starts with the weights halfway to uniform and ends with them shifted by the same
    amount in the opposite direction.
    """
    sizes = mixing.document_sizes(docs)
    sources = materialize(
        sizes.select("source", isnull("source").alias("unnamed")).distinct()
    )
    numbered = ordered.with_window_measures(
        sources, [], ["unnamed", "source"], number=ordered.row_number()
    )
    weight = lit([3.0, 1.0, 2.0])[((col("number") - 1) % 3).cast("int")]
    delta = (weight - 2) / 2
    schedules = numbered.select(
        "source", array(weight - delta, weight + delta).alias("weights")
    )
    return materialize(mixing.plan_mix(sizes, schedules, budget=1.5, max_epochs=2))


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def _in_fold(fold: int, of: int) -> Column:
    """Check fold membership using the CRC32 of ``doc_id`` as a string. Null ids are in no fold."""
    fold_id = crc32(col("doc_id").cast("string").cast("binary")) % of
    return fold_id.eqNullSafe(fold).alias("held_out")
