"""Pipeline that turns raw documents into packed training sequences.

Filters out toxic documents, near duplicates and benchmark-contaminated documents, in that order,
then pseudonymizes PII and packs the result. Every stage takes ``(spark, docs, sf_dir)``, where
``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark`` tables.

All stages except the last preserve the columns of ``docs``, including extra ones. Null and empty
texts pass every filter and are packed as a single end token. Rows with a null ``doc_id`` are
dropped. Rows with the same ``doc_id`` are kept or dropped together. Empty input yields empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from lull.llm import queries
from lull.llm.corpus import exclude_ids
from lull.llm.decontamination import find_contamination
from lull.llm.jaccard import cluster_by_jaccard
from lull.llm.pii import replace_personal_data
from lull.session import materialize, scratch_scope
from lull.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``labels``."""
    scores = queries.train_toxicity_model(docs, sf_dir).score(docs)
    toxic_docs = scores.filter(col("score") >= queries.TOXICITY_THRESHOLD)
    return exclude_ids(docs, materialize(toxic_docs.select("doc_id")))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest ``doc_id`` in each cluster."""
    return exclude_ids(
        docs, cluster_by_jaccard(docs).filter("doc_id != component_id").select("doc_id")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word n-gram with any ``benchmark`` item."""
    overlap = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return exclude_ids(docs, overlap.filter("n_hit > 0").select("doc_id"))


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars`` from the new text."""
    pseudonymized = replace_personal_data(docs, queries.get_surrogate_key(spark))
    return pseudonymized.withColumn("n_chars", length("text").cast("long")).select(
        docs.columns
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return the segments with their token ids."""
    return queries.pack_for_training(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", pseudonymize),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``; each reads the previous stage's Parquet output."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with scratch_scope() as persist_result:
        for _, stage in cleaning_stages:
            with scratch_scope() as persist_stage_output:
                docs = persist_stage_output(stage(spark, docs, sf_dir))
        return persist_result(final_stage(spark, docs, sf_dir))
