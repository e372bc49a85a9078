"""Predefined jobs that run each operator on a full standard table with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    concat_ws,
    crc32,
    length,
    regexp_replace,
    sha2,
    struct,
    transform,
    trim,
    when,
)

from lull.llm.decontamination import find_contamination
from lull.llm.embeddings import near_duplicates
from lull.llm.jaccard import cluster_by_jaccard
from lull.llm.main_text import extract_main_text
from lull.llm.packing import pack
from lull.llm.pii import replace_personal_data
from lull.llm.repeats import remove_repeats
from lull.llm.secret_scan import scan_secrets
from lull.llm.toxicity import ToxicityModel, fit_toxicity
from lull.llm.warc import WarcArchive
from lull.session import materialize, scratch_path
from lull.sources.tables import read_table

TOKENIZER_NAME = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
TOXICITY_THRESHOLD = 0.3

SURROGATE_KEY_CONF = "spark.lull.surrogateSecret"
# Anyone can recompute surrogates with this key. Set SURROGATE_KEY_CONF for data shared externally.
_DEFAULT_SURROGATE_KEY = "lull-public-key"


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack into 2048-token sequences using the word-level tokenizer in ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
    return pack(docs, tokenizer_file, end_id=END_OF_DOCUMENT, by_word=True)


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% of documents held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def train_toxicity_model(docs: DataFrame, sf_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the ``docs`` that appear in ``labels`` and are not held out."""
    return fit_toxicity(
        docs, read_table(docs.sparkSession, sf_dir, "labels").filter(~held_out())
    )


def get_surrogate_key(spark: SparkSession) -> bytes:
    """Return the PII surrogate secret from ``SURROGATE_KEY_CONF``, or the public default."""
    return spark.conf.get(SURROGATE_KEY_CONF, _DEFAULT_SURROGATE_KEY).encode()


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a token checksum."""
    pieces = pack_for_training(read_table(spark, sf_dir, "documents"))
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    extracted = extract_main_text(read_table(spark, sf_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "n_blocks", "n_kept_blocks"
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    docs, items = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents at a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return cluster_by_jaccard(read_table(spark, sf_dir, "documents"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words removed as 50-word repeats and hash the remaining words."""
    deduplicated = remove_repeats(read_table(spark, sf_dir, "documents"))
    normalized_text = trim(regexp_replace("text", r"[\t-\r ]{2,}|[\t-\r]", " "))
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret spans and counts by kind and verdict.

    Each source is treated as an owner. A ``certain`` finding spans its whole match, so the span of
    an assignment starts at the variable name.
    """

    def count_findings(field: str, value: str) -> Column:
        matching = F.filter("findings", lambda finding: finding[field] == value)
        return F.size(matching).cast("long").alias(f"n_{value}")

    def to_span(finding: Column) -> Column:
        start = when(finding.certain, finding.match_start).otherwise(finding.start)
        other_fields = (finding[name].alias(name) for name in ("rule", "kind", "end"))
        return struct(start.alias("start"), *other_fields)

    def format_spans(findings: Column) -> Column:
        spans = array_sort(transform(findings, to_span))
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    certain_findings = F.filter("findings", lambda finding: finding.certain)
    return scan_secrets(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(count_findings("kind", kind) for kind in ("assign", "access", "hex")),
        sha2(format_spans(certain_findings), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
        *(count_findings("verdict", verdict) for verdict in ("live", "example")),
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back and resolve each revisit to its response."""
    archive = WarcArchive(spark, scratch_path(spark, "archive"))
    archive.write(read_table(spark, sf_dir, "pages"))
    size = length("payload").cast("long")
    records = materialize(
        archive.read().withColumn("payload_bytes", size).drop("payload", "url")
    )
    responses = records.filter("record_type = 'response'")
    originals = responses.select(
        col("record_id").alias("refers_to_record"),
        col("page_id").alias("refers_to"),
        "payload_bytes",
    )
    revisits = records.drop("payload_bytes").join(
        originals.distinct(), "refers_to_record"
    )
    return responses.unionByName(revisits, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained without the held-out labels."""
    docs = read_table(spark, sf_dir, "documents")
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = train_toxicity_model(docs, sf_dir).score(docs)
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted, "log_ratio"
    )


def pseudonymized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, and the replacement count."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, get_surrogate_key(spark))


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's links at a cosine similarity of 0.9, its group and its keep flag."""
    return near_duplicates(read_table(spark, sf_dir, "embeddings"))
