"""Jobs that run each operator on a full stored table and return a compact report."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, array_size, col, crc32, length, sha2

from ludorec.llm import (
    embeddings,
    html,
    jaccard,
    language,
    mixing,
    packing,
    pii,
    quality,
    secrets,
    warc,
)
from ludorec.llm.pii.kinds import ENTITY_TYPES
from ludorec.llm.spans import listed
from ludorec.runtime.scratch import resolve_output_dir
from ludorec.sources.tables import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def source_mixing(
    spark: SparkSession,
    data_dir: str,
    mixture: mixing.MixtureConfig = mixing.MixtureConfig(),
) -> DataFrame:
    """Assign each document a block, window and slot in a stream that downweights large sources."""
    return mixing.schedule_sources(read_corpus(spark, data_dir), mixture)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest of the high-confidence ones."""
    docs = read_corpus(spark, data_dir)
    detections = pii.find_personal_data(docs, pii.fit_detector(docs))
    spans = detections.select("doc_id", col("personal_data").alias("found"))
    base_spans = F.filter("found", lambda span: span["base"])
    return _build_span_report(
        spans, base_spans, [entity.name for entity in ENTITY_TYPES if entity.base]
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in packed 1024-token sequences."""
    return pack_documents(read_corpus(spark, data_dir), tokenizer_file)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's statistics and whether it passes the rules and a supervised model."""
    docs = read_corpus(spark, data_dir)
    model = quality.fit_quality_model(docs, read_corpus(spark, data_dir, "labels"))
    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    fields = (
        f"verdict.{name}" for name in (*count_fields, "base_failed", "kept", "score")
    )
    return quality.score_quality(docs, model).select("doc_id", *fields)


def jaccard_join(
    spark: SparkSession,
    data_dir: str,
    similarity: jaccard.Similarity = jaccard.Similarity(n_words=4, threshold=0.85),
) -> DataFrame:
    """Return each document's shingle count and near-duplicate cluster."""
    return jaccard.near_duplicate_groups(read_corpus(spark, data_dir), similarity)


def embedding_dedup(
    spark: SparkSession, data_dir: str, search: embeddings.Search = embeddings.Search()
) -> DataFrame:
    """Report each vector's matches within its label, its cluster, and whether it is retained."""
    return embeddings.link_vectors(read_corpus(spark, data_dir, "embeddings"), search)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The third marked ``held_out`` is excluded from training."""
    docs = read_corpus(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = language.identify_language(
        docs, language.fit_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "language.lang_pred",
        "language.score",
        array_join("language.languages.lang", ",").alias("languages"),
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = html.extract_main_text(
        read_corpus(spark, data_dir, "pages"), html.default_extractor()
    )
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets, with counts and a digest of those matching a known pattern."""
    detections = secrets.find_secrets(read_corpus(spark, data_dir))
    spans = detections.select("doc_id", col("secrets").alias("found"))
    base_spans = F.filter("found", lambda span: span["entropy"].isNull())
    return _build_span_report(spans, base_spans, [rule.kind for rule in secrets.RULES])


def warc_round_trip(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    layout: warc.Layout = warc.Layout(),
) -> DataFrame:
    """Write all pages to WARC archives, then read back and return the records."""
    archive_dir = (resolve_output_dir(spark, output) / "archives").uri
    warc.write_archives(read_corpus(spark, data_dir, "pages"), archive_dir, layout)
    return warc.resolve_revisits(warc.read_archives(spark, archive_dir)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("original_page").alias("refers_to"),
        "problem",
    )


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Return the packing plan without token ids. The default tokenizer is in ``$TOKENIZER_DIR``."""
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = packing.cut_into_pieces(
        docs, tokenizer_file, SEQUENCE_TOKENS, EOS_TOKEN_ID, keep_ids=False
    )
    return packing.pack_pieces(chunks, SEQUENCE_TOKENS)


def _build_span_report(
    spans: DataFrame, base_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("base", lambda span: span["kind"] == kind)
        return array_size(matching_spans).cast("long").alias(f"n_{kind}")

    return spans.withColumn("base", base_spans).select(
        "doc_id",
        *map(count_spans, kinds),
        sha2(listed(col("base")), 256).alias("base_sha256"),
        listed(col("found")).alias("spans"),
    )
