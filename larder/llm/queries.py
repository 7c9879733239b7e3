"""Reports that apply each corpus operator to a full table and return a flat DataFrame."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import license_scan, recipe
from larder.llm.decontamination import flag_contaminated
from larder.llm.minhash import MinHash
from larder.llm.mixing import mix_sources
from larder.llm.near_duplicates import group_near_duplicates
from larder.llm.secret_scan import DETECTORS, scan_secrets
from larder.llm.sharding import assign_shards
from larder.llm.tables import read_table, prepare_for_text_processing
from larder.llm.token_shards import write_token_shards
from larder.llm.tokenizer import Tokenizer
from larder.llm.toxicity import REJECT_THRESHOLD
from larder.llm.url_filter import classify_url
from larder.sources.scratch import scratch_path

# The reports count these findings separately because they can be verified with a plain text search.
BASE_SECRET_KINDS = ("assign", "access", "hex")
BASE_LICENSE_PHRASES = ("cc by", "general public license", "all rights reserved")


def shard_assignments(
    spark: SparkSession, data_dir: str, num_shards: int = 8
) -> DataFrame:
    """Return each document's shard and slot, with its size and checksum for verifying the written shards.

    ``law`` is the balancing strategy: equal row counts. Adding a shard would move every shard boundary, so
    ``grown_shard`` is null.
    """
    doc_stats_df = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "source",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
    )
    return assign_shards(doc_stats_df, num_shards).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
        "source",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the unencoded base findings.

    The span of an assignment runs from the start of its key to the end of its value.
    """
    scanned_df = _read_documents(spark, data_dir).select(
        "doc_id", scan_secrets("text").alias("scan")
    )
    all_findings = F.col("scan.findings")
    base_findings = F.filter(
        all_findings,
        lambda x: x["kind"].isin(*BASE_SECRET_KINDS) & (F.size(x["decodings"]) == 0),
    )
    kinds = F.lit([detector.kind for detector in DETECTORS])

    def count_findings(kind: str) -> Column:
        return (
            F.size(F.filter(base_findings, lambda x: x["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def to_sortable_span(finding: Column) -> Column:
        start = F.when(finding.kind == "assign", finding.match_start).otherwise(
            finding.start
        )
        label = F.concat_ws(":", finding.kind, start, finding.end)
        return F.struct(
            start,
            F.array_position(kinds, finding.kind),
            finding.end,
            label.alias("label"),
        )

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(findings, to_sortable_span))["label"], ","
        )

    return scanned_df.select(
        "doc_id",
        *map(count_findings, BASE_SECRET_KINDS),
        F.sha2(format_spans(base_findings), 256).alias("base_sha256"),
        format_spans(all_findings).alias("spans"),
        F.size(F.filter(all_findings, lambda x: F.size(x["decodings"]) > 0))
        .cast("long")
        .alias("n_encoded"),
        "scan.complete",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and flag the one to keep in each group."""
    return group_near_duplicates(
        _read_documents(spark, data_dir), 0.8, MinHash(shingle_words=4)
    )


def training_sequences(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as shuffled token shards (to a scratch path by default) and return the sequence index."""
    output_path = output_dir or scratch_path(spark, "training-shards")
    return write_token_shards(
        _read_documents(spark, data_dir), output_path, Tokenizer.from_file()
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule and terms."""
    urls_df = read_table(spark, data_dir, "pages").select(
        "page_id", classify_url("url", recipe.URL_RULES).alias("url")
    )
    return urls_df.select(
        "page_id", "url.host", "url.path", "url.rule", "url.verdict", "url.hits.*"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and base phrase positions, including phrases a longer rule suppresses."""
    rules = license_scan.load_default_rules()
    scanned_df = _read_documents(spark, data_dir).select(
        "doc_id", license_scan.scan_licenses("text", rules).alias("scan")
    )
    all_detections = F.col("scan.detections")
    base_rule_ids = [
        rule_id
        for rule_id, rule in enumerate(rules)
        if rule.pattern in BASE_LICENSE_PHRASES
    ]
    base_detections = F.filter(
        all_detections, lambda detection: detection["rule"].isin(base_rule_ids)
    )

    def format_labels(detections: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(detections["label"])), ",")

    return scanned_df.select(
        "doc_id",
        "scan.n_words",
        F.size(base_detections).cast("long").alias("n_base"),
        F.array_min(base_detections["first_word"]).alias("first_word"),
        F.array_max(base_detections["first_word"]).alias("last_word"),
        format_labels(base_detections).alias("base_labels"),
        format_labels(
            F.concat(base_detections, license_scan.drop_suppressed(all_detections))
        ).alias("labels"),
        license_scan.license_confidence(all_detections).alias("score"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its nearest labelled examples."""
    verdict = recipe.train_toxicity_model(spark, data_dir).judge("text")
    scored_df = _read_documents(spark, data_dir).select(
        "doc_id", recipe.is_held_out().alias("held_out"), verdict.alias("v")
    )
    predicted = (F.col("v.score") >= REJECT_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id", "held_out", "v.score", predicted.alias("predicted"), "v.evidence"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in a corpus-sized mixture, with its source's size and target."""
    docs_df, sources_df = mix_sources(
        _read_documents(spark, data_dir), recipe.source_weights
    )
    targets_df = F.broadcast(sources_df.withColumnRenamed("source", "name"))
    return docs_df.join(targets_df, F.expr("source <=> name")).selectExpr(
        "doc_id",
        "mix.size",
        "source_size",
        "target",
        "mix.size * mix.copies AS taken",
        "mix.copies",
        "source",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    return flag_contaminated(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_for_text_processing(read_table(spark, data_dir, "documents"))
