"""Jobs that apply each corpus operator to a full source table and return a compact per-row report.

The tables are ``documents (doc_id, text, lang, source, n_chars)``, ``pages (page_id, url, html)``,
``labels (doc_id, quality)`` and ``benchmark (item_id, text)``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    to_json,
    transform,
)

from martlet.llm.corpus import in_fold, read_table
from martlet.llm.decontamination import measure_contamination
from martlet.llm.language_id import fit_language_profiles, identify_language
from martlet.llm.license_texts import TEMPLATES
from martlet.llm.licenses import scan_licenses
from martlet.llm.line_dedup import dedup_lines
from martlet.llm.main_text import extract_main_text
from martlet.llm.mixing import build_mixing_plan
from martlet.llm.personal_data import PII_KINDS, find_personal_data
from martlet.llm.quality_classifier import fit_quality_model, quality_features
from martlet.llm.quality_rules import assess_quality
from martlet.llm.simhash import simhash_groups
from martlet.sources.scratch import checkpoint_table

# Assigned round-robin to the sources, sorted by code point.
SOURCE_WEIGHTS = (1, 2, 3)
QUALITY_THRESHOLD = 0.3
# Licence names whose matches are reported separately by the licence scan.
BASE_PHRASES = {
    "mit": "under the MIT License",
    "apache-2": "Apache License, Version 2",
    "cc-by-nc": "CC BY-NC",
}


def personal_data_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's unobfuscated PII counts and digest, and all of its PII spans."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter(plain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    scanned = find_personal_data(read_table(spark, source_dir, "documents"))
    plain_spans = F.filter("personal_data", lambda span: ~span["disguised"])
    return scanned.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in PII_KINDS),
        sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(col("personal_data")).alias("spans"),
    )


def main_text_extraction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract each page's main text and report its length in code points."""
    texts = extract_main_text(read_table(spark, source_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def quality_classification(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out 20% from training.

    Documents labelled with quality 1 are the known positives. All other labels are ignored.
    """
    docs = read_table(spark, source_dir, "documents")
    features = checkpoint_table(
        quality_features(docs, "doc_id", in_fold(0, 5).alias("held_out"))
    )
    training = features.filter("NOT held_out")
    positive_ids = (
        read_table(spark, source_dir, "labels").filter("quality = 1").select("doc_id")
    )
    model = fit_quality_model(
        training.join(positive_ids, "doc_id", "left_semi"), training
    )
    scored = features.select(
        "doc_id", "held_out", model.score(col("features")).alias("score")
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.withColumns({"predicted": predicted, "class_prior": lit(model.prior)})


def license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's ``BASE_PHRASES`` positions, licence labels and maximum coverage."""

    def is_base(finding: Column) -> Column:
        keys = [
            f"{label}:{TEMPLATES[label].index(text)}"
            for label, text in BASE_PHRASES.items()
        ]
        return concat_ws(":", finding["label"], finding["template"]).isin(keys)

    def format_labels(findings: Column) -> Column:
        return array_join(sort_array(array_distinct(findings["label"])), ",")

    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    all_findings = col("licenses")
    base_findings = F.filter("licenses", is_base)
    return scan_licenses(docs).select(
        "doc_id",
        "n_words",
        size(base_findings).cast("long").alias("n_base"),
        array_min(base_findings["start"]).alias("first_word"),
        array_max(base_findings["start"]).alias("last_word"),
        format_labels(base_findings).alias("base_labels"),
        format_labels(all_findings).alias("labels"),
        coalesce(array_max(all_findings["coverage"]), lit(0.0)).alias("score"),
    )


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's base rule counts, filter decision and robust distance."""
    assessed = assess_quality(read_table(spark, source_dir, "documents"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return assessed.select(
        "doc_id", *count_cols, "base_failed", "kept", "peers", "distance"
    )


def source_mixing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the words sampled per document for a corpus-sized mix using ``SOURCE_WEIGHTS``."""
    plan = build_mixing_plan(read_table(spark, source_dir, "documents"), SOURCE_WEIGHTS)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def line_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate three-line passages across the corpus, keeping the first occurrence."""
    return dedup_lines(read_table(spark, source_dir, "documents"))


def language_identification(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = read_table(spark, source_dir, "documents").withColumn(
        "held_out", in_fold(2, 4)
    )
    profiles = fit_language_profiles(docs.filter("NOT held_out"))
    predictions = identify_language(docs.select("doc_id", "held_out", "text"), profiles)
    return predictions.select(
        "doc_id", "held_out", "lang_pred", col("lang_score").alias("score")
    )


def simhash_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's hex SimHash fingerprint and the smallest id of its near duplicates."""
    groups = simhash_groups(read_table(spark, source_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def benchmark_decontamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's benchmark overlap: matched word count, spans and benchmark items."""
    docs, benchmark = (
        read_table(spark, source_dir, name) for name in ("documents", "benchmark")
    )
    return measure_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        to_json("hit_spans").alias("hit_spans"),
    )


JOBS = (
    personal_data_scan,
    main_text_extraction,
    quality_classification,
    license_scan,
    quality_rules,
    source_mixing,
    line_dedup,
    language_identification,
    simhash_dedup,
    benchmark_decontamination,
)
