"""Build a training mix from the raw documents: filter, deduplicate, decontaminate and mix.

Each stage consumes the output of the previous one. All stages preserve the schema except the last,
which adds ``copy``. See each stage's underlying operator for how it handles nulls, ties and
duplicate rows. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from martlet.llm.command_line import run_single_job
from martlet.llm.corpus import read_table
from martlet.llm.decontamination import drop_contaminated
from martlet.llm.jobs import SOURCE_WEIGHTS
from martlet.llm.line_dedup import drop_repeated_lines
from martlet.llm.mixing import mix_sources
from martlet.llm.quality_rules import drop_low_quality
from martlet.llm.simhash import drop_near_duplicates
from martlet.sources.scratch import RollingCheckpoint


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers within each language and source."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line passages, keeping the first, and drop documents left empty."""
    return drop_repeated_lines(docs)


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a 10-gram of a benchmark item, or all of a shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights, with one row per copy."""
    return mix_sources(docs, SOURCE_WEIGHTS)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_dedup", simhash_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the documents, saving each result to the shared checkpoint directory."""
    checkpoint = RollingCheckpoint(spark)
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint.save(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    run_single_job("corpus_pipeline", run)
