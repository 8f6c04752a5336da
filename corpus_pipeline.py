"""Pipeline that filters, deduplicates, decontaminates and tokenizes raw documents for training.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` holds the tables `documents`, `labels` and
`benchmark`. All stages but the last filter rows and leave their columns unchanged. Every stage
returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from areal.llm.decontamination import detect_contamination
from areal.llm.exact_dedup import drop_exact_duplicates
from areal.llm.jaccard import find_near_duplicate_groups
from areal.llm.queries import (
    PIECE_MODEL,
    TOXICITY_THRESHOLD,
    fit_on_training_labels,
    tokenizer_path,
)
from areal.llm.segmentation import sample_segmentations
from areal.llm.stages import stored, without
from areal.llm.toxicity import toxicity
from areal.sources.tables import load_with_stored_schema


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as more likely toxic than not. Null and empty texts are kept."""
    model = fit_on_training_labels(
        docs, load_with_stored_schema(spark, sf_dir, "labels")
    )
    return docs.filter(toxicity(spark, model) < TOXICITY_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the lowest id.

    All null and blank texts collapse to a single row, as do fully identical rows.
    """
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate group. Rows with no words or no id are kept."""
    return without(
        docs, find_near_duplicate_groups(docs).filter("component_id != doc_id")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark.

    Rows that share an id, including null, are dropped together. Texts with no words are kept.
    """
    contamination_df = detect_contamination(
        docs, load_with_stored_schema(spark, sf_dir, "benchmark")
    )
    return without(docs, contamination_df.filter("contaminated"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample two distinct segmentations per text, or one empty one for a null or empty text."""
    return sample_segmentations(docs, tokenizer_path(PIECE_MODEL))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing intermediate results to shared storage."""
    *filter_stages, (_, final_stage) = STAGES
    docs = load_with_stored_schema(spark, sf_dir, "documents")
    for _, stage in filter_stages:
        docs, _ = stored(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
