"""Entry points that run each corpus operator on a directory of tables with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_position,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from areal.llm.decontamination import detect_contamination
from areal.llm.exact_dedup import find_duplicate_groups
from areal.llm.jaccard import find_near_duplicate_groups
from areal.llm.language_model import fit_language_model, score_texts
from areal.llm.licenses import find_licenses
from areal.llm.secret_scan import BASE_RULES, find_secrets
from areal.llm.segmentation import sample_segmentations
from areal.llm.token_files import read_token_files, write_token_files
from areal.llm.toxicity import ToxicityModel, fit_toxicity, toxicity
from areal.llm.url_filter import classify_urls, url_contains_any_word
from areal.sources.scratch import scratch_path
from areal.sources.tables import load_with_stored_schema, spread

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 1
TOXICITY_THRESHOLD = 0.5
TOXICITY_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10

# Manually maintained URL rules: (host, path prefix, verdict).
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

# Keywords that flag a URL. A flag alone does not block it, but a path template is blocked if most
# of its URLs are flagged.
SUSPECT_WORDS = (
    "ads adult bet bets casino escort pills poker porn spam viagra xxx".split()
)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out(num_folds: int) -> Column:
    """Flag rows in the one fold held out from training. Null ids are never held out."""
    fold = crc32(col("doc_id").cast("string")) % num_folds
    return fold.eqNullSafe(0).alias("held_out")


def fit_on_training_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the toxicity model, excluding the held-out labels."""
    return fit_toxicity(docs, labels.filter(~held_out(TOXICITY_FOLDS)))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's highest-coverage license along with all of its license matches."""
    licenses_df = find_licenses(load_with_stored_schema(spark, data_dir, "documents"))
    coverage = array_max("matches.coverage")
    best_license = get(
        "matches.license", array_position("matches.coverage", coverage).cast("int") - 1
    )
    return licenses_df.select(
        "doc_id", best_license.alias("license"), coverage.alias("coverage"), "matches"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, ignoring whitespace."""
    return find_duplicate_groups(load_with_stored_schema(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and held-out flag."""
    docs, labels = (
        load_with_stored_schema(spark, data_dir, name)
        for name in ("documents", "labels")
    )
    score = toxicity(spark, fit_on_training_labels(docs, labels)).alias("score")
    scored_df = spread(docs).select("doc_id", held_out(TOXICITY_FOLDS), score)
    return scored_df.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to its path template."""
    rule_structs = (struct(*map(lit, rule)) for rule in URL_RULES)
    rules_df = spark.tvf.inline(array(*rule_structs)).toDF("host", "path", "verdict")
    return classify_urls(
        load_with_stored_schema(spark, data_dir, "pages"),
        rules_df,
        url_contains_any_word(SUSPECT_WORDS),
    )


def segmentation_samples(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample up to two distinct SentencePiece encodings per document, with round-trip checks."""
    docs = load_with_stored_schema(spark, data_dir, "documents")
    return sample_segmentations(docs, tokenizer_path(PIECE_MODEL, tokenizer_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each held-out document's log probability under a model trained on the other folds."""
    docs = load_with_stored_schema(spark, data_dir, "documents")
    is_held_out = held_out(LANGUAGE_MODEL_FOLDS)
    model = fit_language_model(docs.filter(~is_held_out), keep_texts=True)
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    return score_texts(model, docs.filter(is_held_out), with_kept=True).select(
        "doc_id",
        is_held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts and a digest for the base rules, plus all spans."""
    secrets_df = find_secrets(load_with_stored_schema(spark, data_dir, "documents"))
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    return secrets_df.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, and which items match."""
    docs, benchmark_df = (
        load_with_stored_schema(spark, data_dir, name)
        for name in ("documents", "benchmark")
    )
    sorted_item_ids = sort_array(col("item_ids").cast("array<string>"))
    return detect_contamination(docs, benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest id in its connected component of near-duplicates."""
    return find_near_duplicate_groups(
        load_with_stored_schema(spark, data_dir, "documents")
    )


def token_file_index(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents as token files and read back each one's offset, length and checksum."""
    docs = load_with_stored_schema(spark, data_dir, "documents")
    output_dir = scratch_path(spark, "tokens")
    tokenizer_file = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    write_token_files(docs, output_dir, tokenizer_file, END_ID, by_word=True)
    return read_token_files(spark, output_dir, packed=True).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
