"""Pipeline that converts the raw ``documents`` table in a directory into token ids for training.

Each stage takes the session, the previous stage's output and the input directory. Its result is materialized
as Parquet in the shared scratch directory, so losing an executor does not recompute earlier stages.
Stages that run Python UDFs also apply ``SMALL_ARROW_BATCH_SETTINGS``, unless the session already sets a batch size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm import bpe, language, mixing
from rollcall.llm.columns import text_or_empty
from rollcall.llm.exact_duplicates import drop_exact_duplicates
from rollcall.llm.near_duplicates import drop_near_duplicates
from rollcall.llm.queries import STANDARD_MIX, read_documents, standard_codec
from rollcall.session import SMALL_ARROW_BATCH_SETTINGS, apply_default_settings
from rollcall.sources.scratch import materialize, staging

# Below this score, almost none of a text's n-grams occur in the best-matching language profile.
MIN_LANGUAGE_SCORE = 0.2


def _wrap_input_row(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the full row as a struct, so operators cannot overwrite the original values."""
    return docs.select(F.struct("*").alias("document"), *columns)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Learn language profiles from labelled documents and drop documents with no letters or no matching profile.

    If no document is labelled, keep every document that contains a letter.
    """
    apply_default_settings(spark, SMALL_ARROW_BATCH_SETTINGS)
    profiles = language.learn_profiles(docs)
    if not profiles:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    predictions = language.identify_language(_wrap_input_row(docs, "text"), profiles)
    is_known = (F.col("lang_pred") != language.UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return predictions.filter(is_known).select("document.*")


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by text, keeping the largest id in each group."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates, keeping the smallest id in each cluster."""
    apply_default_settings(spark, SMALL_ARROW_BATCH_SETTINGS)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of words. Repeated documents keep their id."""
    mixed = mixing.mix_sources(
        _wrap_input_row(docs, "doc_id", "text", "source"), STANDARD_MIX
    )
    document = (
        F.col("document")
        .withField("text", F.col("text"))
        .withField("n_chars", F.length("text").cast("bigint"))
    )
    return mixed.select(document.alias("document")).select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and flag whether its token ids decode back to the original text."""
    apply_default_settings(spark, SMALL_ARROW_BATCH_SETTINGS)
    is_lossless = F.col("decoded") == text_or_empty(F.col("text")).cast("binary")
    return bpe.round_trip(docs, standard_codec()).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        is_lossless.alias("is_lossless"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("byte_pair_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Intermediate stage outputs are deleted; only the final output is kept."""
    docs = read_documents(spark, sf_dir)
    *cleaning_stages, (_, final_stage_fn) = STAGES
    with staging(spark) as stage:
        for _, stage_fn in cleaning_stages:
            docs = stage(stage_fn(spark, docs, sf_dir))
        return materialize(final_stage_fn(spark, docs, sf_dir))
