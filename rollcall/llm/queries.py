"""Reports that apply each corpus operator to a directory's full ``documents`` or ``embeddings`` table.

The operators return texts, spans and token ids. These reports reduce them to counts and digests, which
are small enough to store and to compare between runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm import bpe, language, mixing, vector_search
from rollcall.llm.columns import WHITESPACE_PATTERN, text_or_empty
from rollcall.llm.exact_duplicates import DuplicateIndex
from rollcall.llm.licence_templates import BASE_TEMPLATES
from rollcall.llm.licences import scan_licences
from rollcall.llm.near_duplicates import near_duplicate_groups
from rollcall.llm.personal_data import find_personal_data
from rollcall.llm.recognizers import BASE_RECOGNIZERS
from rollcall.llm.repeated_passages import remove_repeated_passages
from rollcall.llm.token_counts import WordPieceAutomaton, count_tokens
from rollcall.llm.vocabularies import (
    read_ranks,
    read_word_pieces,
    resolve_vocabulary_path,
)
from rollcall.sources.scratch import create_scratch_folder

BYTE_PAIR_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_PIECES = "piece_bpe_32k.model"
STANDARD_MIX = mixing.MixConfig(
    mixing.cycled_weights([5, 2, 1]), share=1.0, max_epochs=3
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def standard_codec(tokenizer_dir: str | None = None) -> bpe.BytePairCodec:
    """Load the multilingual byte-level BPE codec."""
    return bpe.BytePairCodec(
        read_ranks(resolve_vocabulary_path(BYTE_PAIR_RANKS, tokenizer_dir))
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the corpus is ``held_out`` from training to measure accuracy."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_documents(spark, data_dir).withColumn("held_out", held_out)
    profiles = language.learn_profiles(docs.filter(~F.col("held_out")))
    return language.identify_language(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize licence matches per document: base template positions and labels, all labels, and the top score."""

    def join_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    notices = F.col("notices")
    base_notices = F.filter(
        notices, lambda notice: notice["template"] < len(BASE_TEMPLATES)
    )
    return scan_licences(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_notices).cast("bigint").alias("n_base"),
        F.array_min(base_notices["start"]).alias("first_word"),
        F.array_max(base_notices["start"]).alias("last_word"),
        join_labels(base_notices).alias("base_labels"),
        join_labels(notices).alias("labels"),
        F.coalesce(F.array_max(notices["score"]), F.lit(0.0)).alias("score"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its exact-duplicate group, marking the largest id in each group as kept."""
    index = DuplicateIndex(
        spark,
        f"{data_dir}/documents.parquet",
        create_scratch_folder(spark, "exact-duplicates"),
    )
    text_sha256 = F.lower(F.hex("digest")).alias("text_sha256")
    return (
        index.catch_up()
        .decisions()
        .select("doc_id", "keep_id", "group_size", "kept", text_sha256)
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every fiftieth embedding by quantized inner product, excluding self-matches."""
    vectors = vector_search.quantize_embeddings(
        spark.read.parquet(f"{data_dir}/embeddings.parquet"), scale=256
    )
    return vector_search.top_k_inner_product(
        vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word allocation in a corpus-sized mix, with source weights cycling through 5, 2, 1."""
    return mixing.plan_mix(read_documents(spark, data_dir), STANDARD_MIX)


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded bytes."""
    return bpe.round_trip(
        read_documents(spark, data_dir), standard_codec(tokenizer_dir)
    ).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have Jaccard similarity >= 0.75, marking the smallest id as kept."""
    return near_duplicate_groups(read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in passages of 50+ words found in an earlier document, and hash the rest."""
    normalized_text = F.trim(
        F.regexp_replace(text_or_empty(F.col("kept_text")), WHITESPACE_PATTERN, " ")
    )
    cleaned = remove_repeated_passages(read_documents(spark, data_dir))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words, greedy WordPiece tokens and unknown tokens in each document."""
    automaton = WordPieceAutomaton(
        read_word_pieces(resolve_vocabulary_path(WORD_PIECES, tokenizer_dir))
    )
    return count_tokens(read_documents(spark, data_dir), automaton).select(
        "doc_id", "n_words", "n_tokens", "n_unknown"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and hash each document's email, IP address, card and phone spans, and list the PII spans of all kinds."""

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]
    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )
