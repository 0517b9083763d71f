"""Discover policy subjects by clustering a word co-occurrence graph.

Edges are weighted by the number of distinct texts in which two words co-occur. Each word starts in its own
cluster. In each iteration, a cluster finds its most significantly associated neighbour by t-score and merges
into it if that neighbour is larger. The clusters that remain at convergence are the subjects. All processing
uses DataFrames, with no limit on the vocabulary size or the number of subjects.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.measures import pct
from rollcall.functions.text import extract_words
from rollcall.operators.cohesion import voting_clubs
from rollcall.operators.graphs import find_roots
from rollcall.operators.skew import broadcast_if_small, top_k_per_group, join_aggregate
from rollcall.schemas import VOTING_KEY
from rollcall.sources.scratch import (
    Stage,
    materialize,
    staging,
    make_iteration_materializer,
)

# Two words co-occur if they are at most this many positions apart among a text's distinct words.
_COOCCURRENCE_WINDOW = 4


def extract_voting_words(voting_meta: DataFrame) -> DataFrame:
    """Return the distinct ``words`` in each voting's full title and description, in order of first occurrence."""
    return voting_meta.select(
        *VOTING_KEY,
        F.array_distinct(extract_words("title", "description")).alias("words"),
    ).distinct()


def _cooccurrence_edges(
    texts: DataFrame, max_doc_freq: float, stage: Stage
) -> DataFrame:
    """Count the distinct texts in which words ``a`` and ``b`` co-occur, emitting each edge in both directions.

    Uninformative words are dropped: those in only one text, and boilerplate whose share of texts exceeds ``max_doc_freq``.
    """
    doc_counts = texts.select(F.explode("words").alias("a")).groupBy("a").count()
    vocab = broadcast_if_small(
        stage(
            doc_counts.filter(
                F.col("count").between(2, max_doc_freq * texts.count())
            ).select("a")
        )
    )
    tokens = (
        texts.select("words")
        .distinct()
        .select("words", F.posexplode("words").alias("place", "a"))
    )
    context_word = F.explode(
        F.slice("words", F.col("place") + 2, _COOCCURRENCE_WINDOW)
    ).alias("b")
    pairs = tokens.select("a", context_word).groupBy("a", "b").count()
    pairs = pairs.join(vocab, "a", "left_semi").join(vocab.toDF("b"), "b", "left_semi")
    symmetric_pairs = pairs.select(
        F.explode(F.create_map("a", "b", "b", "a")).alias("a", "b"), "count"
    )
    return stage(symmetric_pairs.groupBy("a", "b").agg(F.sum("count").alias("n_links")))


def _weighted_degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.sum("n_links").alias("size_a"))


def _find_group_merges(edges: DataFrame, total_weight: int) -> DataFrame:
    """Return each cluster as a ``node`` whose ``parent`` is the larger cluster it merges into, or null."""
    degrees = _weighted_degrees(edges)
    with_degrees = join_aggregate(
        join_aggregate(edges, degrees, ["a"]), degrees.toDF("b", "size_b"), ["b"]
    )
    t_score = (
        F.col("n_links")
        - F.col("size_a").cast("double") * F.col("size_b") / total_weight
    ) / F.sqrt("n_links")
    is_larger = F.struct("size_b", "b") > F.struct(
        F.col("size_a").alias("size_b"), F.col("a").alias("b")
    )
    candidate = F.struct(t_score, "size_b", "b", is_larger.alias("is_larger"))
    best = F.max(F.when((F.col("a") != F.col("b")) & (t_score > 0), candidate))
    return with_degrees.groupBy(F.col("a").alias("node")).agg(
        F.when(best["is_larger"], best["b"]).alias("parent")
    )


def _relabel_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    return (
        df.join(roots.toDF(column, "root"), column)
        .drop(column)
        .withColumnRenamed("root", column)
    )


def _cluster_words(edges: DataFrame, total_weight: int) -> DataFrame:
    """Assign each ``word`` to a ``subject`` cluster, labelled with one of the cluster's words."""
    materialize_edges, materialize_merges, materialize_clusters = (
        make_iteration_materializer(edges.sparkSession) for _ in range(3)
    )
    clusters = edges.select(
        F.col("a").alias("word"), F.col("a").alias("subject")
    ).distinct()
    while (
        not (merges := materialize_merges(_find_group_merges(edges, total_weight)))
        .dropna()
        .isEmpty()
    ):
        roots = find_roots(merges).select("node", "root")
        clusters = materialize_clusters(_relabel_with_roots(clusters, "subject", roots))
        contracted = _relabel_with_roots(
            _relabel_with_roots(edges, "a", roots), "b", roots
        )
        edges = materialize_edges(
            contracted.groupBy("a", "b").agg(F.sum("n_links").alias("n_links"))
        )
    return clusters


def learn_lexicon(texts: DataFrame, max_doc_freq: float = 0.2) -> DataFrame:
    """Materialize a table mapping each informative ``word`` to a ``subject_id``, a hash of one of the subject's words.

    ``salience`` is a word's weighted degree within its subject, and ``weight`` is that as a fraction of its total.
    """
    with staging(texts.sparkSession) as stage:
        edges = _cooccurrence_edges(texts, max_doc_freq, stage)
        clusters = _cluster_words(edges, edges.agg(F.sum("n_links")).first()[0] or 1)
        labelled = edges.join(clusters.toDF("a", "subject"), "a").join(
            clusters.toDF("b", "other_subject"), "b"
        )
        internal_degree = F.sum(
            F.when(
                F.col("subject") == F.col("other_subject"), F.col("n_links")
            ).otherwise(0)
        )
        by_word = labelled.groupBy(
            F.col("a").alias("word"), F.xxhash64("subject").alias("subject_id")
        )
        return materialize(
            by_word.agg(
                (internal_degree / F.sum("n_links")).alias("weight"),
                internal_degree.alias("salience"),
            )
        )


def assign_subjects(
    texts: DataFrame, lexicon: DataFrame, n_keywords: int = 5
) -> DataFrame:
    """Return each voting's top-scoring subject and its ``keywords``. Votings with no word in the lexicon are omitted."""
    top_words = top_k_per_group(
        lexicon, ["subject_id"], [F.desc("salience"), "word"], n_keywords
    )
    keywords = top_words.groupBy("subject_id").agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("position", "word")))["word"], ", "
        ).alias("keywords")
    )
    known_words = texts.select(*VOTING_KEY, F.explode("words").alias("word")).join(
        broadcast_if_small(lexicon), "word"
    )
    scores = known_words.groupBy(*VOTING_KEY, "subject_id").agg(
        F.round(F.sum("weight"), 6).alias("score")
    )
    subjects = top_k_per_group(scores, VOTING_KEY, [F.desc("score"), "subject_id"])
    return join_aggregate(subjects, keywords, ["subject_id"]).select(
        *VOTING_KEY, "subject_id", "keywords"
    )


def discover_subjects(voting_meta: DataFrame) -> DataFrame:
    """Learn the subjects from all votings and assign a subject to each voting."""
    texts = materialize(extract_voting_words(voting_meta))
    return assign_subjects(texts, learn_lexicon(texts))


def cohesion_by_subject(party_lines: DataFrame, subjects: DataFrame) -> DataFrame:
    """Compute each club's pooled cohesion per subject and the difference from its cohesion over the whole term.

    Votings without a subject are grouped under a null ``subject_id``.
    """
    totals = (
        voting_clubs(party_lines)
        .join(subjects, VOTING_KEY, "left")
        .groupBy("term", "club", "subject_id", "keywords")
        .agg(
            F.count("*").alias("n_votings"),
            F.sum("max_votes").alias("led"),
            F.sum("voted_count").alias("n_cast"),
        )
    )
    club_window = Window.partitionBy("term", "club")
    cohesion = pct(F.col("led"), F.col("n_cast"))
    term_cohesion = pct(
        F.sum("led").over(club_window), F.sum("n_cast").over(club_window)
    )
    return totals.withColumns(
        {"cohesion_pct": cohesion, "above_club_average": cohesion - term_cohesion}
    ).drop("led")
