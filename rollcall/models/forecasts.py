"""Logistic regression models that predict whether a motion passes and whether a member serves in the next term."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.dates import vote_day
from rollcall.functions.measures import has_passed
from rollcall.functions.text import extract_words
from rollcall.models.evaluation import Evaluation, area_under_roc, is_held_out
from rollcall.operators.lines import follows_line, with_member_party_line
from rollcall.operators.loyalty import loyalty_counts
from rollcall.operators.packing import pack_bitmaps
from rollcall.operators.skew import join_aggregate
from rollcall.schemas import MEMBER_KEY, VOTING_KEY
from rollcall.sources.scratch import materialize

# The only voting columns the outcome model may use as features.
_MOTION_TEXT_COLUMNS = ("title", "topic", "description")
_MOTION_CATEGORICAL_COLUMNS = ("kind", "majority_type", "sitting_day")

_N_HASHED_FEATURES = 2**15
# L2 penalty relative to the summed loss, so its effect decreases as the training set grows.
_REGULARIZATION = 10.0
# Train until the loss converges; the iteration limit is effectively disabled.
_CONVERGENCE_PARAMS = {"tol": 1e-5, "maxIter": 2**31 - 1}


def _fit_and_evaluate(examples: DataFrame, key: list[str], label: str) -> Evaluation:
    """Fit a logistic regression of ``label`` on ``features`` using the training rows, and score the ``held_out`` rows."""
    examples = materialize(examples.select(*key, label, "held_out", "features"))
    training = examples.filter(~F.col("held_out")).select(
        "features", F.col(label).cast("double").alias("label")
    )
    held_out = examples.filter("held_out")
    if n_examples := training.count():
        regression = LogisticRegression(
            regParam=_REGULARIZATION / n_examples,
            standardization=False,
            **_CONVERGENCE_PARAMS,
        )
        scored = regression.fit(training).transform(held_out)
        # Round away floating-point differences caused by task completion order, so reruns are reproducible.
        probability = F.round(vector_to_array(F.col("probability"))[1], 6)
    else:
        scored, probability = held_out, F.lit(0.5)
    predictions = scored.select(*key, label, probability.alias("probability"))
    return Evaluation(predictions, area_under_roc(predictions, label))


def _motion_tokens() -> Column:
    """Return a motion's distinct words and categorical values, each prefixed with its source column name."""

    def add_prefix(name: str, values: Column) -> Column:
        return F.transform(values, lambda value: F.concat_ws(":", F.lit(name), value))

    text_tokens = [
        add_prefix(name, extract_words(name)) for name in _MOTION_TEXT_COLUMNS
    ]
    categorical_tokens = [
        add_prefix(name, F.array(F.col(name).cast("string")))
        for name in _MOTION_CATEGORICAL_COLUMNS
    ]
    return F.concat(*text_tokens, *categorical_tokens)


def predict_outcomes(voting_meta: DataFrame) -> Evaluation:
    """Predict whether a motion passes from its text and categorical features, for a 20% holdout of decided votings."""
    motions = (
        voting_meta.filter(has_passed().isNotNull())
        .select(
            *VOTING_KEY,
            *_MOTION_TEXT_COLUMNS,
            *_MOTION_CATEGORICAL_COLUMNS,
            has_passed().alias("passed"),
        )
        .distinct()
        .withColumns(
            {
                "held_out": is_held_out(5, "sitting", "vote_id"),
                "tokens": _motion_tokens(),
            }
        )
    )
    hasher = HashingTF(
        inputCol="tokens",
        outputCol="features",
        numFeatures=_N_HASHED_FEATURES,
        binary=True,
    )
    return _fit_and_evaluate(hasher.transform(motions), VOTING_KEY, "passed")


def _member_features() -> dict[str, Column]:
    """Return the member features available at the end of a term, each scaled to roughly unit variance."""
    return {
        "seated": F.col("active").cast("double") * 4,
        "in_club": F.isnotnull("club").cast("double"),
        "birth_decade": F.year(vote_day(F.col("birth_date"))) / 10,
        "mandate": F.log1p(F.abs(F.col("number_of_votes").cast("double"))),
        "time_served": F.log("n_ballots"),
        "turnout": F.try_divide("n_voted", "n_ballots") * 10,
        "loyalty": F.try_divide("n_agree", "n_compared") * 10,
    }


def predict_return(mps: DataFrame, ballots: DataFrame) -> Evaluation:
    """Predict whether each member in a 20% holdout serves in the next term, where data for that term exists.

    Features are centred on each term's training mean so that they are comparable across terms.
    """
    roster_cols = ["person_id", "active", "club", "birth_date", "number_of_votes"]
    roster = materialize(mps.select(*MEMBER_KEY, *roster_cols).distinct())
    next_term_members = roster.select(
        (F.col("term") - 1).alias("term"), "person_id", F.lit(True).alias("returned")
    ).distinct()
    raw_features = _member_features()
    members = materialize(
        roster.join(
            loyalty_counts(
                with_member_party_line(pack_bitmaps(ballots)), follows_line()
            ),
            MEMBER_KEY,
            "left",
        )
        .join(next_term_members, ["term", "person_id"], "left")
        .fillna(False, "returned")
        .select(
            *MEMBER_KEY,
            "returned",
            *(feature.alias(name) for name, feature in raw_features.items()),
        )
        .withColumn("held_out", is_held_out(5, "mp_id"))
    )
    term_means = (
        members.groupBy("term")
        .agg(
            *(
                F.avg(F.when(~F.col("held_out"), F.col(name))).alias(f"mean_{name}")
                for name in raw_features
            )
        )
        .join(next_term_members.select("term").distinct(), "term", "left_semi")
    )
    features = {
        f"{name}_above_mean": F.zeroifnull(F.col(name) - F.col(f"mean_{name}"))
        for name in raw_features
    }
    features |= {f"{name}_unknown": F.isnull(name) for name in raw_features}
    examples = join_aggregate(members, term_means, ["term"]).withColumns(features)
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return _fit_and_evaluate(assembler.transform(examples), MEMBER_KEY, "returned")
