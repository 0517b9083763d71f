"""Detect personal data (PII) using only built-in Spark functions, in one pass without a shuffle.

Regular expressions find candidate spans, validators such as the Luhn and mod-97 checksums verify them, and
context keywords adjust their scores. Spark returns regex matches without their offsets, so offsets are
derived from prefix sums of the lengths of the matches and the gaps between them.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.json_values import bind
from rollcall.llm.columns import quoted_col, columns_except, text_or_empty
from rollcall.llm.recognizers import RECOGNIZERS, Recognizer

CONTEXT_CHARACTERS = 40
CONTEXT_WEIGHT = 0.2

_PREFIX_SUM_BLOCK_SIZE = 256


def _prefix_sums(values: Column) -> Column:
    """Compute inclusive prefix sums of an integer array, working in blocks because each append copies the array."""

    def scan(initial: Column, terms: Column) -> Column:
        return F.aggregate(
            terms,
            F.array(initial),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )

    def split_into_blocks(terms: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(terms), F.lit(1)), F.lit(_PREFIX_SUM_BLOCK_SIZE)
        )
        return F.transform(
            starts, lambda start: F.slice(terms, start, _PREFIX_SUM_BLOCK_SIZE)
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), lambda acc, x: acc + x)
        )
        offsets = F.slice(scan(F.lit(0), totals), 1, F.size(blocks))
        return F.flatten(
            F.zip_with(
                offsets,
                blocks,
                lambda offset, block: F.slice(
                    scan(offset, block), 2, _PREFIX_SUM_BLOCK_SIZE
                ),
            )
        )

    return bind(bind(values, split_into_blocks), scan_blocks)


def _contains_keyword(context: Column, keywords: Sequence[str]) -> Column:
    if not keywords:
        return F.lit(0)
    return context.rlike(
        rf"(?iu)(?<!\p{{L}})(?:{'|'.join(map(re.escape, keywords))})(?!\p{{L}})"
    ).cast("int")


def _candidate_spans(
    text: Column, recognizer: Recognizer, recognizer_idx: int
) -> Column:
    """Return leftmost non-overlapping matches as spans, or null if there are none. Invalid matches get a null score."""
    pattern = F.lit(recognizer.pattern)

    def build_span(match: Column, end: Column, before: Column, after: Column) -> Column:
        context_size = F.lit(CONTEXT_CHARACTERS)
        context = F.concat_ws(
            "\n", F.right(before, context_size), F.left(after, context_size)
        )
        polarity = _contains_keyword(
            context, recognizer.supporting
        ) - _contains_keyword(context, recognizer.opposing)
        score = F.round(
            F.greatest(
                F.least(recognizer.score + CONTEXT_WEIGHT * polarity, F.lit(1.0)),
                F.lit(0.0),
            ),
            6,
        )
        return F.struct(
            (end - F.length(match)).alias("start"),
            F.lit(recognizer_idx).alias("order"),
            end.alias("end"),
            F.lit(recognizer.kind).alias("kind"),
            (
                F.when(recognizer.confirms(match), score)
                if recognizer.confirms
                else score
            ).alias("score"),
        )

    def build_spans(matches: Column, gaps: Column) -> Column:
        segment_lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return bind(
            _prefix_sums(segment_lengths),
            lambda ends: F.transform(
                matches,
                lambda match, i: build_span(match, ends[i], gaps[i], gaps[i + 1]),
            ),
        )

    def locate_matches(matches: Column) -> Column:
        return F.when(
            F.size(matches) > 0,
            bind(F.split(text, pattern), lambda gaps: build_spans(matches, gaps)),
        )

    return F.when(
        text.contains(recognizer.marker),
        bind(F.regexp_extract_all(text, pattern, 0), locate_matches),
    )


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add or replace a ``spans`` column listing the personal data found in each full text.

    Each span has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, and a ``score``. Spans
    are sorted by start, then by ``recognizers`` order; different kinds may overlap. Matches that fail
    validation are dropped, and their substrings are not retried. Within 40 characters, but not past an
    adjacent match of the same kind, a supporting keyword adds 0.2 and an opposing keyword subtracts 0.2.
    Null and empty texts have no spans. Duplicate rows are preserved.
    """
    text = text_or_empty(quoted_col(docs, text_column))
    spans_by_kind = F.array(
        *(
            _candidate_spans(text, recognizer, i)
            for i, recognizer in enumerate(recognizers)
        )
    )
    accepted = F.filter(
        F.flatten(F.array_compact(spans_by_kind)),
        lambda span: span["score"] >= min_score,
    )
    fields = ("kind", "start", "end", "score")
    spans = F.transform(
        F.sort_array(accepted),
        lambda span: F.struct(*(span[name].alias(name) for name in fields)),
    )
    # Wrap the expression in explode() so Spark evaluates it once, even with multiple downstream references.
    return docs.select(
        *columns_except(docs, ["spans"]), F.explode(F.array(spans)).alias("spans")
    )
