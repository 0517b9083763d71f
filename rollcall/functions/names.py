"""Normalized name keys and the identity hash used to match a person across terms."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Polish accented letters and their ASCII replacements in name keys.
POLISH_LETTERS = ("ąćęłńóśźż", "acelnoszz")


def fold_diacritics(name: Column, letters: tuple[str, str] = POLISH_LETTERS) -> Column:
    """Lowercase the name and replace accented characters using the ``letters`` mapping."""
    return F.translate(F.lower(name), *letters)


def name_key(name: Column, letters: tuple[str, str] = POLISH_LETTERS) -> Column:
    """Normalize a name to a-z and single spaces after folding diacritics.

    Persisted person ids depend on this exact behaviour: hyphens and unmapped accented letters are removed,
    and leading and trailing spaces are not trimmed.
    """
    return F.regexp_replace(
        F.regexp_replace(fold_diacritics(name, letters), "[^a-z ]+", ""), " {2,}", " "
    )


def person_id(
    first_name: Column,
    last_name: Column,
    birth_date: Column,
    letters: tuple[str, str] = POLISH_LETTERS,
) -> Column:
    """Return the SHA-256 of both name keys and the birth date. Null inputs are skipped, so it is never null."""
    name_keys = [name_key(name, letters) for name in (first_name, last_name)]
    return F.sha2(F.concat_ws("|", *name_keys, birth_date), 256)


def deletion_variants(word: Column, max_deletions: int) -> Column:
    """Generate all distinct strings formed by deleting up to ``max_deletions`` characters from ``word``.

    Two words within that edit distance always share a variant.
    """

    def delete_one_char(text: Column) -> Column:
        # The last position is past the end of the string, so the original text is included as a variant.
        positions = F.sequence(F.lit(1), F.length(text) + 1)
        return F.transform(
            positions, lambda position: F.overlay(text, F.lit(""), position, F.lit(1))
        )

    variants = F.array(word)
    for _ in range(max_deletions):
        variants = F.array_distinct(F.flatten(F.transform(variants, delete_one_char)))
    return variants
