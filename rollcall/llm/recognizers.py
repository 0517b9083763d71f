"""PII recognizers: regex patterns, validators, and context words that raise or lower a match's score.

The patterns use possessive quantifiers and match only from the start of a character run. They find the same
matches as their backtracking equivalents, but in linear time and without recursion, even on very long runs of
letters or digits.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string ends in a valid Luhn check digit."""

    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (index % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0


def passes_mod_97(code: Column) -> Column:
    """Check that an uppercase alphanumeric code is 1 mod 97 with its first four characters moved last (ISO 7064)."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.concat(F.substr(code, F.lit(5)), F.substring(code, 1, 4))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card(value: Column) -> Column:
    return F.when(
        F.length(_extract_digits(value)).between(14, 19),
        passes_luhn(_extract_digits(value)),
    ).otherwise(False)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


def _is_iban(value: Column) -> Column:
    code = F.replace(value, F.lit(" "))
    return F.length(code).between(15, 34) & passes_mod_97(code)


def _is_social_security_number(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|-0000")


class Recognizer(NamedTuple):
    """A detection rule for one kind of PII.

    A match of ``pattern`` that passes the ``confirms`` validator gets the initial ``score``.
    Every match contains ``marker``.
    """

    kind: str
    pattern: str
    score: float
    confirms: Callable[[Column], Column] | None = None
    marker: str = ""
    supporting: tuple[str, ...] = ()
    opposing: tuple[str, ...] = ()


_CARD_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "karte",
    "kreditkarte",
    "carte",
    "tarjeta",
)
_PHONE_WORDS = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_SERIAL_NUMBER_WORDS = ("order", "invoice", "serial", "tracking", "isbn")

# These kinds are identified by format alone: at the default threshold, context words never suppress a match.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        marker="@",
        supporting=("email", "mail", "contact", "kontakt", "courriel", "correo"),
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        0.7,
        _is_ip,
        supporting=("ip", "address", "host", "client", "server", "login"),
        opposing=("version", "release", "section"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        0.8,
        _is_card,
        "",
        _CARD_WORDS,
        _SERIAL_NUMBER_WORDS,
    ),
    Recognizer(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", 0.7, _is_phone, "+", _PHONE_WORDS
    ),
)

EXTRA_RECOGNIZERS = (
    Recognizer(
        "iban",
        r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}"
        r"(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[0-9][A-Z0-9]{0,2})?)(?![A-Za-z0-9])",
        0.8,
        _is_iban,
        supporting=("iban", "account", "bank", "konto", "compte", "cuenta"),
    ),
    # A 16-digit card number next to another number, where the combined match is too long for the "card" recognizer.
    Recognizer(
        "card_in_list",
        r"[2-6](?<![0-9]{2})(?:(?<=[0-9]{4}[\x20-].)[0-9]{15}(?![0-9])|[0-9]{15}(?=[\x20-][0-9]{4}))",
        0.6,
        _is_card,
        supporting=_CARD_WORDS,
        opposing=_SERIAL_NUMBER_WORDS,
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        0.4,
        _is_social_security_number,
        marker="-",
        supporting=("ssn", "social security"),
    ),
    Recognizer(
        "local_phone",
        r"(?=[(0-9])(?<![0-9+])(?<![0-9][\x20.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}-)[0-9]{3}-[0-9]{4}(?![0-9-])",
        0.4,
        marker="-",
        supporting=_PHONE_WORDS,
        opposing=_SERIAL_NUMBER_WORDS,
    ),
)

RECOGNIZERS = BASE_RECOGNIZERS + EXTRA_RECOGNIZERS
