"""PII entity types: the candidate regex for each type and the inputs to its labeling functions.

Patterns use lookbehinds and possessive quantifiers so that very long runs of digits or letters
match in linear time without overflowing the stack.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    conv,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)

# Common given names in English, German, French and Spanish.
GIVEN_NAMES = """
    Alejandro Alice Amanda Ana Andrea Andreas Andrew Anna Anne Anthony Antonio Barbara Bob Camille
    Carlos Carmen Catherine Charles Christian Christopher Claire Daniel David Elena Elizabeth Emily
    Emma Francisco François Hans Isabel Isabelle Jacques James Jane Javier Jean Jennifer Jessica
    John José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lisa Lucía Luis Lukas Manuel Maria
    María Marie Mark Mary Matthew Michael Michel Miguel Monika Nathalie Nicolas Olivia Patricia Paul
    Peter Petra Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula
    William Wolfgang
"""
# Capitalised words that indicate a phrase, a place or an organisation rather than a person.
NAME_STOPWORDS = """
    Airport All And Avenue Bank Church City College Commons Company County Das Der Die El For
    Foundation General Hospital In Inc Institute Las Les License Los Ltd Museum National New North
    Of Park Public River Road School South Street That The This Und United University Version With
"""
# Street name suffixes.
STREET_TYPES = (
    "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square St Street Way"
)
# Context words indicating that the following number or name is not PII.
NEGATIVE_CUES = (
    "build chapter invoice isbn model order part release section serial sku version"
)

_DIGIT = "[0-9]"
_CAPITALISED = r"\p{Lu}\p{Ll}++"
_OCTET = r"(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2}))"
_MAIL_DOMAINS = r"(?i)\b(?:com|de|edu|es|fr|gov|io|net|org|uk)$"
_MAIL_CUES = "contact correo courriel email kontakt mail write"
_PHONE_CUES = "call cell fax mobile phone tel tél telefon teléfono telephone téléphone"


def any_word_pattern(words: str) -> str:
    """Build a whole-word regex from whitespace-separated words. Empty input matches nothing."""
    return rf"(?<!\p{{L}})(?:{'|'.join(words.split()) or '(?!)'})(?!\p{{L}})"


@dataclass(frozen=True)
class EntityType:
    """Detection rules for one type of PII.

    ``pattern`` finds candidate spans in texts that match ``trigger``, and ``prior`` is the expected
    fraction of candidates that are PII. ``valid`` checks ranges and check digits; for a ``base``
    type, any candidate that passes is reported. ``layout`` matches the standard format, ``listed``
    and ``stop_listed`` are gazetteer lookups, and ``cues`` are context words that precede a value.
    """

    name: str
    pattern: str
    trigger: str
    prior: float
    base: bool = False
    valid: Callable[[Column], Column] | None = None
    layout: str | None = None
    listed: str | None = None
    stop_listed: str | None = None
    cues: str = ""


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        scaled = digit.cast("int") * (1 + index % 2)
        return when(scaled > 9, scaled - 9).otherwise(scaled)

    terms = transform(split(reverse(_extract_digits(value)), ""), weight_digit)
    checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return when(
        length(_extract_digits(value)).between(13, 19), checksum % 10 == 0
    ).otherwise(False)


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        number = conv(char, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


ENTITY_TYPES = (
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        trigger="@",
        prior=0.9,
        base=True,
        layout=r"^[A-Za-z0-9].*\.[A-Za-z]{2,}$",
        listed=_MAIL_DOMAINS,
        stop_listed=r"(?i)^(?:admin|info|no-?reply|postmaster|sales|support|webmaster)@",
        cues=_MAIL_CUES,
    ),
    EntityType(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        trigger=_DIGIT,
        prior=0.6,
        base=True,
        valid=lambda value: value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        layout=r"^[1-9][0-9]{1,2}(?:\.(?:0|[1-9][0-9]{0,2})){3}$",
        stop_listed=r"^(?:0|127|255)\.",
        cues="address client from host ip server",
    ),
    EntityType(
        "card",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        trigger=_DIGIT,
        prior=0.4,
        base=True,
        valid=_passes_luhn,
        layout=r"^[0-9]{4}([ -])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})$",
        listed=r"^(?:2[2-7]|3[47]|4|5[1-5]|6011|65)",
        cues="amex card carte credit debit karte kreditkarte mastercard tarjeta visa",
    ),
    EntityType(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        trigger=_DIGIT,
        prior=0.6,
        base=True,
        valid=lambda value: length(_extract_digits(value)).between(9, 15),
        layout=r"^\+[0-9]{1,3}(?:[ .-]?\(?[0-9]{1,8}+\)?){2,5}$",
        listed=r"^\+(?:1|3[1-49]|4[1349]|5[2457]|61|8[16]|91)",
        cues=_PHONE_CUES,
    ),
    EntityType(
        "local_phone",
        r"(?=[(0-9])(?<![+0-9(]|[0-9)][ .-])"
        r"(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{2,8}+"
        r"(?:[ .-][0-9]{2,4}+){0,3}+(?![ .-]?[0-9])",
        trigger=_DIGIT,
        prior=0.15,
        valid=lambda value: when(~length(_extract_digits(value)).between(7, 12), False),
        layout=r"^(?:\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}|[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}"
        r"|0[1-9](?:[ .][0-9]{2}){4})$",
        stop_listed=r"^(?:19|20)[0-9]{2}[ ./-]",
        cues=_PHONE_CUES,
    ),
    EntityType(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        trigger=_DIGIT,
        prior=0.4,
        valid=lambda value: ~value.rlike(r"^(?:000|666|9)|-00-|0000$"),
        cues="security social ssn",
    ),
    EntityType(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3}+(?![a-z]))?",
        trigger=_DIGIT,
        prior=0.3,
        valid=_passes_mod_97,
        listed=r"^(?:AT|BE|CH|DE|ES|FR|GB|IE|IT|LU|NL|PL|PT)",
        cues="account bank compte cuenta iban konto",
    ),
    EntityType(
        "birth_date",
        r"(?<![0-9./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|(?:[0-9]{1,2}[./]){2}[0-9]{4})(?![0-9])",
        trigger=_DIGIT,
        prior=0.15,
        cues="birth birthday born dob geboren nacida nacido nacimiento naissance né née",
    ),
    EntityType(
        "address",
        rf"(?<![0-9])[0-9]{{1,5}}+(?: {_CAPITALISED}){{2,4}}",
        trigger=_DIGIT,
        prior=0.2,
        listed=any_word_pattern(STREET_TYPES),
        cues="address lives resides ship",
    ),
    EntityType(
        "masked_email",
        r"(?i)(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        trigger=r"[\[(](?i:at)[\])]",
        prior=0.6,
        listed=_MAIL_DOMAINS,
        cues=_MAIL_CUES,
    ),
    EntityType(
        "name",
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++(?<!{any_word_pattern('Contact Dear Frau Herr Madame Monsieur')})"
        rf" (?:\p{{Lu}}\. )?{_CAPITALISED}(?:-{_CAPITALISED})?",
        trigger="",
        prior=0.2,
        listed=f"^{any_word_pattern(GIVEN_NAMES)}",
        stop_listed=any_word_pattern(NAME_STOPWORDS),
        cues="contact dear dr frau herr madame monsieur mr mrs ms name prof señor señora signed",
    ),
)
