"""PII kinds and the weak supervision labelers that vote on their candidate spans.

A labeler votes 1 (PII), -1 (not PII) or 0 (abstain). Labelers may be noisy: their reliability is
learned from the corpus for each kind. Patterns use Java regex syntax. They use possessive
quantifiers and match only from the start of a run of characters, so long runs take linear time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    conv,
    forall,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    split,
    when,
)

from ledgersync.llm.spans import let

# Gazetteers: common names and address words in English, German, French and Spanish.
GIVEN_NAMES = """
    Alice Andrea Andreas Anna Antonio Barbara Bob Camille Carlos Carmen Charles Claire Daniel David
    Elizabeth Emily Emma Francisco Hans James Jane Javier Jean Jennifer Jessica John José Joseph
    Juan Julia Jürgen Karen Klaus Laura Linda Lisa Lucía Lukas Manuel Maria María Marie Mary
    Michael Michel Monika Nathalie Olivia Patricia Paul Peter Philippe Pierre Richard Robert Sabine
    Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang
"""
FAMILY_NAMES = """
    Anderson Becker Bernard Brown Davis Doe Dubois Dupont Durand Fernández Fischer Garcia García
    González Hoffmann Jackson Johnson Jones Laurent Lee López Martin Martínez Meyer Miller Moore
    Moreau Müller Pérez Rodríguez Sánchez Schmidt Schneider Schulz Smith Taylor Wagner Weber
    Williams Wilson
"""
STREET_WORDS = (
    "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square St Street Way"
)
TITLES = "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora"
GREETINGS = "Ask Call Contact Dear Hello Hi Regards Sincerely Thanks"
TOP_LEVEL_DOMAINS = "com de edu es fr gov info io net org uk"
# API key prefixes of widely used services, and common IBAN country codes.
KEY_PREFIXES = "AIza AKIA ASIA ghp_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp-"
BANK_COUNTRIES = "AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE"
# Context words indicating that the following number or code is not PII.
NON_PII_CUES = (
    "build checksum commit invoice isbn md5 order serial sha1 sha256 sku version"
)


def _build_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _word(words: str) -> str:
    return rf"(?<![\p{{L}}\d]){_build_alternation(words)}(?![\p{{L}}\d])"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    """Check that the value has 12 to 19 digits and a valid Luhn checksum."""

    def passes_luhn(digits: Column) -> Column:
        def add_digit(acc: Column, position: Column) -> Column:
            weighted = digits.substr(-position, lit(1)).cast("int") * (2 - position % 2)
            return acc + when(weighted > 9, weighted - 9).otherwise(weighted)

        checksum = aggregate(sequence(lit(1), length(digits)), lit(0), add_digit)
        return when(length(digits).between(12, 19), checksum % 10 == 0).otherwise(False)

    return let(_extract_digits(value), passes_luhn)


def _is_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


def _is_iban(value: Column) -> Column:
    """Validate the ISO 13616 mod-97 checksum."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = regexp_replace(value, "^(....)(.*)", "$2$1")
    return (
        aggregate(regexp_extract_all(rotated, lit(r"\w"), 0), lit(0), update_remainder)
        == 1
    )


@dataclass(frozen=True)
class PiiKind:
    """A kind of PII. ``pattern`` finds candidates in texts that match the cheap prefilter ``needs``.

    For a ``certain`` kind, a candidate is PII if and only if it passes the optional ``check``. The
    remaining fields configure the labelers; a labeler abstains when its field is unset.
    """

    name: str
    pattern: str
    needs: str = "[0-9]"
    certain: bool = False
    check: Callable[[Column], Column] | None = None
    layout: str | None = None
    usual_words: str | None = None
    telling_words: str | None = None
    cues: str | None = None
    lead_in: str | None = None
    counter_cues: str | None = NON_PII_CUES


_PHONE_CUES = "call cell fax mobile phone tel telefon telephone teléfono téléphone"
_CARD_CUES = "account amex card carte credit debit karte konto mastercard tarjeta visa"
_MAIL_CUES = "contact correo courriel email mail reach write"
_ASSIGNMENT_PATTERN = r"""[:=]\x20*["']?\z"""
_KNOWN_DOMAIN_PATTERN = rf"(?i)\W{_build_alternation(TOP_LEVEL_DOMAINS)}\z"

PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        certain=True,
        telling_words=_KNOWN_DOMAIN_PATTERN,
        cues=_MAIL_CUES,
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        certain=True,
        check=_is_ip,
        cues="address client host ip server",
    ),
    PiiKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        certain=True,
        check=_is_card,
        layout=r"\A(?:\d\D?){12,19}\z",
        cues=_CARD_CUES,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        certain=True,
        check=_is_phone,
        cues=_PHONE_CUES,
    ),
    PiiKind(
        "account_number",
        r"(?<!\d)(?:\d{13,19}|\d{4}([\x20-])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5}))(?!\d)",
        check=_is_card,
        layout=r"\A\d{4}\D",
        usual_words=r"\A(?:3[47]|4|5[1-5]|6011|65)",
        cues=_CARD_CUES,
        lead_in=rf"(?i){_word(_CARD_CUES)}(?:\W++(?:no|nr|number))?\W++\z",
    ),
    PiiKind(
        "iban",
        r"\b[A-Z]{2}\d\d(?:\x20?[A-Z\d]{4}){2,7}+(?:\x20?[A-Z\d]{1,3})?\b",
        check=_is_iban,
        usual_words=rf"\A{_build_alternation(BANK_COUNTRIES)}",
        cues=f"bank iban {_CARD_CUES}",
    ),
    PiiKind(
        "national_id",
        r"(?<!\d)\d{3}-\d\d-\d{4}(?!\d)",
        layout=r"\A(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)",
        cues="security social ssn tax",
    ),
    PiiKind(
        "local_phone",
        r"(?<!\d)(?:(?:\(\d{3}\)\x20?|\d{3}[\x20.-])\d{3}[\x20.-]\d{4}"
        r"|0\d{2,4}[\x20/-]\d{5,8}|0\d(?:[\x20.]\d\d){4})(?!\d)",
        layout=r"\A(?:[0(]|[2-9]\d\d([.-])\d{3}\1)",
        cues=_PHONE_CUES,
    ),
    PiiKind(
        "spelt_email",
        r"(?i)(?<![\w.+-])[\w.+-]++\x20?[\[(]at[\])]\x20?[\w-]++"
        r"(?:(?:\.|\x20?[\[(]dot[\])]\x20?|\x20dot\x20)[\w-]++)++",
        needs=r"(?i)[\[(]at[\])]",
        telling_words=_KNOWN_DOMAIN_PATTERN,
        cues=_MAIL_CUES,
    ),
    PiiKind(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+\d)(?=[\d_-]*+[A-Za-z])[\w-]{20,}+",
        layout=r"\d[A-Za-z]{1,12}\d",
        telling_words=rf"\A{_build_alternation(KEY_PREFIXES)}",
        cues="apikey bearer key passwd password secret token",
        lead_in=_ASSIGNMENT_PATTERN,
    ),
    PiiKind(
        "street_address",
        rf"(?<!\d)\d{{1,5}}(?:\x20\p{{Lu}}\p{{Ll}}++){{1,3}}\x20{_word(STREET_WORDS)}",
        layout=r"\A[1-9]",
        cues="address at lives living resides",
    ),
    PiiKind(
        "name",
        rf"\p{{Lu}}(?<![\p{{L}}\d].)\p{{Ll}}++(?<!{_build_alternation(f'{TITLES} {GREETINGS}')})"
        r"(?:\x20\p{Lu}\p{Ll}++){1,2}",
        needs=r"\x20",
        usual_words=_word(GIVEN_NAMES),
        telling_words=rf"\x20{_word(FAMILY_NAMES)}",
        cues=f"name named signed {TITLES} {GREETINGS}",
        lead_in=rf"(?:{_word(TITLES)}\.?|[Nn]ame:|name is)\x20\z",
        counter_cues=None,
    ),
)


def _to_signed_vote(condition: Column) -> Column:
    return 2 * condition.cast("int") - 1


def _is_preceded_by_cue(cues: str, span: Column) -> Column:
    """Check whether a cue word precedes the span, with at most two words in between."""
    return span["before"].rlike(rf"(?iu){_word(cues)}(?:\W++\w++){{0,2}}\W*+\z")


def _vote_by_pattern(pattern: str, span: Column) -> Column:
    return _to_signed_vote(span["value"].rlike(pattern))


def _vote_by_check(check: Callable[[Column], Column], span: Column) -> Column:
    return _to_signed_vote(check(span["value"]))


def _vote_by_keyword(words: str, span: Column) -> Column:
    return span["value"].rlike(words).cast("int")


def _vote_by_cue(cues: str, span: Column) -> Column:
    return _is_preceded_by_cue(cues, span).cast("int")


def _vote_by_prefix(lead_in: str, span: Column) -> Column:
    return span["before"].rlike(lead_in).cast("int")


def _vote_by_negative_cue(cues: str, span: Column) -> Column:
    return -_vote_by_cue(cues, span)


def _vote_by_context(counter_cues: str, span: Column) -> Column:
    """Vote -1 if the span is part of a longer token or follows a negative cue, otherwise 1."""
    extends_left = span["before"].rlike(r"(?:[\p{L}\d/]|\d[.,-])\z")
    extends_right = span["after"].rlike(r"\A(?:[\p{L}\d/]|[.,-]\d)")
    return _to_signed_vote(
        ~(extends_left | extends_right | _is_preceded_by_cue(counter_cues, span))
    )


# Maps each labeler to the PiiKind field it reads and a vote function of (field value, span).
LABELERS: dict[str, tuple[str, Callable[..., Column]]] = {
    "regex: check digits": ("check", _vote_by_check),
    "regex: usual layout": ("layout", _vote_by_pattern),
    "gazetteer: usual word": ("usual_words", _vote_by_pattern),
    "gazetteer: telling word": ("telling_words", _vote_by_keyword),
    "context: cue": ("cues", _vote_by_cue),
    "context: lead-in": ("lead_in", _vote_by_prefix),
    "context: counter-cue": ("counter_cues", _vote_by_negative_cue),
    "context: surroundings": ("counter_cues", _vote_by_context),
}
CHECK_VOTE_INDEX = list(LABELERS).index("regex: check digits")


def apply_labelers(span: Column) -> Column:
    """Return an array of votes on a candidate span, one per entry in ``LABELERS``."""
    votes_by_kind = when(lit(False), None)
    for kind_index, kind in enumerate(PII_KINDS):
        votes = [
            vote_fn(getattr(kind, field), span) if getattr(kind, field) else lit(0)
            for field, vote_fn in LABELERS.values()
        ]
        votes_by_kind = votes_by_kind.when(span["kind"] == kind_index, array(*votes))
    return votes_by_kind
