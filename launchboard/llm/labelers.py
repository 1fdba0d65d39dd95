"""PII candidate extraction and labeling functions for weak supervision.

Each labeling function votes ``YES`` or ``NO`` on a candidate span, or abstains. The votes may be
noisy: :mod:`launchboard.llm.personal_data` learns each function's reliability from the corpus.
"""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex

YES, ABSTAIN, NO = 1, 0, -1

# Common given names and family names in English, German, French and Spanish.
GIVEN_NAMES = frozenset("""
    alice andrew daniel david elizabeth emily emma james jane jennifer john linda mary michael
    olivia richard robert sarah susan thomas william anna hans jürgen katrin klaus lukas monika
    petra stefan ursula camille claire françois jacques jean marie nathalie pierre sophie antonio
    carlos carmen javier josé juan lucía manuel maria maría
    """.split())
FAMILY_NAMES = frozenset("""
    anderson brown davis johnson jones miller moore smith taylor thompson williams wilson becker
    fischer hoffmann meyer müller schmidt schneider schulz wagner weber bernard dubois durand
    lefebvre leroy martin moreau petit fernández garcia garcía gonzález lópez martínez pérez
    rodríguez sánchez
    """.split())
# Common top-level domains, and role-based mailboxes that do not identify a person.
TOP_LEVEL_DOMAINS = frozenset(
    "com org net edu gov info io at au be ca ch de es fr it mx nl uk us".split()
)
ROLE_MAILBOXES = frozenset(
    "admin info noreply no-reply postmaster sales support webmaster".split()
)
# Prefixes of the major card networks, private IP ranges and international calling codes.
CARD_ISSUER_PREFIXES = (
    "34",
    "35",
    "37",
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6011",
    "62",
    "65",
)
PRIVATE_IP_PREFIXES = ("0.", "10.", "127.", "169.254.", "192.168.", "255.")
CALLING_CODES = (
    "+1",
    "+31",
    "+33",
    "+34",
    "+39",
    "+41",
    "+43",
    "+44",
    "+49",
    "+52",
    "+61",
    "+81",
)
# A subset of the countries that use IBANs.
IBAN_COUNTRIES = tuple("AT BE CH DE DK ES FR GB IE IT NL PL PT SE".split())
# Context words indicating that the following value is not PII.
NON_PII_CUES = frozenset(
    "version build release order invoice serial isbn sku model tracking chapter product".split()
)

_CONTEXT_CHARACTERS = 40
_CONTEXT_WORDS = 3
_LETTERS_PATTERN = re.compile(r"[^\W\d_]+")
_DIGIT_PATTERN = re.compile("[0-9]")
_NON_PII_PREFIX_PATTERN = re.compile(
    rf"(?i)([\w/#][.-]?|\b({'|'.join(sorted(NON_PII_CUES))}) )\Z"
)


class Candidate(NamedTuple):
    """A span with code point offsets and its context. ``is_base`` marks a valid strict match."""

    kind: str
    start: int
    end: int
    is_base: bool
    value: str
    before: str
    after: str

    def words_before(self) -> list[str]:
        """Return the last few words before the span, lowercased."""
        return _words(self.before)[-_CONTEXT_WORDS:]


class PiiType(NamedTuple):
    """Detection patterns and validation rules for one type of PII.

    A ``strict`` match that passes ``is_valid`` is always reported. Other matches of either pattern
    are only candidates. ``lookup`` returns the gazetteer vote, and ``cues`` lists context words
    that often precede a match. For patterns that match numbers of any length, ``is_plausible``
    checks whether a value could be of this type even in a non-standard format.
    """

    strict: re.Pattern | None
    loose: re.Pattern | None
    is_valid: Callable[[str], bool]
    usual_layout: re.Pattern
    lookup: Callable[[str], int]
    cues: str
    is_plausible: Callable[[str], bool] = lambda value: True


def _vote(is_positive: object, is_negative: object = False) -> int:
    return NO if is_negative else YES if is_positive else ABSTAIN


def _words(text: str) -> list[str]:
    return _LETTERS_PATTERN.findall(text.lower())


def _is_valid_ip_address(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_valid_card_number(value: str) -> bool:
    """Return whether the value has 16 to 19 digits and passes the Luhn check."""
    digits = [int(digit) for digit in reversed(_DIGIT_PATTERN.findall(value))]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 16 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_valid_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _is_valid_name(value: str) -> bool:
    words = value.split()
    return len(words) <= 4 and len(set(words)) == len(words)


def _vote_on_email(value: str) -> int:
    is_known_domain = TOP_LEVEL_DOMAINS.intersection(_words(value)[-1:])
    return _vote(is_known_domain, value.lower().partition("@")[0] in ROLE_MAILBOXES)


def _vote_on_name(value: str) -> int:
    *first, last = _words(value)
    if not first:
        return YES if last in GIVEN_NAMES or last in FAMILY_NAMES else NO
    return (NO, ABSTAIN, YES)[
        bool(GIVEN_NAMES.intersection(first)) + (last in FAMILY_NAMES)
    ]


# The lookbehinds and \G do not change the matches. They avoid retrying from inside a long token.
PII_TYPES = {
    "email": PiiType(
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        re.compile(
            r"(?<![\w.-])[\w.-]++ ?[(\[]at[)\]] ?[\w-]++(?:(?:\.| ?[(\[]dot[)\]] ?)\w++)++"
        ),
        lambda value: True,
        re.compile(r"\w.{0,63}(@|\Wat\W).{1,250}\W[A-Za-z]{2,24}"),
        _vote_on_email,
        "email mail mailto contact write reach correo courriel kontakt",
    ),
    "ip": PiiType(
        re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
        None,
        _is_valid_ip_address,
        re.compile(r"[1-9]\d{0,2}(\.(0|[1-9]\d?|[12]\d\d)){3}"),
        lambda value: _vote(
            False,
            value.startswith(PRIVATE_IP_PREFIXES) or not _is_valid_ip_address(value),
        ),
        "ip address adresse dirección host client login",
    ),
    "card": PiiType(
        re.compile(r"[0-9](?:[ -]?[0-9])++"),
        None,
        _is_valid_card_number,
        re.compile(r"\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}|\d{4}([ -]?)\d{6}\2\d{5}"),
        lambda value: _vote(value.startswith(CARD_ISSUER_PREFIXES), len(value) < 13),
        "card visa mastercard amex credit debit karte carte tarjeta",
        lambda value: 12 <= len(_DIGIT_PATTERN.findall(value)) <= 19,
    ),
    "phone": PiiType(
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        re.compile(
            r"(?<![\w+.-])(?:\(\d{2,5}\) ?|\d{2,5}[ ./-])\d{3,4}[ .-]\d{4}(?![.-]?\d)"
        ),
        lambda value: 8 <= len(_DIGIT_PATTERN.findall(value)) <= 15,
        re.compile(
            r"(\+\d{1,3}[ .-]?)?(\(\d{1,5}\) ?|\d{1,5}[ ./-]?)\d{2,4}([ .-]?\d{2,4}){1,3}"
        ),
        lambda value: _vote(value.startswith(CALLING_CODES)),
        "phone call tel mobile cell fax telefon téléphone teléfono",
        lambda value: len(_DIGIT_PATTERN.findall(value)) >= 7,
    ),
    "national_id": PiiType(
        None,
        re.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        lambda value: not re.search("^(000|666|9)|-00-|-0000", value),
        re.compile(r"\d{3}-\d\d-\d{4}"),
        lambda value: ABSTAIN,
        "ssn social security taxpayer",
    ),
    "iban": PiiType(
        None,
        re.compile(
            r"[A-Z]{2}[0-9]{2}(?<!\w.{4})(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b"
        ),
        _is_valid_iban,
        re.compile(r"\w+|\w{4}( \w{4})+( \w{1,3})?"),
        lambda value: YES if value.startswith(IBAN_COUNTRIES) else NO,
        "iban account bank transfer konto compte cuenta",
    ),
    "name": PiiType(
        None,
        re.compile(r"[A-ZÀ-Þ](?<!\w.)[a-zß-ÿ]++(?: [A-ZÀ-Þ][a-zß-ÿ]++)++"),
        _is_valid_name,
        re.compile(r"(\w{3,12}( \w{2,12})? )?\w{3,14}"),
        _vote_on_name,
        "mr mrs ms dr name named dear signed herr frau monsieur madame señor señora",
    ),
}
_NAME_CUES = frozenset(PII_TYPES["name"].cues.title().split())


def find_pii_candidates(text: str) -> list[Candidate]:
    """Return all PII candidates in the text, in ``PII_TYPES`` order. Spans may overlap."""
    candidates = []
    for kind, pattern in _iter_applicable_patterns(text):
        pii_type = PII_TYPES[kind]
        for match in pattern.finditer(text):
            value = match[0]
            is_base = pattern is pii_type.strict and pii_type.is_valid(value)
            if not (
                is_base
                or pii_type.is_plausible(value)
                or pii_type.usual_layout.fullmatch(value)
            ):
                continue
            for start, end in (
                _iter_name_spans(match) if kind == "name" else [match.span()]
            ):
                before = text[max(start - _CONTEXT_CHARACTERS, 0) : start]
                after = text[end : end + _CONTEXT_CHARACTERS]
                candidates.append(
                    Candidate(kind, start, end, is_base, text[start:end], before, after)
                )
    return candidates


def _iter_name_spans(match: re.Match) -> Iterator[tuple[int, int]]:
    """Yield the name spans in a sequence of capitalised words, excluding titles and greetings.

    A single word counts as a name if it follows such a cue. A cue at the end of a name is kept,
    since it may be a family name.
    """
    start = pos = match.start()
    for word in match[0].split(" "):
        end = pos + len(word)
        if word in _NAME_CUES and (pos == start or end < match.end()):
            if pos > start and (
                start > match.start() or " " in match.string[start : pos - 1]
            ):
                yield start, pos - 1
            start = end + 1
        pos = end + 1
    if start < match.end():
        yield start, match.end()


def _iter_applicable_patterns(text: str) -> Iterator[tuple[str, re.Pattern]]:
    """Yield ``(kind, pattern)`` pairs, skipping patterns whose required characters are absent."""
    can_match = {"email": "@" in text or "at]" in text or "at)" in text, "name": True}
    has_digit = any(digit in text for digit in "0123456789")
    for kind, pii_type in PII_TYPES.items():
        if can_match.get(kind, has_digit):
            yield from (
                (kind, pattern)
                for pattern in (pii_type.strict, pii_type.loose)
                if pattern
            )


def by_layout(span: Candidate) -> int:
    """Vote on whether the format is standard. Names never get ``YES``, as any two words pass."""
    return _vote(
        span.kind != "name", not PII_TYPES[span.kind].usual_layout.fullmatch(span.value)
    )


def by_validity(span: Candidate) -> int:
    """Vote on whether the span passes checksum and range validation. Names never get ``YES``."""
    return _vote(span.kind != "name", not PII_TYPES[span.kind].is_valid(span.value))


def by_gazetteer(span: Candidate) -> int:
    """Vote by looking up the span's parts in the lists of names, domains, issuers and codes."""
    return PII_TYPES[span.kind].lookup(span.value)


def by_cue(span: Candidate) -> int:
    """Vote based on the context words that precede the span."""
    words = set(span.words_before())
    return _vote(
        words.intersection(PII_TYPES[span.kind].cues.split()), words & NON_PII_CUES
    )


def by_position(span: Candidate) -> int:
    """Vote on whether the span is standalone: not in a longer token or after a non-PII cue.

    Capitalisation at the start of a sentence is not evidence of a name.
    """
    is_attached = _NON_PII_PREFIX_PATTERN.search(span.before) or re.match(
        r"[.-]?[\w/]", span.after
    )
    return _vote(
        span.kind != "name" or re.search(r"[\w,] \Z", span.before), is_attached
    )


LABELING_FUNCTIONS = (by_layout, by_validity, by_gazetteer, by_cue, by_position)
