"""Regexes that extract PII candidates, and the labeling functions that vote on them.

A labeling function is a SQL predicate over a candidate's ``value``, its ``digits``, and the lowercased text ``before``
and ``after`` it. Individual functions may be noisy: ``weak_supervision`` estimates their reliability for each corpus.
"""

from __future__ import annotations

from typing import NamedTuple

# Common given names and surnames.
GIVEN_NAMES = """
ahmed alice amanda ana andrea andrew anna anne anthony antonio barbara carlos carmen catherine charles christopher
claire daniel david elena elizabeth emily emma fatima francisco george hans helen isabel james jane jean jennifer
jessica john jose josé joseph juan julia karen klaus laura linda lisa luis manuel maria maría marie mark mary matthew
michael michel mohammed nancy nathalie olivia patricia paul peter philippe pierre priya richard robert sabine sandra
sarah sophie stefan steven susan thomas ursula wei william wolfgang
"""
SURNAMES = """
ali anderson becker bernard brown chen clark davis dubois durand fernandez fernández fischer garcia garcía gonzalez
gonzález harris hernandez hoffmann jackson johnson jones khan kim kumar lee leroy lewis li lopez lópez martin martinez
martínez meyer miller moore moreau müller nguyen patel perez pérez petit robinson rodriguez rodríguez rossi sanchez
schmidt schneider schulz silva singh smith taylor thompson wagner walker wang weber williams wilson zhang
"""
# Words that precede a name, capitalised words that never start one, and suffixes of place and organization names.
HONORIFICS = "doctor dr frau herr madame miss mme monsieur mr mrs ms mx prof professor señor señora sr sra"
NAME_CUE_WORDS = (
    "author by contact dear hello hi name named patient regards signed sincerely thanks"
)
SENTENCE_STARTERS = (
    "after and ask at but call for from if in meet on our the then this to when with"
)
ORGANIZATION_WORDS = """
airport avenue bank city college company corporation county foundation group hospital hotel inc institute island kingdom
license ltd museum park river road school states street times university
"""
STREET_WORDS = "ave avenue blvd boulevard close court drive lane place rd road square st street terrace way"
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud live mail orange outlook proton protonmail web yahoo yandex"
TOP_LEVEL_DOMAINS = "at au be br ca ch cn co com de edu es eu fr gov in info io it jp me mx net nl org pl ru se uk us"
FILE_EXTENSIONS = "css gif jpeg jpg js json png svg webp"
ROLE_MAILBOXES = (
    "abuse admin git info noreply no-reply postmaster root sales support webmaster"
)
# Prefixes of the major card networks, country calling codes, and codes of countries that use IBANs.
CARD_PREFIXES = "4 22 23 24 25 26 27 34 35 36 37 51 52 53 54 55 62 65 6011"
CALLING_CODES = "1 7 20 27 30 31 32 33 34 39 41 43 44 45 46 47 48 49 52 54 55 61 81 82 86 90 91 351 353"
IBAN_COUNTRIES = "at be bg ch cy cz de dk ee es fi fr gb gr hr hu ie it lt lu lv mt nl no pl pt ro se si sk tr"


class CandidateFinder(NamedTuple):
    """A Java regex that extracts PII candidates. It only runs on texts that satisfy the ``guard`` predicate.

    A match that satisfies the ``certain`` predicate is treated as PII regardless of the labeler votes.
    """

    kind: str
    pattern: str
    guard: str = "has_digit"
    certain: str = "false"


class LabelingFunction(NamedTuple):
    """A rule that emits ``vote`` (1 or -1) for candidates of ``kind`` matching ``condition``, and otherwise abstains."""

    kind: str
    family: str
    name: str
    vote: int
    condition: str


def _regex_any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _value_matches(pattern: str) -> str:
    return f"lower(value) RLIKE r'{pattern}'"


def _preceded_by(words: str) -> str:
    """Build a SQL predicate that checks whether any of ``words`` is among the four words before the candidate."""
    return rf"before RLIKE r'(?<!\p{{L}}){_regex_any_of(words)}(?:\P{{L}}+\p{{L}}+){{0,3}}\P{{L}}*\z'"


LUHN_CHECK = """if(length(digits) BETWEEN 13 AND 19, aggregate(
    transform(split(reverse(digits), ''), (digit, i) -> int(digit) * (1 + i % 2)),
    0, (sum, n) -> sum + if(n > 9, n - 9, n)
) % 10 = 0, false)"""
MOD_97_CHECK = """aggregate(
    transform(split(replace(substr(value, 5) || left(value, 4), ' '), ''), symbol -> int(conv(symbol, 36, 10))),
    0, (rest, n) -> (rest * if(n > 9, 100, 10) + n) % 97
) = 1"""
IPV4_OCTET_CHECK = r"forall(split(value, r'\.'), part -> coalesce(try_cast(part AS INT) <= 255, false))"
PHONE_LENGTH_CHECK = "length(digits) BETWEEN 9 AND 15"

_MAILBOX = "[A-Za-z0-9._%+-]"
_HOST = "[A-Za-z0-9-]++"
_CAPITALISED_WORD = r"\p{Lu}\p{Ll}{1,24}+(?:-\p{Lu}\p{Ll}{1,24}+)?+(?![\p{L}0-9])"
_NON_NAME_PATTERN = _regex_any_of(
    f"{HONORIFICS} {NAME_CUE_WORDS} {SENTENCE_STARTERS}".title()
)

# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows, even on megabytes without spaces.
CANDIDATE_FINDERS = (
    CandidateFinder(
        "email",
        rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@{_HOST}(?:\.{_HOST})++",
        "contains(text, '@')",
        "true",
    ),
    CandidateFinder(
        "email",
        rf"(?<!{_MAILBOX}){_MAILBOX}++ ?[\[(]at[\])] ?{_HOST}(?:(?:\.| ?[\[(]dot[\])] ?){_HOST})++",
        "contains(text, 'at]') OR contains(text, 'at)')",
    ),
    CandidateFinder(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", certain=IPV4_OCTET_CHECK
    ),
    CandidateFinder(
        "ip",
        r"(?<![\w:])\p{XDigit}{4}(?:::?\p{XDigit}{1,4}+){2,7}+(?![\w:])",
        "has_digit AND contains(text, ':')",
    ),
    CandidateFinder("card", "[0-9](?:[ -]?[0-9]){12,}+", certain=LUHN_CHECK),
    CandidateFinder(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", "contains(text, '+')", PHONE_LENGTH_CHECK
    ),
    CandidateFinder(
        "phone",
        r"(?=[(0-9])(?<![\w+]|\d[ .-])(?:\(\d{2,5}\) ?|\d{3,5}[ .-])\d{3,4}[ .-]?\d{4}(?!\w|[ .-]\d)",
    ),
    CandidateFinder("national_id", r"(?=\d)(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"),
    CandidateFinder(
        "iban",
        r"(?=[A-Z])(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?(?!\w)",
    ),
    CandidateFinder(
        "address", rf"(?=\d)(?<![\w.,-])\d{{1,5}}[a-z]?(?: {_CAPITALISED_WORD}){{2,4}}+"
    ),
    CandidateFinder(
        "name",
        rf"(?=\p{{Lu}})(?<![\p{{L}}0-9])(?!{_NON_NAME_PATTERN} ){_CAPITALISED_WORD}(?: \p{{Lu}}\.)?(?: {_CAPITALISED_WORD}){{1,2}}+",
        "true",
    ),
)

_IDENTIFIER_CUE = _preceded_by(
    "id invoice isbn item model order part ref reference serial sku ticket tracking"
)

LABELING_FUNCTIONS = (
    LabelingFunction(
        "email",
        "regex",
        "mailbox form",
        1,
        _value_matches(r"^[a-z0-9][^@]{0,63}(@|[\[(]at).*[^a-z][a-z]{2,24}$"),
    ),
    LabelingFunction(
        "email",
        "gazetteer",
        "top-level domain",
        1,
        _value_matches(rf"\W{_regex_any_of(TOP_LEVEL_DOMAINS)}$"),
    ),
    LabelingFunction(
        "email",
        "gazetteer",
        "mail provider",
        1,
        _value_matches(rf"[@\])] ?{_regex_any_of(MAIL_PROVIDERS)}\W"),
    ),
    LabelingFunction(
        "email",
        "gazetteer",
        "role or file",
        -1,
        _value_matches(
            rf"^{_regex_any_of(ROLE_MAILBOXES)}\W|\.{_regex_any_of(FILE_EXTENSIONS)}$"
        ),
    ),
    LabelingFunction(
        "email",
        "context",
        "writing to",
        1,
        _preceded_by("contact correo courriel email mail mailto reach write"),
    ),
    LabelingFunction(
        "ip",
        "regex",
        "address form",
        1,
        f"{IPV4_OCTET_CHECK} OR {_value_matches('::|(:.+){7}')}",
    ),
    LabelingFunction(
        "ip",
        "regex",
        "part too large",
        -1,
        f"contains(value, '.') AND NOT {IPV4_OCTET_CHECK}",
    ),
    LabelingFunction("ip", "gazetteer", "public range", 1, _value_matches("^[23]...:")),
    LabelingFunction(
        "ip",
        "gazetteer",
        "reserved range",
        -1,
        _value_matches(r"^(0|10|127|169\.254|192\.168|255)\.|^fe80"),
    ),
    LabelingFunction(
        "ip",
        "context",
        "network",
        1,
        _preceded_by("address client connected from host ip ipv login server"),
    ),
    LabelingFunction(
        "ip",
        "context",
        "numbering",
        -1,
        _preceded_by("build chapter firmware release section v version"),
    ),
    LabelingFunction("card", "regex", "check digit", 1, LUHN_CHECK),
    LabelingFunction(
        "card",
        "regex",
        "card layout",
        1,
        _value_matches(r"^\d{4}([ -]?)(\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5})$"),
    ),
    LabelingFunction(
        "card",
        "regex",
        "list of numbers",
        -1,
        "length(digits) > 19 OR " + _value_matches(r"(^| )\d\d? "),
    ),
    LabelingFunction(
        "card",
        "gazetteer",
        "card network",
        1,
        _value_matches(f"^{_regex_any_of(CARD_PREFIXES)}"),
    ),
    LabelingFunction(
        "card",
        "context",
        "payment",
        1,
        _preceded_by("amex card carte credit debit karte mastercard paid tarjeta visa"),
    ),
    LabelingFunction(
        "card",
        "context",
        "expiry",
        1,
        r"after RLIKE r'^\W*(exp|cvc|cvv|valid|\d\d/\d\d)'",
    ),
    LabelingFunction("card", "context", "numbered thing", -1, _IDENTIFIER_CUE),
    LabelingFunction(
        "phone",
        "regex",
        "phone layout",
        1,
        f"{PHONE_LENGTH_CHECK} AND "
        + _value_matches(r"^[+(0]|^[2-9]\d\d([.-])\d{3}\1\d{4}$"),
    ),
    LabelingFunction(
        "phone", "regex", "not diallable", -1, f"NOT {PHONE_LENGTH_CHECK}"
    ),
    LabelingFunction(
        "phone",
        "gazetteer",
        "calling code",
        1,
        f"{PHONE_LENGTH_CHECK} AND "
        + _value_matches(rf"^\+{_regex_any_of(CALLING_CODES)}"),
    ),
    LabelingFunction(
        "phone",
        "context",
        "calling",
        1,
        _preceded_by("call cell fax mobile phone tel telefon telephone tél teléfono"),
    ),
    LabelingFunction("phone", "context", "numbered thing", -1, _IDENTIFIER_CUE),
    LabelingFunction(
        "national_id",
        "regex",
        "issued form",
        1,
        _value_matches(r"^(?!000|666|9)\d+-(?!00)\d+-(?!0000)"),
    ),
    LabelingFunction(
        "national_id",
        "gazetteer",
        "placeholder",
        -1,
        _value_matches(r"^123-45-6789|^(\d)(-?\1)+$"),
    ),
    LabelingFunction(
        "national_id",
        "context",
        "identity",
        1,
        _preceded_by("security ssn tax taxpayer tin"),
    ),
    LabelingFunction("national_id", "context", "numbered thing", -1, _IDENTIFIER_CUE),
    LabelingFunction("iban", "regex", "check digits", 1, MOD_97_CHECK),
    LabelingFunction(
        "iban",
        "gazetteer",
        "unknown country",
        -1,
        "NOT " + _value_matches(f"^{_regex_any_of(IBAN_COUNTRIES)}"),
    ),
    LabelingFunction(
        "iban",
        "context",
        "banking",
        1,
        _preceded_by("account bank compte cuenta iban konto transfer"),
    ),
    LabelingFunction("iban", "context", "numbered thing", -1, _IDENTIFIER_CUE),
    LabelingFunction("address", "regex", "year", -1, _value_matches(r"^(19|20)\d\d ")),
    LabelingFunction(
        "address",
        "gazetteer",
        "street word",
        1,
        _value_matches(rf" {_regex_any_of(STREET_WORDS)}$"),
    ),
    LabelingFunction(
        "address",
        "context",
        "living at",
        1,
        _preceded_by("address deliver live lives moved resides ship"),
    ),
    LabelingFunction(
        "address",
        "context",
        "town",
        1,
        r"after RLIKE r'^\.?, *(apt|flat|suite|[\p{L} ]+,? [a-z]* ?\d{5})'",
    ),
    LabelingFunction(
        "name", "regex", "middle initial", 1, _value_matches(r" \p{L}\. ")
    ),
    LabelingFunction(
        "name",
        "gazetteer",
        "given name",
        1,
        _value_matches(f"^{_regex_any_of(GIVEN_NAMES)}[ -]"),
    ),
    LabelingFunction(
        "name",
        "gazetteer",
        "surname",
        1,
        _value_matches(f"[ -]{_regex_any_of(SURNAMES)}$"),
    ),
    LabelingFunction(
        "name",
        "gazetteer",
        "institution",
        -1,
        _value_matches(f" {_regex_any_of(ORGANIZATION_WORDS)}$"),
    ),
    LabelingFunction(
        "name",
        "context",
        "title",
        1,
        rf"before RLIKE r'(?<!\p{{L}}){_regex_any_of(HONORIFICS)}\.? \z'",
    ),
    LabelingFunction(
        "name",
        "context",
        "introduction",
        1,
        rf"before RLIKE r'(?<!\p{{L}}){_regex_any_of(NAME_CUE_WORDS)}( is)?[:,]?\s\z'",
    ),
    LabelingFunction(
        "name",
        "context",
        "speaking",
        1,
        r"after RLIKE r'^,? (aged|asked|born|lives|said|says|told|wrote)\b'",
    ),
    LabelingFunction(
        "name", "context", "article", -1, r"before RLIKE r'(?<!\p{L})(a|an|in|the) \z'"
    ),
)
