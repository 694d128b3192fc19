"""Regex patterns and word lists for detecting PII and secrets in text. Patterns use Java regex syntax."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    upper,
    when,
)

from tickflow.functions.columns import bind_once


@dataclass(frozen=True)
class EntityPattern:
    """Regex parts for an entity type. Only ``value`` is sensitive; ``lead`` and ``tail`` are preserved."""

    lead: str
    value: str
    tail: str = ""


_ADDRESS_CHARACTER = r"[\p{L}\p{N}._%+-]"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_SECRET_KEY_PATTERN = (
    r"""(?=[aApPsStT])(?i:password|passwd|secret|token|api[_-]?key)["']?[ \t]{0,8}"""
)

# If two patterns match at the same position, the one listed first takes precedence.
IDENTIFIER_PATTERNS = {
    "email": EntityPattern(
        rf"(?<!{_ADDRESS_CHARACTER})",
        _ADDRESS_CHARACTER + r"++@(?:[\p{L}\p{N}-]++\.){1,8}",
        r"\p{L}{2,}+",
    ),
    "secret": EntityPattern(
        _SECRET_KEY_PATTERN
        + r"""(?:=|:(?=[ \t]{0,8}["']?[^\s"']{0,64}\d))[ \t]{0,8}["']?""",
        r"""(?=[^\s"']{0,8}\p{Alnum})[^\s"']{6,}+""",
        r"""["']?""",
    ),
    "access_key": EntityPattern(
        r"(?:AKIA|ASIA|gh[opsu]_|xox[abp]-|sk_live_)", r"\p{Alnum}[\w-]{15,}+"
    ),
    "ip_address": EntityPattern(
        r"(?=\d)(?<!\d\.?)", rf"{_OCTET}(?:\.{_OCTET}){{3}}", r"(?!\.?\d)"
    ),
    "card": EntityPattern(
        r"(?=\d)(?<!\d\.?)",
        r"\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
        r"(?!\d)",
    ),
    "national_id": EntityPattern(
        r"(?=\d)(?<![\d-])", r"\d{3}-\d{2}-\d{4}", r"(?!-?\d)"
    ),
    "phone": EntityPattern(
        r"(?=[\d(+])(?<!\d)(?:\+\d{1,3}[ .-]|\+\d)?",
        r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|(?<=\+\d{1,3}[ .-]?)\d(?:[ .-]?\d){7,10}",
        r"(?!\.?\d)",
    ),
}
# Preserve gendered suffixes: Slavic and Greek surname endings, and a final a or o.
NAME_PATTERN = EntityPattern(
    "",
    r"\p{L}.+?",
    r"(?iu:sk[aiy]|[eo]va?|[ео]ва?|ина?|ск(?:ий|ая)|[οαη]ς|ου|[aoаяαη])?",
)

TITLES = (
    "Mr",
    "Mrs",
    "Ms",
    "Mx",
    "Miss",
    "Dr",
    "Prof",
    "Herr",
    "Frau",
    "Mme",
    "Mlle",
    "Sr",
    "Sra",
    "Srta",
)
# Common given names grouped by script and typical gender. Replacements always come from the same group.
GIVEN_NAMES = {
    "latin female": """
        Alice Amelia Anna Barbara Camille Carmen Charlotte Chloe Claire Elena Elizabeth Emily Emma Fatima
        Hannah Isabel Jane Jennifer Julia Karen Laura Linda Lucia Margaret Maria Marie Mary Monika Olivia
        Patricia Priya Sarah Sofia Sophie Susan
    """.split(),
    "latin male": """
        Ahmed Andrew Antonio Bob Carlos Charles Daniel David Edward George Hans Henry Jacques James Javier
        John Joseph Juan Klaus Luis Matthew Michael Miguel Mohammed Oliver Pablo Paul Peter Pierre Rahul
        Richard Robert Stefan Thomas William
    """.split(),
    "latin neutral": "Alex Casey Jamie Robin Sam Taylor".split(),
    "cyrillic female": "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    "cyrillic male": "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    "greek female": "Αικατερίνη Βασιλική Ελένη Μαρία Σοφία".split(),
    "greek male": "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος".split(),
}

_CAPITALIZED = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}++(?:-?\p{Lu}\p{Ll}++)?"
# Every identifier contains one of these, so most prose can skip the full regex.
_IDENTIFIER_PREFILTER = "[0-9@=_]|AKIA|ASIA|xox"


def extract_person_names(text: Column, given_names: list[str]) -> Column:
    """Return the distinct words of names that follow a title or start with a given name, joined by ``|``."""
    given_pattern = _regex_alternation(given_names)
    prefix = rf"(?:(?:{'|'.join(TITLES)})\.? ){{1,3}}+|(?=(?:{given_pattern}) )"
    pattern = rf"(?=\p{{Lu}}\p{{Ll}}++\.? \p{{Lu}})(?<!\p{{L}})(?:{prefix})((?:(?:{given_pattern}) ){{0,2}}{_CAPITALIZED})"
    words = split(array_join(regexp_extract_all(text, lit(pattern), 1), " "), " ")
    return array_join(sort_array(array_distinct(words), asc=False), "|")


def build_mention_pattern(names: Column) -> Column:
    """Build a regex matching any identifier or any word from :func:`extract_person_names`, as is or uppercased."""
    identifier_pattern = "|".join(
        f"{entity.lead}(?:{entity.value}){entity.tail}"
        for entity in IDENTIFIER_PATTERNS.values()
    )

    def append_names(words: Column) -> Column:
        case_variants = concat_ws("|", words, upper(words))
        combined_pattern = concat(
            lit(identifier_pattern + r"|(?=\p{Lu})(?<!\p{L})(?:"),
            case_variants,
            lit(r")(?!\p{L})"),
        )
        return when(words == "", identifier_pattern).otherwise(combined_pattern)

    return bind_once(names, append_names)


def find_mentions(text: Column, names: Column) -> Column:
    """Return entity mentions in order of appearance, or null if the text has no names and fails the prefilter."""
    return when(
        (names != "") | text.rlike(_IDENTIFIER_PREFILTER),
        regexp_extract_all(text, build_mention_pattern(names), 0),
    )


def parse_mention(mention: Column, given_names: list[str]) -> Column:
    """Parse a mention into a struct of ``kind``, ``lead``, ``value`` and ``tail``."""
    given_name_pattern = EntityPattern("", f"(?iu:{_regex_alternation(given_names)})")
    candidates = []
    for kind, entity in (
        *IDENTIFIER_PATTERNS.items(),
        ("name", given_name_pattern),
        ("name", NAME_PATTERN),
    ):
        pattern = rf"\A({entity.lead})({entity.value})({entity.tail})\z"
        fields = (
            regexp_extract(mention, pattern, group).alias(field)
            for group, field in enumerate(vars(entity), start=1)
        )
        candidates.append(
            when(mention.rlike(pattern), struct(lit(kind).alias("kind"), *fields))
        )
    return coalesce(*candidates)


def _regex_alternation(words: list[str]) -> str:
    return "|".join(rf"\Q{word}\E" for word in words) or "(?!)"
