"""Format-preserving pseudonymization of PII, using only built-in DataFrame functions.

Each distinct entity maps to one surrogate, derived from an HMAC of the entity under a secret key. Mentions
are therefore replaced consistently across documents, regardless of spacing or case, and a guess cannot
be verified without the key. A surrogate preserves the entity's kind, script and format:

- Digits are replaced by digits, and vowels and consonants by others of the same script.
- Addresses keep their top-level domain, phone numbers their country code and keys their prefix.
- IP addresses stay valid. Card numbers keep their first digit, and pass the Luhn check if the original did.
- A listed given name maps to another of the same gender and script. Other names keep a gendered suffix.

Collisions are checked across the whole corpus: no two entities share a surrogate, and no surrogate matches
a real entity in the corpus, except for given names, which are permuted among themselves.
"""

import hashlib
import hmac
import itertools
import string
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    element_at,
    inline,
    left,
    length,
    lit,
    lower,
    map_contains_key,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    sha2,
    size,
    sort_array,
    split,
    str_to_map,
    struct,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from tickflow.functions.columns import bind_once, evaluate_once
from tickflow.llm import entities
from tickflow.llm.corpus import join_on_row_key, row_key, unique_column_name
from tickflow.operators.joins import join_hot_keys
from tickflow.settings import SettingError, require_settings
from tickflow.workspace import materialize

# The first matching pattern selects a character's replacement alphabet; unmatched characters are unchanged.
_ALPHABETS = {
    r"\p{N}": string.digits,
    "[aeiouà-æè-ïò-öø-ü]": "aeiou",
    r"\p{IsLatin}": "bcdfghjklmnprstvwz",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфх",
    "[αεηιουωάέήίόύώ]": "αεηιοω",
    r"\p{IsGreek}": "βγδθκλμνπρτφχ",
    r"\p{IsArabic}": "بتجحدرزسشعفقكلمن",
    r"\p{IsHebrew}": "בגדהזחטכלמנספקרשת",
    r"[\p{IsDevanagari}&&\p{L}]": "कगचजतदनपबमरलवसह",
    r"\p{IsHiragana}": "かきくけこさしすせそたちつてと",
    r"\p{IsKatakana}": "カキクケコサシスセソタチツテト",
    r"\p{IsHangul}": "가나다라마바사아자차카타파하",
    r"\p{IsHan}": "王李张刘陈杨黄赵周吴徐孙马朱胡林",
    r"\p{L}": string.ascii_lowercase,
}
_ENTITY_KEYS = ["kind", "canonical"]
_NUMBERS = ("phone", "card", "national_id")
_CASELESS = ("email", "name")
# After this many collisions, assume the format's value space is exhausted and generate a longer surrogate.
_ATTEMPTS_PER_LENGTH = 6


def replace_entities(
    docs: DataFrame,
    key: str,
    given_names: Mapping[str, Sequence[str]] = entities.GIVEN_NAMES,
) -> DataFrame:
    """Rewrite ``text`` with surrogates, and add ``n_entities`` and ``replacements`` (``kind``, ``surrogate``).

    Null texts and texts without entities are unchanged. ``given_names`` maps each group to at least two
    names. The key can be recovered from Spark's query plans and event logs, so treat those as
    secrets too.
    """
    require_settings(key=key)
    all_names = [name for group in given_names.values() for name in group]
    mentions = materialize(_extract_mentions(docs, all_names))
    surrogates = build_surrogate_table(mentions.select(*_ENTITY_KEYS), key, given_names)
    formatted = concat("lead", _match_mention_format(), "tail").alias("surrogate")
    sorted_replacements = sort_array(
        collect_set(struct("number", struct("kind", formatted).alias("replacement")))
    )
    doc_replacements = (
        join_hot_keys(mentions, surrogates, _ENTITY_KEYS)
        .groupBy("row_key")
        .agg(sorted_replacements["replacement"].alias("all"))
    )

    matches_col = unique_column_name(docs, "found")
    matches, text = col(matches_col), col("text")
    text_parts = split(
        text,
        entities.build_mention_pattern(entities.extract_person_names(text, all_names)),
    )
    replacements = coalesce(matches, array())
    columns = {
        "text": when(matches.isNull(), text).otherwise(
            _interleave(text_parts, matches["surrogate"])
        ),
        "n_entities": size(replacements).cast("bigint"),
        "replacements": replacements,
    }
    return (
        join_on_row_key(docs, materialize(doc_replacements), matches_col)
        .withColumns(columns)
        .drop(matches_col)
    )


def build_surrogate_table(
    mentions: DataFrame,
    key: str,
    given_names: Mapping[str, Sequence[str]] = entities.GIVEN_NAMES,
) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct (``kind``, ``canonical``) in ``mentions``.

    A candidate is rejected if it is a real entity or already assigned. A shared candidate goes to the entity
    with the smallest ``canonical``. Only unassigned entities are retried, so later passes process few rows.
    """
    originals = materialize(mentions.distinct())
    name_map = _build_given_name_map(given_names, key)

    def is_given_name(col_name: str) -> Column:
        return (col("kind") == "name") & map_contains_key(name_map, col(col_name))

    assigned_dfs = [
        originals.filter(is_given_name("canonical")).withColumn(
            "surrogate", name_map[col("canonical")]
        )
    ]
    reserved = originals.toDF("kind", "surrogate")
    pending = originals.filter(~is_given_name("canonical"))
    n_pending = pending.count()
    for attempt in itertools.count():
        if not n_pending:
            return reduce(DataFrame.unionByName, assigned_dfs)
        candidates = pending.withColumn(
            "surrogate", evaluate_once(_generate_candidate(key, attempt))
        ).filter(~is_given_name("surrogate"))
        available = candidates.join(reserved, ["kind", "surrogate"], "left_anti")
        accepted = materialize(
            available.groupBy("kind", "surrogate").agg(
                F.min("canonical").alias("canonical")
            )
        )
        assigned_dfs.append(accepted)
        n_pending -= accepted.count()
        if n_pending:
            reserved = reserved.unionByName(accepted.select("kind", "surrogate"))
            pending = materialize(pending.join(accepted, _ENTITY_KEYS, "left_anti"))


def _extract_mentions(docs: DataFrame, given_names: list[str]) -> DataFrame:
    text = col("text")
    kind = col("kind")
    value = col("value")
    docs_with_names = docs.select(
        row_key().alias("row_key"),
        "text",
        entities.extract_person_names(text, given_names).alias("names"),
    )
    indexed_mention = posexplode(entities.find_mentions(text, col("names"))).alias(
        "number", "mention"
    )
    mentions = docs_with_names.select("row_key", indexed_mention)
    parsed = mentions.select(
        "row_key",
        "number",
        inline(array(entities.parse_mention(col("mention"), given_names))),
    )
    canonical = (
        when(kind.isin(*_NUMBERS), regexp_replace(value, r"\D", ""))
        .when(kind.isin(*_CASELESS), lower(value))
        .otherwise(value)
    )
    return parsed.withColumn("canonical", canonical)


def _build_given_name_map(given_names: Mapping[str, Sequence[str]], key: str) -> Column:
    """Build a cyclic permutation of each group: sort its names by HMAC and map each one to the next."""

    def hash_name(name: str) -> bytes:
        return hmac.digest(key.encode(), name.encode(), "sha256")

    name_map = {}
    for group, names in given_names.items():
        sorted_names = sorted({name.lower() for name in names}, key=hash_name)
        if len(sorted_names) < 2 or name_map.keys() & sorted_names:
            raise SettingError(
                f"the given names of {group!r} must be at least two, and in no other group"
            )
        name_map.update(zip(sorted_names, sorted_names[1:] + sorted_names[:1]))
    return str_to_map(lit(",".join(map(":".join, name_map.items()))))


def _hmac(key: str, message: Column) -> Column:
    """Compute the HMAC-SHA-256 of ``message``, keyed with the SHA-256 digest of ``key``."""
    padded_key = hashlib.sha256(key.encode()).digest().ljust(64, b"\0")
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    return sha2(
        concat(outer_key, unhex(sha2(concat(inner_key, message.cast("binary")), 256))),
        256,
    )


def _generate_candidate(key: str, attempt: int) -> Column:
    kind = col("kind")
    canonical = col("canonical")
    n_extensions = attempt // _ATTEMPTS_PER_LENGTH

    def generate_from_seed(seed: Column) -> Column:
        randomized = _randomize_characters(repeat(canonical, 1 + n_extensions), seed)
        return when(
            kind == "ip_address",
            _generate_ip_address(canonical, seed, any_width=n_extensions > 0),
        ).otherwise(
            bind_once(
                randomized,
                lambda candidate: when(
                    kind == "card", _generate_card_number(canonical, candidate)
                ).otherwise(candidate),
            )
        )

    return bind_once(
        _hmac(key, concat_ws(" ", kind, lit(str(attempt)), canonical)),
        generate_from_seed,
    )


def _seeded_randint(
    upper_bound: Column | int, seed: Column, position: Column
) -> Column:
    return pmod(xxhash64(seed, position), lit(upper_bound)).cast("int")


def _split_characters(text: Column) -> Column:
    return regexp_extract_all(text, lit("(?s)."), 0)


def _match_case(model: Column, character: Column) -> Column:
    return when(model != lower(model), upper(character)).otherwise(character)


def _randomize_characters(template: Column, seed: Column) -> Column:
    """Replace each letter and digit with one from the same character class. Hex strings remain valid hex."""

    def randomize_string(is_hexadecimal: Column) -> Column:
        def randomize_character(character: Column, position: Column) -> Column:
            alphabet = when(is_hexadecimal & character.rlike(r"\D"), "abcdef")
            for pattern, letters in _ALPHABETS.items():
                alphabet = alphabet.when(character.rlike(f"(?iu){pattern}"), letters)
            replacement = bind_once(
                alphabet,
                lambda letters: letters.substr(
                    _seeded_randint(length(letters), seed, position) + 1, lit(1)
                ),
            )
            return coalesce(_match_case(character, replacement), character)

        return array_join(
            transform(_split_characters(template), randomize_character), ""
        )

    return bind_once(template.rlike(r"\A\p{XDigit}{12,}\z"), randomize_string)


def _generate_ip_address(address: Column, seed: Column, any_width: bool) -> Column:
    def randomize_octet(octet: Column, position: Column) -> Column:
        if any_width:
            return _seeded_randint(256, seed, position)
        min_value, n_values = (
            element_at(lit(by_width), length(octet))
            for by_width in ([1, 10, 100], [9, 90, 155])
        )
        return min_value + _seeded_randint(n_values, seed, position)

    return array_join(
        transform(split(address, r"\."), randomize_octet).cast("array<string>"), "."
    )


def _luhn_sum(number: Column) -> Column:
    digits = _split_characters(reverse(number)).cast("array<int>")
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = transform(
        digits,
        lambda digit, position: when(position % 2 == 1, doubled[digit]).otherwise(
            digit
        ),
    )
    return aggregate(terms, lit(0), lambda acc, term: acc + term)


def _generate_card_number(original: Column, candidate: Column) -> Column:
    payload = concat(
        left(original, lit(1)), candidate.substr(lit(2), length(candidate) - 2)
    )
    check_digit = pmod(
        _luhn_sum(original) - _luhn_sum(concat(payload, lit("0"))), lit(10)
    )
    return concat(payload, check_digit.cast("string"))


def _interleave(text_parts: Column, items: Column) -> Column:
    return array_join(
        zip_with(text_parts, items, lambda part, item: concat_ws("", part, item)), ""
    )


def _match_mention_format() -> Column:
    """Format ``surrogate`` with the separators or letter case of the mention's original ``value``."""
    kind = col("kind")
    value = col("value")
    characters = _split_characters(col("surrogate"))
    return (
        when(kind.isin(*_NUMBERS), _interleave(split(value, r"\d"), characters))
        .when(
            kind.isin(*_CASELESS),
            array_join(zip_with(_split_characters(value), characters, _match_case), ""),
        )
        .otherwise(col("surrogate"))
    )
