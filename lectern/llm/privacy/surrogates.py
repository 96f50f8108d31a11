"""Assign a unique surrogate to each entity in a corpus."""

import hashlib
import hmac
import string
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.llm.corpus import let
from lectern.llm.privacy.entities import GIVEN_NAMES
from lectern.sources.scratch import discard, materialize_and_count

# After this many collisions, treat the format's value space as exhausted and lengthen surrogates.
MAX_FORMAT_PRESERVING_ATTEMPTS = 8

# Vowels and consonants used to generate names, by Unicode script.
LETTERS_BY_SCRIPT = {
    "Cyrillic": ("аеиоу", "бвгдзклмнпрст"),
    "Greek": ("αεηιο", "βγδζκλμνπρτφ"),
    "Latin": ("aeiou", "bdfghklmnprstvz"),
}
# First and last letter of the range to sample from for each caseless script.
CASELESS_RANGES = {
    "Arabic": "بغ",
    "Devanagari": "कन",
    "Han": "一仿",
    "Hangul": "가깋",
    "Hebrew": "אי",
    "Hiragana": "かぢ",
    "Katakana": "カヂ",
    "Thai": "กฮ",
}
# Slavic and Greek surname suffixes that indicate gender.
GENDERED_ENDING = "(?<=...)(?:[ое]ва?|ина?|ск(?:ий|ая)|ος|ου|ης|ová|sk[ia])$"


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct ``kind`` and ``value``.

    Given names are permuted within their list. Other surrogates are generated from a keyed hash
    and retried if they collide with a real value of the same kind or another entity's surrogate.
    """
    secret = hashlib.sha256(key.encode()).hexdigest()
    originals, num_pending = materialize_and_count(
        entities.filter("kind <> 'given_name'")
    )
    permuted_name = F.create_map(*map(F.lit, _permute_given_names(secret)))[
        F.upper("value")
    ]
    given_names = entities.filter("kind = 'given_name'").withColumn(
        "surrogate", permuted_name
    )
    pending = originals
    assigned = given_names.limit(0)
    attempt = 0
    while num_pending:
        reserved = originals.selectExpr("kind", "value AS surrogate").unionByName(
            assigned.drop("value")
        )
        candidates = pending.withColumn(
            "surrogate", _generate_candidate(secret, attempt)
        )
        available = candidates.join(reserved, ["kind", "surrogate"], "left_anti")
        accepted, num_accepted = materialize_and_count(
            available.groupBy("kind", "surrogate").agg(F.min("value").alias("value"))
        )
        assigned = assigned.unionByName(accepted)
        pending = originals.join(assigned, ["kind", "value"], "left_anti")
        num_pending = num_pending - num_accepted
        attempt = attempt + 1
    discard(originals)
    return given_names.unionByName(assigned)


def _permute_given_names(secret: str) -> list[str]:
    """Map each given name to the next in a keyed shuffle of its list, as a flat key/value list."""
    pairs = []
    for names in GIVEN_NAMES.values():
        shuffled = sorted(
            names,
            key=lambda name: hmac.digest(secret.encode(), name.encode(), "sha256"),
        )
        for name, next_name in zip(shuffled, shuffled[1:] + shuffled[:1]):
            pairs += [name.upper(), next_name.lower()]
    return pairs


def _generate_candidate(secret: str, attempt: int) -> Column:
    kind, value = F.col("kind"), F.col("value")

    def derive_seed(source: Column, salt: int = attempt) -> Column:
        return F.sha2(F.concat_ws(":", F.lit(f"{secret}:{salt}"), kind, source), 256)

    def randomize(pattern: Column) -> Column:
        return let(derive_seed(value), partial(_randomize_characters, pattern))

    growth = max(attempt - MAX_FORMAT_PRESERVING_ATTEMPTS + 1, 0)
    padded = F.concat(value, F.lit("0" * growth))
    mailbox = F.concat(F.substring_index(value, "@", 1), F.lit("0" * growth + "@"))
    host, tld = (F.regexp_extract(value, r"@(.*)(\.[^.]*)", group) for group in (1, 2))
    host = let(derive_seed(host, 0), partial(_randomize_characters, host))
    stem = F.regexp_replace(value, GENDERED_ENDING, "")
    suffix = F.regexp_extract(value, GENDERED_ENDING, 0)
    surname = F.concat(
        let(derive_seed(stem), partial(_generate_pronounceable_name, stem, growth)),
        suffix,
    )
    card = F.concat(F.left(value, F.lit(1)), randomize(F.substr(padded, F.lit(3))))
    account = randomize(F.substr(padded, F.lit(5)))
    return (
        F.when(kind == "surname", surname)
        .when(kind == "email", F.concat(randomize(mailbox), host, tld))
        .when(kind == "card", let(card, _with_luhn_digit))
        .when(
            kind == "iban", let(account, partial(_build_iban, F.left(value, F.lit(2))))
        )
        .when(
            kind == "ipv4",
            F.concat(
                _generate_ipv4(value, derive_seed(value)),
                randomize(F.lit("0" * growth)),
            ),
        )
        .otherwise(randomize(padded))
    )


def _sample_character(alphabet: Column, seed: Column, position: Column) -> Column:
    index = F.pmod(F.xxhash64(seed, position), F.length(alphabet)).cast("int")
    return F.substr(alphabet, index + 1, F.lit(1))


def _get_alphabet(sample: Column, is_vowel: Column) -> Column:
    """Return vowels or consonants in the script of the sample's first letter, Latin by default."""
    alphabet = F.when(is_vowel, LETTERS_BY_SCRIPT["Latin"][0]).otherwise(
        LETTERS_BY_SCRIPT["Latin"][1]
    )
    for script, (first, last) in CASELESS_RANGES.items():
        letters = "".join(map(chr, range(ord(first), ord(last) + 1)))
        alphabet = F.when(sample.rlike(rf"^\p{{Is{script}}}"), letters).otherwise(
            alphabet
        )
    for script, (vowels, consonants) in LETTERS_BY_SCRIPT.items():
        letters = F.when(is_vowel, vowels).otherwise(consonants)
        alphabet = F.when(sample.rlike(rf"^\p{{Is{script}}}"), letters).otherwise(
            alphabet
        )
    return alphabet


def _randomize_characters(pattern: Column, seed: Column) -> Column:
    """Replace digits with random digits and letters with random ones of the same script and case."""
    vowels = "".join(vowels for vowels, _ in LETTERS_BY_SCRIPT.values())

    def randomize_character(
        is_hex: Column, character: Column, position: Column
    ) -> Column:
        alphabet = (
            F.when(character.rlike(r"\d"), string.digits)
            .when(~character.rlike(r"\p{L}"), character)
            .when(is_hex, "abcdef")
            .otherwise(_get_alphabet(character, character.rlike(f"(?iu)[{vowels}]")))
        )
        return let(
            _sample_character(alphabet, seed, position), partial(in_case_of, character)
        )

    return let(
        pattern.rlike(r"^\p{XDigit}[\p{XDigit}:]{7,}+$"),
        lambda is_hex: F.array_join(
            F.transform(
                split_characters(pattern), partial(randomize_character, is_hex)
            ),
            "",
        ),
    )


def _generate_pronounceable_name(name: Column, growth: int, seed: Column) -> Column:
    """Alternate consonants and vowels in the name's script, preserving hyphens and apostrophes."""

    def generate_letter(position: Column) -> Column:
        original = F.substr(name, position, F.lit(1))
        sampled = _sample_character(
            _get_alphabet(name, position % 2 == 0), seed, position
        )
        return F.when(original.isin("-", "'", "’"), original).otherwise(sampled)

    positions = F.sequence(F.lit(1), F.greatest(F.length(name), F.lit(5)) + growth)
    return F.array_join(F.transform(positions, generate_letter), "")


def _generate_ipv4(address: Column, seed: Column) -> Column:
    """Generate an IPv4 address with the same number of digits per octet as the original."""

    def generate_octet(digits: Column, position: Column) -> Column:
        low, size = (
            F.lit(n)[F.length(digits) - 1] for n in ([1, 10, 100], [9, 90, 155])
        )
        return (low + F.pmod(F.xxhash64(seed, position), size)).cast("string")

    return F.array_join(F.transform(F.split(address, r"\."), generate_octet), ".")


def _with_luhn_digit(digits: Column) -> Column:
    def apply_weight(digit: Column, position: Column) -> Column:
        doubled = F.translate(digit, string.digits, "0246813579")
        return F.when(position % 2 == 0, doubled).otherwise(digit).cast("int")

    weighted_digits = F.transform(split_characters(F.reverse(digits)), apply_weight)
    check_digit = F.aggregate(
        weighted_digits, F.lit(0), lambda acc, x: F.pmod(acc - x, F.lit(10))
    )
    return F.concat(digits, check_digit)


def _build_iban(country: Column, account: Column) -> Column:
    """Build an IBAN with valid ISO 13616 check digits."""
    numbers = F.transform(
        split_characters(F.concat(account, country)), lambda c: F.conv(c, 36, 10)
    )
    remainder = F.aggregate(
        F.array_append(numbers, "00"),
        F.lit(0),
        lambda acc, n: F.concat(acc, n).cast("int") % 97,
    )
    return F.concat(country, F.format_string("%02d", 98 - remainder), account)


def split_characters(text: Column) -> Column:
    """Split text into an array of Unicode code points."""
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def in_case_of(sample: Column, text: Column) -> Column:
    """Uppercase ``text`` if ``sample`` is all uppercase; otherwise return it unchanged."""
    is_uppercase = sample.rlike(r"\p{Lu}") & ~sample.rlike(r"\p{Ll}")
    return F.when(is_uppercase, F.upper(text)).otherwise(text)
