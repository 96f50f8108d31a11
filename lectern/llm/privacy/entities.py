"""Detect PII and secrets in text.

Every regex quantifier is bounded or possessive, so matching runs in linear time and cannot
overflow the stack.
"""

from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from lectern.llm.corpus import let

# Common given names that are not also common words, keyed by script and typical gender.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """Alice Amanda Andrea Angela Anna Barbara Camille Carmen Catherine
        Charlotte Claudia Elena Elizabeth Emily Emma Giulia Hannah Isabel Jane Jennifer Jessica
        Julia Karen Laura Linda Lisa Lucía Margaret Maria Marie Mary María Monika Olivia Patricia
        Priya Sabine Sarah Sofia Sophie Susan""".split(),
    (
        "latin",
        "male",
    ): """Ahmed Alejandro Andreas Andrew Anthony Antonio Bob Carlos Charles
        Christopher Daniel David François George Giovanni Jacques James Javier John Joseph José
        Juan Jürgen Klaus Luis Manuel Matthew Michael Miguel Mohammed Nicolas Paul Peter Pierre
        Rajesh Richard Robert Stefan Thomas William Wolfgang""".split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей".split(),
    ("greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    ("greek", "male"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος".split(),
    ("arabic", "female"): "خديجة زينب عائشة فاطمة ليلى مريم".split(),
    ("arabic", "male"): "أحمد إبراهيم خالد محمد مصطفى يوسف".split(),
}
# English, German, French and Spanish honorifics that precede a name.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora".split()


@dataclass(frozen=True)
class EntityType:
    """An entity type's regexes: a ``lead`` prefix to preserve and a ``body`` to replace.

    If ``grouped`` is set, only the letters and digits of the body identify the entity.
    """

    name: str
    body: str
    lead: str = ""
    grouped: bool = False


_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|\d\d?)"
_HEX = r"(?:\p{XDigit}{1,4}+:)"
_MAILBOX = r"(?:[\p{LC}\d][\p{LC}\d._%+-]{0,63}+|\p{Lo}{1,64}+)"
_SECRET_NAME = (
    r"(?i:password|passwd|pwd|secret|token|(?:api|access|secret)[_-]?key)[\"']?+ {0,3}+"
)
ENTITY_TYPES = [
    EntityType("email", _MAILBOX + r"@(?:[\p{L}\d-]{1,63}+\.){1,10}\p{LC}{2,24}"),
    EntityType(
        "secret",
        r"[^\s\"',;]{5,4095}[\p{L}\d]",
        lead=_SECRET_NAME + r"(?:= {0,3}+[\"']?+|: {0,3}+(?:[\"']|(?=\p{L}{0,64}+\d)))",
    ),
    EntityType("secret", r"[A-Z\d]{16}", lead="A[KS]IA"),
    EntityType(
        "secret",
        r"[A-Za-z\d_-]{19,255}[A-Za-z\d]",
        lead="(?:gh[pousr]_|sk-|xox[abp]-|AIza)",
    ),
    EntityType(
        "iban",
        r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?(?![A-Z]{4})[A-Z\d]{4}){2,6}(?: ?\d{1,3})?",
        grouped=True,
    ),
    EntityType(
        "card", r"\d{4}(?:[ -]?\d{4}){3}|3\d{3}[ -]?\d{6}[ -]?\d{5}", grouped=True
    ),
    EntityType("ssn", r"\d{3}-\d\d-\d{4}", grouped=True),
    EntityType("ipv4", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    EntityType(
        "ipv6", rf"{_HEX}(?:{_HEX}{{6}}|{_HEX}{{1,5}}:{_HEX}{{0,4}})\p{{XDigit}}{{1,4}}"
    ),
    EntityType(
        "phone",
        r"(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}",
        lead=r"(?:\+1[ .-]?)?",
        grouped=True,
    ),
    EntityType(
        "phone",
        r"(?:\(\d{1,4}\) ?)?\d(?:[ .-]?\d){6,11}",
        lead=r"\+(?:[17]|\d\d)[ .-]?",
        grouped=True,
    ),
]
NAME_ENTITY_TYPES = ["given_name", "surname"]
GROUPED_ENTITY_TYPES = sorted(
    {entity_type.name for entity_type in ENTITY_TYPES if entity_type.grouped}
)

_ALL_GIVEN_NAMES = sorted(name for names in GIVEN_NAMES.values() for name in names)
_GIVEN_NAME = "|".join(
    f"{initial}(?iu:{'|'.join(name[1:] for name in names)})"
    for initial, names in groupby(_ALL_GIVEN_NAMES, lambda name: name[0])
)
_TITLE = f"(?:{'|'.join(TITLES)})"
_NAME_WORD = r"(?:\p{Lu}['’])?\p{Lu}[\p{L}\p{M}]{1,40}+(?:-\p{Lu}[\p{L}\p{M}]{1,40}+)?"
_NEXT_NAME = rf"(?: (?:\p{{Lu}}\. )?(?!{_TITLE}\b){_NAME_WORD})"
_PERSON = rf"(?=[\p{{Lu}}\p{{Lo}}])(?:{_TITLE}\.?{_NEXT_NAME}|{_GIVEN_NAME}){_NEXT_NAME}{{0,2}}"
_STRUCTURED = "|".join(
    f"{entity_type.lead}(?:{entity_type.body})" for entity_type in ENTITY_TYPES
)
# Word characters for boundary checks. Scripts written without spaces may be adjacent to a mention.
_WORD_PART = r"[\p{LC}\dء-ي]"
_OPENING = f"(?<!{_WORD_PART})(?:{_STRUCTURED}"
_CLOSING = f")(?!{_WORD_PART})"
_ANY_ENTITY = f"{_OPENING}|{_PERSON}{_CLOSING}"


def has_mentions(text: Column) -> Column:
    """Return whether the text contains any entity mention, or false if it is null."""
    return F.coalesce(text.rlike(_ANY_ENTITY), F.lit(False))


def extract_mentions(text: Column) -> Column:
    """Extract entity mentions in order of appearance. Each word of a name is a separate mention.

    A person is detected by a title or a listed given name. The words of that name are then also
    matched on their own, anywhere in the same text.
    """

    def add_standalone_names(matches: Column) -> Column:
        person_names = F.array_join(
            F.filter(matches, lambda x: ~x.rlike(f"^(?:{_STRUCTURED})$")), " "
        )
        case_variants = F.concat_ws(
            " ", person_names, F.upper(person_names), F.initcap(person_names)
        )
        word_pattern = rf"(?<!\S)(?!(?iu:{_TITLE})(?!\S))[^\s.]++(?!\S)"
        name_words = F.regexp_extract_all(case_variants, F.lit(word_pattern), 0)
        all_matches = F.regexp_extract_all(text, build_mention_pattern(name_words), 0)
        return F.when(person_names == "", matches).otherwise(all_matches)

    return let(F.regexp_extract_all(text, F.lit(_ANY_ENTITY), 0), add_standalone_names)


def build_mention_pattern(name_words: Column) -> Column:
    """Build a regex that matches any structured entity or any of ``name_words``."""
    longest_first = F.sort_array(F.array_distinct(name_words), asc=False)
    return F.concat(F.concat_ws("|", F.lit(_OPENING), longest_first), F.lit(_CLOSING))


def parse_mention(mention: Column) -> Column:
    """Return a struct of the mention's entity type (``kind``) and prefix (``lead``)."""
    is_given_name = F.upper(mention).isin([name.upper() for name in _ALL_GIVEN_NAMES])
    result = F.struct(
        F.when(is_given_name, "given_name").otherwise("surname"), F.lit("")
    )
    for entity_type in reversed(ENTITY_TYPES):
        pattern = f"^({entity_type.lead})(?:{entity_type.body})$"
        parsed = F.struct(
            F.lit(entity_type.name), F.regexp_extract(mention, pattern, 1)
        )
        result = F.when(mention.rlike(pattern), parsed).otherwise(result)
    return result.cast("struct<kind: string, lead: string>")


def canonicalize_entity(kind: Column, body: Column) -> Column:
    """Normalize a mention's body so that all variants of an entity have the same value."""
    return (
        F.when(kind == "secret", body)
        .when(kind.isin(GROUPED_ENTITY_TYPES), F.regexp_replace(body, r"\P{Alnum}", ""))
        .otherwise(F.lower(body))
    )
