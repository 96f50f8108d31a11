import random
from datetime import date

from pyspark.sql import functions as F

from lectern.functions.lists import clean_tags
from lectern.functions.patterns import (
    fold_case,
    found_in,
    is_valid_pattern,
    quote_pattern,
    required_literals,
)
from lectern.functions.text import bare_name, credited_names
from lectern.functions.values import as_count, as_date


def assert_maps(spark, column_func, cases):
    df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert dict(df.select("text", column_func(F.col("text"))).collect()) == cases


def test_as_count_accepts_one_to_fifteen_ascii_digits(spark):
    invalid = ["", " 1", "1\n", "-1", "+1", "1.0", "1e3", "١", "1" * 16, None]
    assert_maps(
        spark, as_count, {"007": 7, "9" * 15: 10**15 - 1} | dict.fromkeys(invalid)
    )


def test_as_date_parses_only_valid_dates(spark):
    invalid = ["2019-02-29", "2019-2-3", "2019", " 2019-02-03", "0000-01-01", "", None]
    valid = {
        "2020-02-29": date(2020, 2, 29),
        "2019-12-31T23:00:00-05:00": date(2019, 12, 31),
    }
    assert_maps(spark, as_date, valid | dict.fromkeys(invalid))


def test_credited_names_splits_on_commas_plus_signs_and_the_word_and(spark):
    unsplit = ["Sandrel", "Réand", "𝒜and B", "and_", "A And B", "A & B"]
    split_cases = {
        "B and A": ["A", "B"],
        "A, B, and C + A": ["A", "B", "C"],
        " and ": [],
        None: None,
    }
    assert_maps(
        spark, credited_names, split_cases | {credit: [credit] for credit in unsplit}
    )


def test_bare_name_normalizes_case_whitespace_and_accents(spark):
    spellings = [" ÉLVANE  Ović", "Élvane Ović"]
    assert_maps(spark, bare_name, dict.fromkeys(spellings, "elvane ovic"))


def test_clean_tags(spark):
    cases = {"b| A |a||": ["a", "b"], None: []}
    assert_maps(spark, lambda text: clean_tags(F.split(text, r"\|")), cases)


def test_is_valid_pattern(spark):
    cases = {
        "a|b": True,
        "": True,
        "(host": False,
        "[live": False,
        "*": False,
        None: False,
    }
    assert_maps(spark, is_valid_pattern, cases)


def test_quoted_pattern_matches_literally(spark):
    pattern = F.lit(quote_pattern(r"(a.\E"))
    assert_maps(
        spark, lambda text: found_in(pattern, text), {r"x(A.\e": True, r"(ab\E": False}
    )


def test_required_literals_extracts_longest_literal_substrings(spark):
    cases = {
        "tidal clock": ["TIDAL CLOCK"],
        "reef|kel+p": ["REEF", "KEL"],
        "colou?r": ["COLO"],
        r"^why .* will\b": [" WILL"],
        "tidal (clock|garden)": ["TIDAL "],
        "s[ae]lts{0,2}": ["LT"],
        "reef|.": [""],
        "(?x)re ef": [""],
        "(?i)reef": ["REEF"],
        r"(?<!\p{L})kelp\n(?=\x41)": ["KELP"],
        r"\b(reef|kelp)\b": ["REEF", "KELP"],
    }
    assert_maps(spark, required_literals, cases)


def test_every_matching_text_contains_a_required_literal(spark):
    rng = random.Random(2)
    tokens = [
        *"aabbcİıσςßſK.^$|?*+()[]{}-\\ 2😀",
        "(?:",
        "{2}",
        "{0,1}",
        "[^",
        r"\b",
        r"\Q",
        r"\x61",
    ]
    tokens += [
        "(?i)",
        "(?x)",
        "(?=",
        "(?<!",
        r"\pL",
        r"\p{L}",
        r"\1",
        r"\0141",
        r"\u0061",
    ]
    patterns = {
        "".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(40_000)
    }
    texts = ["".join(rng.choices("aAbciIΣẞsk2{}[]()+|.\\ 😀", k=7)) for _ in range(60)]
    pattern = F.col("pattern")
    matches_df = (
        spark.createDataFrame([(text,) for text in patterns], "pattern string")
        .filter(is_valid_pattern(pattern))
        .withColumn("literals", required_literals(pattern))
        .withColumn("text", F.explode(F.lit(texts)))
        .filter(found_in(pattern, "text"))
        .withColumn(
            "held",
            F.exists("literals", lambda literal: fold_case("text").contains(literal)),
        )
    )
    assert matches_df.count() > 10_000
    assert matches_df.filter("NOT held").take(5) == []
