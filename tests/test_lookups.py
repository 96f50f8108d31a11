from functools import partial

import pytest

from lectern import cli, jobs
from lectern.functions import patterns
from lectern.lookups import batch
from lectern.sources.store import Store
from tests.comparing import collect_sorted_rows
from tests.odd_tables import START_TIME, write_tables

TALKS = [
    {"_id": "1", "slug": "c", "title": "Étion (live)", "tags": ["Culture"]},
    {"_id": "2", "slug": "b", "title": "étion live", "tags": ["culture", "culture"]},
    {"_id": "3", "slug": "a", "title": "etion", "description": "x" * 30_000 + " ALİ"},
]


def collect_titles(df):
    return [row.title for row in df.collect()]


def make_search_requests(tool, arguments, max_rows=None):
    return [
        {
            "request_id": n,
            "requested_at": START_TIME,
            "tool": tool,
            "argument": arg,
            "max_rows": max_rows,
        }
        for n, arg in enumerate(arguments)
    ]


def test_tag_search_lowercases_query_but_not_stored_tags(spark, tmp_path):
    data_dir = write_tables(tmp_path, talks=TALKS)
    assert collect_titles(jobs.search_by_tag(spark, data_dir, "CULTURE")) == [
        "étion live"
    ]
    assert (
        collect_titles(jobs.search_by_tag(spark, data_dir, "culture", limit=-1)) == []
    )


def test_keyword_search_ignores_case_but_not_accents_and_supports_literals(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path, talks=TALKS)
    search = partial(jobs.search_by_keyword, spark, data_dir)
    assert collect_titles(search("ÉTION")) == ["étion live", "Étion (live)"]
    assert collect_titles(search("(live", literal=True)) == ["Étion (live)"]


def test_slug_lookup_uses_predicate_pushdown(spark, sample_dir, capsys):
    jobs.get_talk(spark, sample_dir, "some_slug").explain("formatted")
    assert (
        "PushedFilters: [IsNotNull(slug), EqualTo(slug,some_slug)]"
        in capsys.readouterr().out
    )


@pytest.mark.parametrize("inline_patterns", [batch.INLINE_PATTERNS, 0])
def test_batch_search_scans_full_text_and_reports_invalid_patterns(
    spark, tmp_path, monkeypatch, inline_patterns
):
    monkeypatch.setattr(batch, "INLINE_PATTERNS", inline_patterns)
    requests = make_search_requests(
        "search_by_keyword", [" ali", "etion\nx", "[live", None, r"^\p{L}{5}$"]
    )
    data_dir = write_tables(tmp_path, talks=TALKS, lookup_requests=requests * 2)
    store = Store(spark, str(tmp_path / "out"))
    result_df = jobs.batch_search_by_keyword(spark, data_dir, store.root)
    assert collect_sorted_rows(result_df.select("request_id", "slug")) == [
        (0, "a"),
        (4, "a"),
    ]
    assert collect_sorted_rows(store.read(batch.INVALID_KEYWORD_PATTERNS)) == [
        (2, "[live"),
        (3, None),
    ]


def test_pathological_patterns_do_not_fail_other_searches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(patterns, "SECONDS_PER_TEXT", 0.5)
    talks = [
        {
            "_id": "1",
            "slug": "long",
            "title": "long",
            "description": "The" + "a\n" * 15_000 + "of",
        },
        {"_id": "2", "slug": "trap", "title": "a" * 5000 + "!"},
    ]
    queries = [r"the(.|\n)*of", "(a+)+$", r"(?<=the)(a\n)*o", r"^(a|aa)+\1$", "a!"]
    queries += ["((a{999}){999}){999}"]
    data_dir = write_tables(
        tmp_path,
        talks=talks,
        lookup_requests=make_search_requests("search_by_keyword", queries),
    )
    store = Store(spark, str(tmp_path / "out"))
    result_df = jobs.batch_search_by_keyword(spark, data_dir, store.root)
    assert collect_sorted_rows(result_df.select("request_id", "slug")) == [
        (0, "long"),
        (2, "long"),
        (4, "trap"),
    ]
    assert collect_sorted_rows(store.read(batch.INVALID_KEYWORD_PATTERNS)) == [
        (3, queries[3]),
        (5, queries[5]),
    ]
    assert collect_titles(jobs.search_by_keyword(spark, data_dir, queries[0])) == [
        "long"
    ]


def test_batch_search_scans_more_talks_until_limit_is_reached(spark, tmp_path):
    talks = [
        {"_id": str(n), "slug": f"{n:04d}", "title": f"talk {n}"} for n in range(1500)
    ]
    requests = make_search_requests(
        "search_by_keyword", [r"talk \d", r"talk 9\d\d", r"[1][4]\d\d"], 2
    )
    data_dir = write_tables(tmp_path, talks=talks, lookup_requests=requests)
    rows = collect_sorted_rows(
        jobs.batch_search_by_keyword(spark, data_dir).select("request_id", "slug")
    )
    assert [int(slug) for _, slug in rows] == [0, 1, 900, 901, 1400, 1401]


def test_batch_search_supports_max_int_row_limit(spark, tmp_path):
    talks = [{"_id": str(n), "slug": f"{n:04d}", "tags": ["art"]} for n in range(1500)]
    requests = make_search_requests("search_by_tag", ["art"], max_rows=2**31 - 1)
    data_dir = write_tables(tmp_path, talks=talks, lookup_requests=requests)
    result_df = jobs.batch_search_by_tag(spark, data_dir).select("position", "slug")
    assert collect_sorted_rows(result_df) == [(n + 1, f"{n:04d}") for n in range(1500)]


def test_cli_passes_options_and_saves_result(spark, tmp_path):
    data_dir = write_tables(tmp_path, talks=TALKS)
    output_path = str(tmp_path / "saved")
    options = [
        "--pattern",
        "n (",
        "--literal",
        "--limit",
        "1",
        "--save-to",
        output_path,
    ]
    cli.run(
        spark, cli.build_parser().parse_args(["search_by_keyword", data_dir, *options])
    )
    assert collect_titles(spark.read.parquet(output_path)) == ["Étion (live)"]
