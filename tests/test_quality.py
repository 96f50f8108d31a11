from pathlib import Path

import pytest

from lectern import jobs
from lectern.quality.ingest import ACCEPTED_TALKS, QUARANTINED_TALKS, TYPED_TALKS
from lectern.sources.store import Store
from tests.comparing import collect_sorted_rows
from tests.odd_tables import write_tables

# A synthetic delivery with one row for each rejection reason.
RAW_CSV = """id,slug,speakers,title,url
1,a," Zuvo ","Say ""hi"",
twice",""
1,a," Zuvo ","Say ""hi"",
twice",""
,b,,,
 2,c,,,
3,,,,
3,d,,,
4,b,,,
"""


def test_ingest_accepts_valid_rows_and_quarantines_invalid_rows(spark, tmp_path):
    (tmp_path / "talk_list.csv").write_text(RAW_CSV)
    store = Store(spark, str(tmp_path / "out"))
    jobs.ingest_talk_list(spark, str(tmp_path), store.root)
    assert collect_sorted_rows(store.read(ACCEPTED_TALKS)) == [
        ("1", "a", " Zuvo ", 'Say "hi",\ntwice', "", 2)
    ]
    assert collect_sorted_rows(
        store.read(QUARANTINED_TALKS).select("id", "reject_reason")
    ) == [
        (None, "null_id"),
        (" 2", "bad_id"),
        ("3", "id_conflict"),
        ("3", "null_slug"),
        ("4", "slug_conflict"),
    ]


@pytest.mark.parametrize(
    "header", ["slug,id,speakers,title,url", "id,slug,speakers,title"]
)
def test_ingest_rejects_unexpected_header(spark, tmp_path, header):
    (tmp_path / "talk_list.csv").write_text(f"{header}\n1,a,b,c,d\n")
    with pytest.raises(Exception, match="CSV header"):
        jobs.ingest_talk_list(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_typed_talks_are_partitioned_by_year(spark, tmp_path):
    talks = [
        {"_id": "1", "slug": "a", "publishedAt": "2019-02-28", "duration": "12:30"},
        {"_id": "2", "slug": "b", "publishedAt": "2019-02-30", "duration": "-1"},
        {"_id": "3", "slug": "c"},
    ]
    store = Store(spark, str(tmp_path / "out"))
    jobs.typed_talks(spark, write_tables(tmp_path, talks=talks), store.root)
    partitions = {
        path.name
        for path in Path(store.current_path(TYPED_TALKS)).glob("published_year=*")
    }
    assert partitions == {
        "published_year=2019",
        "published_year=__HIVE_DEFAULT_PARTITION__",
    }
    report = store.manifest(TYPED_TALKS)["report"]
    assert report == {"unreadable_durations": 2, "unreadable_dates": 1}
