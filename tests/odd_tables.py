"""Small input tables covering edge cases: nulls, duplicates, ties, hot keys and malformed text.

All data is synthetic, including the deliberately corrupted values.
"""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from lectern.sources.tables import INPUT_TABLES, Table

NAMES = [
    "Élvane Tormiquel",
    "ÉLVANE TORMIQUEL",
    "Elvane Tormiquel",
    "Élvane  Tormiquel ",
    "Zuvo",
    "Zuvoli",
    "Sandrel Orvath",
    "Sandrel Orvat",
    "Sandrel Orvath😀",
    "Réand",
    "𝒜and B",
    "A",
    "Z Z",
    "Kiv (host)",
    "Kiv_2",
]
NAME_SEPARATORS = [" and ", ", ", " + ", " & ", " And ", ", and ", ",,", "-and-"]
TAGS = [
    "feminism",
    "Feminism",
    " feminism",
    "art",
    "art",
    "sea",
    "sky",
    "a,b",
    'say "hi"',
    "back\\",
    "",
    " ",
    "é",
    "😀",
    "～",
    None,
]
WORDS = "tidal Clock garden ÉCOLUME reef kelp the the 42 Zuvo Z A".split()
WORD_SEPARATORS = [" ", " ", " ", " ", ", ", "\n", "\r\n", '"', "\\", "_", "😀", ""]
COUNTS = [
    "0",
    "5",
    "5",
    "007",
    "360",
    "1080",
    "1081",
    "2000000",
    "1000000",
    "999999999999999",
    "1000000000000000",
    "-1",
    " 7",
    "7\n",
    "1.2M",
    "١٢",
    "",
    None,
]
DATES = [
    "2019-02-28",
    "2019-02-28T10:00:00Z",
    "2020-02-29",
    "2020-07-01x",
    "2022-12-31T23:59:59Z",
    "2023-01-01",
    "2024-05-05",
    "2019-02-30",
    "2019-2-3",
    " 2019-02-28",
    "0000-01-01",
    "",
    None,
]
PATTERNS = [
    "zuvo",
    "ÉLVANE",
    "^s.ndrel",
    "reef|kelp",
    "tidal (clock|garden)",
    "écolume",
    "k?elp",
    r"\+",
    r"\(host\)",
    "(host",
    "[live",
    "*star",
    "",
    " ",
    "a",
    "FEMINISM",
    " art ",
    "sea",
    None,
]
TOOLS = ["get_talk"] * 4 + [
    "search_by_tag",
    "search_by_speaker",
    "search_by_keyword",
    "GET_TALK",
]
START_TIME = datetime(2025, 3, 21, 23, 0, tzinfo=UTC)


def write_table(path: Path, table: Table, rows: list[dict]) -> None:
    """Write rows to a single Parquet file, filling missing fields with null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(table.schema)), path)


def write_tables(data_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write all input tables to data_dir and return its path. Unspecified tables are empty."""
    for table in INPUT_TABLES:
        write_table(
            data_dir / f"{table.name}.parquet", table, rows_by_table.get(table.name, [])
        )
    return str(data_dir)


class EdgeCaseTableGenerator(random.Random):
    """Generate tables by sampling small value pools to produce duplicate keys and sort ties."""

    def __init__(self, seed: int, talk_count: int = 90):
        super().__init__(seed)
        self.ids = [str(i) for i in range(1, talk_count + 1)]
        self.slugs = [f"{self.choice('abZé😀')}_{talk_id}" for talk_id in self.ids]
        self.slugs[0] = "elvane_tormiquel_the_tidal_clock_1"
        self.videos = ["", "V1", *(f"v{i}" for i in range(30))]

    def tables(self) -> dict[str, list[dict]]:
        """Generate rows for every input table, keyed by table name."""
        talk_count = len(self.ids)
        return {
            "talks": [self._talk(*keys) for keys in zip(self.ids, self.slugs)],
            "talk_list": self._rows(
                talk_count, lambda _: self._talk(self._id(), self._slug())
            ),
            "talk_details": self._rows(
                talk_count, lambda _: self._talk(self._id(), None)
            ),
            "talk_tags": self._rows(2 * talk_count, self._tag),
            "related_videos": self._rows(3 * talk_count, self._link),
            "speaker_names": [
                {
                    "_id": str(n),
                    "speakers": self.choice([self._credit(), "", " ", *NAMES[:10]]),
                }
                for n in range(50)
            ],
            "video_matches": [self._match(i) for i in range(talk_count)],
            "video_stats": self._rows(
                40, lambda _: self._video(self.choice(self.videos))
            ),
            "stats_responses": self._rows(150, self._response),
            "channel_responses": self._rows(40, self._channel),
            "playlist_pages": self._rows(120, self._page),
            "lookup_requests": self._rows(400, self._request),
        }

    def _rows(self, count: int, make_row) -> list[dict]:
        rows = [make_row(i) for i in range(count)]
        rows += self.choices(rows, k=count // 8)
        self.shuffle(rows)
        return rows

    def _maybe(self, value):
        return None if self.random() < 0.1 else value

    def _hot(self, values: list):
        return values[0] if self.random() < 0.2 else self.choice(values)

    def _some(self, max_items: int, make_item) -> list | None:
        return self._maybe([make_item() for _ in range(self.randint(0, max_items))])

    def _id(self) -> str | None:
        return self._maybe(self._hot([*self.ids, " 1", "01", "x", "", "900", "901"]))

    def _slug(self) -> str | None:
        return self._maybe(self._hot([*self.slugs, *(f"{c}new" for c in " !Aabcé😀")]))

    def _instant(self) -> datetime:
        days = self.randint(0, 4)
        minutes = 10 * self.randint(0, 12)
        return START_TIME + timedelta(
            days=days, minutes=minutes, microseconds=self.randint(0, 1)
        )

    def _text(self, max_words: int) -> str | None:
        fragments = self._some(
            max_words, lambda: self.choice(WORDS) + self.choice(WORD_SEPARATORS)
        )
        return None if fragments is None else "".join(fragments)

    def _credit(self) -> str | None:
        names = self.choices(NAMES, k=self.choice([1, 1, 1, 1, 1, 1, 2, 3]))
        return self._maybe(self.choice(NAME_SEPARATORS).join(names))

    def _talk(self, talk_id: str | None, slug: str | None) -> dict:
        return {
            "_id": talk_id,
            "id": talk_id,
            "slug": slug,
            "speakers": self._credit(),
            "title": self._text(8),
            "url": self.choice(["u", "u", "", None]),
            "description": self._maybe(
                f"{self._text(12)}{self._credit()}{self._text(3)}"
            ),
            "duration": self.choice(COUNTS),
            "publishedAt": self.choice(DATES),
            "tags": self._some(6, lambda: self.choice(TAGS)),
        }

    def _tag(self, _: int) -> dict:
        return {"id": self._id(), "tag": self.choice(TAGS)}

    def _link(self, _: int) -> dict:
        return {
            "id": self._id(),
            "related_id": self._id(),
            "slug": self._slug(),
            "viewedCount": self.choice(COUNTS),
        }

    def _match(self, row_id: int) -> dict:
        return {
            "_id": str(row_id),
            "slug": self._slug(),
            "yt_id": self._maybe(self._hot([*self.videos[2:20], "", "never_fetched"])),
            "yt_title": self._text(3),
            "score": self.choice([0.5, 0.5, 0.9, 0.0, -1.0, float("nan"), None]),
        }

    def _snippet(self) -> dict | None:
        snippet = {
            "publishedAt": self.choice(DATES),
            "channelId": self.choice(["c1", "c2", "", None]),
            "title": self.choice(
                ["Old", "Old", "Old", "New", self._text(9), self._text(9)]
            ),
            "resourceId": self._maybe(
                {"videoId": self._maybe(self.choice(self.videos))}
            ),
        }
        return self._maybe(snippet)

    def _video(self, video_id: str | None) -> dict:
        metric_names = ("viewCount", "commentCount", "likeCount", "favoriteCount")
        statistics = self.choice(
            [None, {}, *[{name: self.choice(COUNTS) for name in metric_names}] * 8]
        )
        return {"id": video_id, "snippet": self._snippet(), "statistics": statistics}

    def _response(self, response_id: int) -> dict:
        requested_ids = [
            self._hot(self.videos[::-1]) for _ in range(self.choice([1, 1, 2, 5]))
        ]

        def make_item() -> dict | None:
            return self._maybe(self._video(self._maybe(self.choice(requested_ids))))

        return {
            "response_id": response_id,
            "fetched_at": self._instant(),
            "requested_ids": ",".join(requested_ids),
            "items": self._some(5, make_item),
            "error": self.choice(
                [None, None, None, None, {}, {"code": 403}, {"code": 500}]
            ),
        }

    def _channel(self, response_id: int) -> dict:
        def make_item() -> dict | None:
            playlists = self._maybe(
                {"uploads": self.choice(["p1", "p1", "p2", "p2", "p9", None])}
            )
            return self._maybe(
                {"contentDetails": self._maybe({"relatedPlaylists": playlists})}
            )

        return {
            "response_id": response_id,
            "channel_id": f"c{self.randint(1, 24)}",
            "fetched_at": self._instant(),
            "items": self._some(3, make_item),
        }

    def _page(self, page_id: int) -> dict:
        page_tokens = [None, "b", "c", "d", self.choice([None, "", "b"])]
        page_index = self.randrange(4)
        return {
            "page_id": page_id,
            "crawl_id": self.randint(1, 8),
            "playlistId": self.choice(["p1", "p2"]),
            "fetched_at": self._instant(),
            "pageToken": "" if self.random() < 0.05 else page_tokens[page_index],
            "nextPageToken": page_tokens[page_index + 1],
            "items": self._some(4, lambda: self._maybe({"snippet": self._snippet()})),
        }

    def _request(self, request_id: int) -> dict:
        tool = self.choice(TOOLS)
        return {
            "request_id": request_id,
            "requested_at": self._instant(),
            "client_id": self._maybe(self._hot(list(range(12)))),
            "tool": tool,
            "argument": self._slug() if tool == "get_talk" else self.choice(PATTERNS),
            "max_rows": self.choice([None, None, 1, 3, 100, 0, -1]),
        }
