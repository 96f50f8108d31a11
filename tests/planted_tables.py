"""Small synthetic tables with latent structure for models to learn, plus edge-case rows."""

import random
from datetime import timedelta

from tests.odd_tables import START_TIME

NUM_THEMES = 12
NUM_TALKS = 360


def generate_themed_tables() -> dict[str, list[dict]]:
    """Generate talks whose text, tags, links and viewers cluster by theme, plus matching videos."""
    rng = random.Random(8)
    talks = [_talk(rng, talk_id) for talk_id in range(NUM_TALKS)]
    talks_by_theme = [talks[theme::NUM_THEMES] for theme in range(NUM_THEMES)]
    views = {talk["slug"]: int(rng.lognormvariate(10, 2)) for talk in talks}

    links = [
        {
            "id": talk["_id"],
            "related_id": related["_id"],
            "slug": related["slug"],
            "viewedCount": str(views[related["slug"]]),
        }
        for theme_talks in talks_by_theme
        for talk in theme_talks
        for related in [*rng.sample(theme_talks, 5), rng.choice(talks)]
    ]
    matches = [
        {"_id": talk["_id"], "slug": talk["slug"], "yt_id": talk["_id"]}
        for talk in talks
    ]
    stats = [
        {
            "id": talk["_id"],
            "statistics": {"viewCount": str(views[talk["slug"]] * factor)},
        }
        for talk, factor in zip(talks, rng.choices([1, 2, 3], k=NUM_TALKS))
    ]
    uploads = [_make_video(talk) for talk in talks]
    requests = [
        {
            "request_id": 10 * client_id + day,
            "requested_at": START_TIME + timedelta(days=day - 4),
            "client_id": client_id,
            "tool": "get_talk",
            "argument": talk["slug"],
        }
        for client_id in range(120)
        for day, talk in enumerate(
            rng.sample(talks_by_theme[client_id % NUM_THEMES], 10)
        )
    ]

    edge_case_talks = [
        {"_id": "a", "slug": "blank", "publishedAt": "2024-01-01"},
        {
            "_id": "b",
            "slug": "wordless",
            "title": "…",
            "publishedAt": "2020-01-01",
            "tags": [None],
        },
        {"_id": "c", "slug": "undated", "title": "😀 é", "publishedAt": "2019-02-30"},
        {
            "_id": "d",
            "slug": "endless",
            "duration": "9" * 15,
            "publishedAt": "2025-01-01",
        },
    ]
    page = {"page_id": 1, "crawl_id": 1, "playlistId": "p", "fetched_at": START_TIME}
    return {
        "talks": talks + edge_case_talks,
        "related_videos": [
            *links,
            *links[:9],
            {"id": "1", "related_id": "1", "viewedCount": "x"},
        ],
        "video_matches": [
            *matches,
            {"_id": "a"},
            {"_id": "b", "slug": "wordless", "yt_id": "0"},
        ],
        "video_stats": [
            *stats,
            {"id": "0"},
            {"id": "1", "statistics": {"viewCount": "1.2M"}},
        ],
        "playlist_pages": [{**page, "items": [*uploads, None, {"snippet": {}}]}] * 2,
        "lookup_requests": [
            *requests,
            *requests[:9],
            {**requests[0], "request_id": -1, "client_id": None},
        ],
    }


def _talk(rng: random.Random, talk_id: int) -> dict:
    theme = talk_id % NUM_THEMES
    words = [f"theme{theme}word{n}" for n in range(15)]
    return {
        "_id": str(talk_id),
        "slug": f"talk_{talk_id}",
        "speakers": f"Speaker No{rng.randrange(200)}",
        "title": " ".join(["The", *rng.sample(words, 4)]),
        "description": " ".join(["the", "of", "and", *rng.choices(words, k=10)]),
        "duration": rng.choice(["300", "900", "12:30", None]),
        "publishedAt": f"{rng.randint(2015, 2025)}-0{rng.randint(1, 9)}-01",
        "tags": [f"theme {theme}", f"theme {theme} part {rng.randrange(2)}"],
    }


def _make_video(talk: dict) -> dict:
    snippet = {
        "title": f"{talk['title'].upper()} | {talk['speakers']}",
        "publishedAt": talk["publishedAt"],
        "resourceId": {"videoId": talk["_id"]},
    }
    return {"snippet": snippet}
