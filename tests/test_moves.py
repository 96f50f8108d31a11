"""Tests for talk-to-talk transitions in a synthetic request log, with hand-computed results."""

from datetime import timedelta

from lectern import jobs
from tests.comparing import collect_sorted_rows
from tests.odd_tables import START_TIME, write_tables


def test_counts_transitions_and_recommendation_hits(spark, as_on_a_cluster, tmp_path):
    open_events = [
        # An unknown slug does not break a transition, and a gap of exactly 30 minutes is allowed.
        *[(1, 0, "a"), (1, 10, "gone"), (1, 30, "c")],
        # Reopening the same talk is not a transition, but it resets the inactivity timeout.
        *[(2, 0, "a"), (2, 25, "a"), (2, 50, "b"), (2, 80.001, "c")],
        # Requests with the same timestamp are ordered by request ID.
        *[(3, 0, "c"), (3, 0, "a")],
        *[(None, 0, "b"), (None, 1, "a")],
    ]
    requests = [
        {
            "request_id": request_id,
            "requested_at": START_TIME + timedelta(minutes=minutes),
            "client_id": client_id,
            "tool": "get_talk",
            "argument": slug,
        }
        for request_id, (client_id, minutes, slug) in enumerate(open_events)
    ]
    data_dir = write_tables(
        tmp_path,
        talks=[
            {"_id": "3", "slug": "a", "tags": ["sea"]},
            {"_id": "2", "slug": "b", "tags": ["sea"]},
            {"_id": "1", "slug": "c"},
        ],
        related_videos=[
            {"id": "3", "related_id": target} for target in ("2", "2", "1", None)
        ],
        lookup_requests=2 * requests[::-1],
    )
    assert collect_sorted_rows(jobs.next_talk_moves(spark, data_dir)) == [
        ("a", 2, "b", 1, "b", 1, 2),
        ("c", 1, "a", 1, None, 0, 0),
    ]
