"""Public entry points for the library's jobs.

A job takes a SparkSession and the input table directory, and returns a DataFrame. Jobs that write
their result also take an ``output_dir``.
"""

from lectern.audience.channels import channel_performance
from lectern.audience.tags import tag_performance, tag_trends
from lectern.audience.talks import (
    approx_view_quantiles,
    duration_performance,
    site_vs_platform_views,
    talk_scorecard,
)
from lectern.audience.views import site_view_counts
from lectern.documents.jobs import (
    attach_platform_data,
    build_catalogue,
    rebuild_all_collections,
    solo_speakers,
    speaker_full_documents,
    speaker_full_pages,
    speaker_platform_stats,
    speaker_talk_pages,
    speaker_talks,
    talk_full_documents,
    watch_next,
)
from lectern.graph.groups import mutual_link_groups, related_communities
from lectern.graph.links import related_link_degrees
from lectern.graph.reach import clicks_from_popular, related_pagerank, watch_next_chains
from lectern.learning.clients import recommend_for_clients
from lectern.learning.matcher import learn_video_matcher
from lectern.learning.tagging import suggest_tags
from lectern.learning.topics import talk_topics
from lectern.learning.views import predict_platform_views
from lectern.lookups.batch import (
    batch_get_talk,
    batch_search_by_keyword,
    batch_search_by_speaker,
    batch_search_by_tag,
)
from lectern.lookups.redirects import slug_redirects
from lectern.lookups.single import (
    collection_stats,
    get_talk,
    search_by_keyword,
    search_by_speaker,
    search_by_tag,
    top_tags,
)
from lectern.lookups.topics import topic_recommendations, unanswered_topics
from lectern.lookups.usage import approx_frequent_lookups, approx_tag_audience
from lectern.merges.choices import refresh_watch_next
from lectern.merges.register import sync_speaker_names
from lectern.merges.talks import catalogue_changes, upsert_talks
from lectern.merges.videos import refresh_video_stats
from lectern.publishing.delivery import publish_delivery
from lectern.publishing.statistics import publish_fetched_statistics
from lectern.quality.ingest import ingest_talk_list, typed_talks
from lectern.quality.keys import key_profile, reference_integrity
from lectern.quality.tags import unsearchable_tags
from lectern.recommend.moves import next_talk_moves
from lectern.recommend.related import related_talk_cards, watch_next_vs_related
from lectern.recommend.tags import (
    approx_watch_next,
    shared_tag_pairs,
    similar_talks,
    tag_cooccurrence,
)
from lectern.recommend.wording import text_watch_next
from lectern.speakers.credits import (
    speaker_credits,
    speaker_mentions,
    speaker_talks_whole_word,
)
from lectern.speakers.identity import speaker_identity_resolution
from lectern.speakers.profiles import (
    speaker_career,
    speaker_leaderboard,
    speaker_performance,
    speaker_themes,
)
from lectern.speakers.stage import co_speaker_pairs, speaker_circles
from lectern.speakers.variants import speaker_name_variants
from lectern.streaming.requests import (
    stream_client_visits,
    stream_popular_talks,
    stream_search_follow_ups,
)
from lectern.streaming.statistics import (
    stream_fetch_health,
    stream_speaker_views,
    stream_talk_statistics,
    stream_view_drops,
)
from lectern.streaming.uploads import stream_new_uploads
from lectern.videos.fetching import stats_request_batches, stats_retry_list
from lectern.videos.history import (
    trending_talks,
    video_daily_growth,
    video_title_history,
    video_view_forecast,
)
from lectern.videos.matching import (
    doubtful_matches,
    match_candidates,
    match_coverage,
    resolve_match_conflicts,
)
from lectern.videos.playlists import (
    channel_uploads,
    playlist_listing,
    playlist_resume_points,
    uploads_playlists,
)
from lectern.videos.responses import collect_stats_per_match, collect_video_stats

__all__ = [
    "approx_frequent_lookups",
    "approx_tag_audience",
    "approx_view_quantiles",
    "approx_watch_next",
    "attach_platform_data",
    "batch_get_talk",
    "batch_search_by_keyword",
    "batch_search_by_speaker",
    "batch_search_by_tag",
    "build_catalogue",
    "catalogue_changes",
    "channel_performance",
    "channel_uploads",
    "clicks_from_popular",
    "co_speaker_pairs",
    "collect_stats_per_match",
    "collect_video_stats",
    "collection_stats",
    "doubtful_matches",
    "duration_performance",
    "get_talk",
    "ingest_talk_list",
    "key_profile",
    "learn_video_matcher",
    "match_candidates",
    "match_coverage",
    "mutual_link_groups",
    "next_talk_moves",
    "playlist_listing",
    "playlist_resume_points",
    "predict_platform_views",
    "publish_delivery",
    "publish_fetched_statistics",
    "rebuild_all_collections",
    "recommend_for_clients",
    "reference_integrity",
    "refresh_video_stats",
    "refresh_watch_next",
    "related_communities",
    "related_link_degrees",
    "related_pagerank",
    "related_talk_cards",
    "resolve_match_conflicts",
    "search_by_keyword",
    "search_by_speaker",
    "search_by_tag",
    "shared_tag_pairs",
    "similar_talks",
    "site_view_counts",
    "site_vs_platform_views",
    "slug_redirects",
    "solo_speakers",
    "speaker_career",
    "speaker_circles",
    "speaker_credits",
    "speaker_full_documents",
    "speaker_full_pages",
    "speaker_identity_resolution",
    "speaker_leaderboard",
    "speaker_mentions",
    "speaker_name_variants",
    "speaker_performance",
    "speaker_platform_stats",
    "speaker_talk_pages",
    "speaker_talks",
    "speaker_talks_whole_word",
    "speaker_themes",
    "stats_request_batches",
    "stats_retry_list",
    "stream_client_visits",
    "stream_fetch_health",
    "stream_new_uploads",
    "stream_popular_talks",
    "stream_search_follow_ups",
    "stream_speaker_views",
    "stream_talk_statistics",
    "stream_view_drops",
    "suggest_tags",
    "sync_speaker_names",
    "tag_cooccurrence",
    "tag_performance",
    "tag_trends",
    "talk_full_documents",
    "talk_scorecard",
    "talk_topics",
    "text_watch_next",
    "top_tags",
    "topic_recommendations",
    "trending_talks",
    "typed_talks",
    "unanswered_topics",
    "unsearchable_tags",
    "uploads_playlists",
    "upsert_talks",
    "video_daily_growth",
    "video_title_history",
    "video_view_forecast",
    "watch_next",
    "watch_next_chains",
    "watch_next_vs_related",
]
