"""Process data fetched from the video platform: statistics, playlists and matches."""
