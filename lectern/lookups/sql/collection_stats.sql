SELECT count(*) AS total_talks FROM talks
