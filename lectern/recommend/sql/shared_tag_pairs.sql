SELECT slug AS slug_a, other AS slug_b, score AS shared FROM tag_scores
WHERE slug < other AND score >= 4
