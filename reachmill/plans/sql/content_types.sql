-- The content types with their catalog label, campaign service and activity type.
SELECT *
FROM (VALUES
    (1, 'MedWiki', 'MedWiki', 2, 'article_categories'),
    (2, 'Clinical_Video', 'Clinical Videos', 11, 'video_categories'),
    (3, 'Digital CME', 'Digital CME', 3, 'session_categories'),
    (4, 'Grand Round', 'Grand Rounds', 6, NULL),
    (5, 'SPQs', 'SPQs', 7, NULL),
    (6, 'E-Pub', 'E-Paper', 13, NULL),
    (7, 'Training', 'Training', 15, NULL),
    (8, 'Podcast', 'Podcasts', 17, NULL)
) AS t(content_type, label, service_name, activity_type, category_kind)
