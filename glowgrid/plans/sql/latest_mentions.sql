SELECT * FROM social_mentions
QUALIFY row_number() OVER (PARTITION BY mention_id ORDER BY ingested_at DESC) = 1
