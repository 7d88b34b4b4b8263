WITH reviews AS (
  SELECT 'message_reviews' AS source_table, id, rating FROM message_reviews
  UNION ALL SELECT 'app_reviews', id, rating FROM app_reviews
), typed AS (
  SELECT *, TRY_CAST(nullif(regexp_extract(rating, '^\s*([+-]?[0-9]+)(\.0+)?\s*$', 1), '') AS INTEGER) AS n FROM reviews
)
SELECT source_table, regexp_replace(id, '\s+$', '') AS id, rating AS rating_text, n AS rating,
       rating IS NOT NULL AND n IS NULL AS rejected FROM typed
