-- The newest later scrape of each id.
SELECT * EXCLUDE (update_id, updated_at) FROM metadata_updates
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, update_id DESC) = 1
