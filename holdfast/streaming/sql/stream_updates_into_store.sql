-- uses: merge_updates_into_store
SELECT * EXCLUDE (change_type) FROM merge_updates_into_store
