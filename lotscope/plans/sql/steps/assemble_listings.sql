WITH {{steps}}
SELECT * EXCLUDE (page_id, position) FROM assembled
