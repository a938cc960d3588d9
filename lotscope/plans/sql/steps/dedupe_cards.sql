WITH {{steps}}
SELECT * FROM deduped
