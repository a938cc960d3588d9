WITH {{steps}}
SELECT * FROM resolved
