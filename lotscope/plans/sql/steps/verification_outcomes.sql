WITH {{steps}}
SELECT * FROM outcomes
