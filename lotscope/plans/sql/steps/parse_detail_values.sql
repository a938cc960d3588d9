WITH {{steps}}
SELECT * FROM typed_details2
