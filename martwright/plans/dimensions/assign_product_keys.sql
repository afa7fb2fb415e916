SELECT product_id, row_number() OVER (ORDER BY load_id, product_id) AS product_key, load_id
FROM (SELECT product_id, if(listed_on < '2023-01-01', 1, 2) AS load_id FROM product_catalog)
