SELECT list.price_id AS list_price_id, cost.price_id AS cost_price_id, product_id,
    greatest(list.valid_from, cost.valid_from) AS valid_from, least(list.valid_to, cost.valid_to) AS valid_to,
    list.price AS list_price, cost.price AS unit_cost, list.price - cost.price AS unit_margin
FROM product_prices AS list JOIN product_prices AS cost USING (product_id)
WHERE list.price_kind = 'list' AND cost.price_kind = 'cost'
    AND greatest(list.valid_from, cost.valid_from) < least(list.valid_to, cost.valid_to, DATE 'infinity')
