-- From the right, every other digit is doubled, and the digits of the results are added.
SELECT product_id, price,
    digits || (10 - list_sum([w // 10 + w % 10 FOR w IN weighted]) % 10) % 10 AS label_code,
    price::VARCHAR AS price_text
FROM (
    SELECT *,
        ltrim(product_id::VARCHAR, '-') AS digits,
        [digits[-place]::INTEGER * (1 + place % 2) FOR place IN generate_series(1, length(digits))] AS weighted
    FROM products
)
