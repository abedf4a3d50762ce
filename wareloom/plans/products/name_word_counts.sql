SELECT word, count(*) AS occurrences, count(DISTINCT product_id) AS product_count,
    count(*) FILTER (word_no = 1) AS leading_count
FROM products,
    unnest(regexp_extract_all(upper(replace(product_name, 'ß', 'ss')), '[^\x00-\x20]+'))
    WITH ORDINALITY AS words (word, word_no)
GROUP BY word
