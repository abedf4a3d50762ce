SELECT product_id, word_no::INTEGER AS word_no, word
FROM products, unnest(regexp_extract_all(product_name, '[^\x00-\x20]+')) WITH ORDINALITY AS words (word, word_no)
