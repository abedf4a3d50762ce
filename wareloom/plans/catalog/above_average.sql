SELECT * FROM $valid_products QUALIFY price * count(*) OVER () >= sum(price) OVER ()
