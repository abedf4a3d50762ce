SELECT user_id, price FROM $valid_prices
