SELECT * FROM $valid_types
