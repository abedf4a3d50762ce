SELECT * FROM $valid_snapshots
