"""Jobs and reports over the daily snapshots of the typed catalog."""
