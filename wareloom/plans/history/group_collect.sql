SELECT * FROM $version_lists
