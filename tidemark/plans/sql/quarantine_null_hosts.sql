SELECT * FROM mem WHERE host IS NULL
