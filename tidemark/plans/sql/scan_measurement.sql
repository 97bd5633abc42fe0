SELECT * FROM mem
