SELECT * FROM transitions
