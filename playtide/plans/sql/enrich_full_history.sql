SELECT * FROM enriched_history
