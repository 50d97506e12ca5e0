"""Jobs that train a model on an audience's base table and score its customers."""
