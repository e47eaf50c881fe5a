"""Jobs over the retail tables. Each job takes (spark, data_dir, ...) and
returns a DataFrame; the pure cores take DataFrames so tests can feed
hand-made rows."""
