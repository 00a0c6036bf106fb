"""Jobs over the landed tables. Each query function takes (spark, tables_dir)."""
