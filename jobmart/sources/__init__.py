"""Where data comes from and goes to: folders, archives, Parquet tables and the warehouse."""
