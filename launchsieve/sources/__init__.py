"""Reading and writing the model's tables: Parquet tables, the landed feed, versioned stores."""
