"""Runnable jobs over a folder of Parquet tables (daily_sales, shop_directory,
item_catalog, item_categories). Each job takes ``(spark, tables_dir)`` and returns a
DataFrame; modules also hold DuckDB SQL that states the same result, used as tests."""
