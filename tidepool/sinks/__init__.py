"""Writers: text lines, hourly text folders, Parquet, quarantine folders."""
