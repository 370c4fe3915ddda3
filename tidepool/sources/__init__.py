"""Readers for the landed input tables, Kafka dumps and text feeds."""

from tidepool.sources.kafka import (
    decoded_records, distinct_records, kafka_stream, message_text)
from tidepool.sources.tables import read_folder_stream, read_table, read_table_stream, table_path
from tidepool.sources.text import (
    json_table, read_json_lines, read_lines, read_lines_stream, socket_lines)

__all__ = ["read_table", "read_table_stream", "read_folder_stream", "table_path",
           "distinct_records", "decoded_records", "kafka_stream", "message_text",
           "read_lines", "read_lines_stream", "socket_lines", "read_json_lines", "json_table"]
