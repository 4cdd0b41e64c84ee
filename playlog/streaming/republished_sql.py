"""DuckDB reference SQL for the candidate messages; exactly one per value must be forwarded."""

MESSAGES_WITH_VALUES = """
SELECT msg_partition, msg_offset, msg_value FROM track_messages WHERE msg_value IS NOT NULL"""
