-- Raw tick messages, untouched.
SELECT msg_partition, msg_offset, msg_ts, msg_value FROM tick_messages
