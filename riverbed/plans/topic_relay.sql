SELECT DISTINCT topic, topic_partition, msg_offset, msg_key, 'PROCESSED:' || msg_value AS out_value FROM topic_records
