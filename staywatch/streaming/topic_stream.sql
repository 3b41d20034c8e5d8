-- Every record of the activity topics.
SELECT * EXCLUDE (copies) FROM raw_records WHERE topic IN ('topic', 'topic_mobile')
