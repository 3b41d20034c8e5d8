-- The newest entry of each name.
SELECT name, gender, entry_id FROM directory
