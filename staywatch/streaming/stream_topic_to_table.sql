-- Every valid activity message.
SELECT * FROM topic_stays
