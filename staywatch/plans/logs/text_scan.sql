-- Every line.
SELECT line_text FROM activity_lines
