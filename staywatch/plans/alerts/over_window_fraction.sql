-- The window totals above 27.
SELECT * FROM alerts
