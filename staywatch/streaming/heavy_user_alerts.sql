-- The window totals above 27, with their message text.
SELECT *, name || ',' || total_stay_time AS alert_text FROM alerts
