-- Every female total in every 30-second window.
SELECT * FROM window_totals
