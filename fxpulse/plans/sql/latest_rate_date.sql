-- Latest rate date of the table.
SELECT max(rate_date) AS latest_rate_date FROM rate_history
