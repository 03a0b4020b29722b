SELECT * RENAME (report_date AS date_day) FROM store_visits
