-- The look-back window of the run of 2024-04-15.
SELECT date_value FROM dim_date WHERE date_value BETWEEN DATE '2023-10-15' AND DATE '2024-04-13'
