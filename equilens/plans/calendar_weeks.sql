-- Every distinct trading date with its year, Sunday-start week and weekday (Sunday = 1).
SELECT date, CAST(year(date) AS INTEGER) AS current_year,
       CAST((dayofyear(date) + dayofweek(date_trunc('year', date)) - 1) // 7 + 1 AS INTEGER) AS current_week_of_year,
       CAST(dayofweek(date) + 1 AS INTEGER) AS weekday
FROM (SELECT DISTINCT date FROM daily_prices)
