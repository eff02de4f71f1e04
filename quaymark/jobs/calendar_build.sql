WITH days AS (
    SELECT day::DATE AS d FROM generate_series(DATE '2022-01-01', DATE '2024-12-31', INTERVAL 1 DAY) days(day)
), matches AS (
    SELECT d, member_name, min(member_key) AS first_key
    FROM days JOIN dim_lookup ON dimension = 'holiday' AND holiday_month = month(d)
    WHERE CASE
        WHEN holiday_day IS NOT NULL THEN holiday_day = day(d)
        WHEN holiday_nth = -1 THEN holiday_weekday = isodow(d) AND month(d + 7) != month(d)
        ELSE holiday_weekday = isodow(d) AND holiday_nth = (day(d) + 6) // 7
    END
    GROUP BY ALL
), holidays AS (
    SELECT d, string_agg(member_name, ' | ' ORDER BY first_key) AS names FROM matches GROUP BY d
)
SELECT
    strftime(d, '%Y%m%d')::INT AS date_key, d AS full_date,
    year(d)::INT AS year, quarter(d)::INT AS quarter, month(d)::INT AS month, monthname(d) AS month_name,
    week(d)::INT AS week_of_year, day(d)::INT AS day_of_month, isodow(d)::INT AS day_of_week, dayname(d) AS day_name,
    (isodow(d) > 5)::INT AS is_weekend,
    year(d + INTERVAL 3 MONTH)::INT AS fiscal_year, quarter(d)::INT AS fiscal_quarter,
    (names IS NOT NULL)::INT AS is_public_holiday, coalesce(names, '') AS holiday_name,
    ['Winter', 'Spring', 'Summer', 'Autumn'][month(d) % 12 // 3 + 1] AS season_name
FROM days LEFT JOIN holidays USING (d)
