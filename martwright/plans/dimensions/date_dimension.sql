WITH days AS (
    SELECT unnest(generate_series(
        make_date(year(min(ordered_at)), 1, 1), make_date(year(max(ordered_at)), 12, 31), INTERVAL 1 DAY
    ))::DATE AS d
    FROM order_headers
)
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS calendar_date, year(d)::INT AS calendar_year,
    quarter(d)::INT AS calendar_quarter, month(d)::INT AS calendar_month, day(d)::INT AS day_of_month,
    isoyear(d)::INT AS iso_year, week(d)::INT AS iso_week, isodow(d)::INT AS iso_weekday,
    (year(d) + if(month(d) >= 4, 1, 0))::INT AS fiscal_year, ((quarter(d) + 2) % 4 + 1)::INT AS fiscal_quarter
FROM days
