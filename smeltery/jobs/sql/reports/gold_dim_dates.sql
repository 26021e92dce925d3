with years as (
    select distinct year(unnest([sls_order_dt, sls_ship_dt, sls_due_dt])) as number
    from silver_sales
), days as (
    select unnest(generate_series(
        make_date(number, 1, 1), make_date(number, 12, 31), interval 1 day))::date as day
    from years
)
select day as calendar_date, year(day)::int as year, quarter(day)::int as quarter,
    month(day)::int as month, day(day)::int as day_of_month, isoyear(day)::int as iso_year,
    week(day)::int as iso_week, isodow(day)::int as iso_weekday, isodow(day) > 5 as is_weekend
from days
