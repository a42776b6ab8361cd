WITH sales AS ({{dated_sales}}), days AS (
    SELECT cal_date, max(cumulative_work_days) AS elapsed_work_days,
           max(max(cumulative_work_days)) OVER (PARTITION BY last_day(cal_date)) AS month_work_days
    FROM finance_calendar WHERE sheet = 'days' AND cal_date IS NOT NULL GROUP BY cal_date
), paced AS (
    SELECT *, (SELECT count(*) FROM sales WHERE sale_date = d.cal_date) AS sold_units,
           (SELECT count(*) FROM sales
            WHERE last_day(sale_date) = last_day(d.cal_date) AND sale_date <= d.cal_date)
               AS mtd_units,
           (SELECT max(budget_unit_sales) FROM finance_calendar
            WHERE sheet = 'budget' AND yr = year(d.cal_date) AND mo = month(d.cal_date)) AS budget
    FROM days d
)
SELECT * EXCLUDE (budget), budget * elapsed_work_days / nullif(month_work_days, 0) AS mtd_budget,
       mtd_units * month_work_days / nullif(elapsed_work_days, 0) AS projected_units
FROM paced
