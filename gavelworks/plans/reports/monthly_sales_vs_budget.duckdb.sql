WITH dated AS (
    SELECT *, year(timezone('America/New_York', end_time))::INTEGER AS yr,
           month(timezone('America/New_York', end_time))::INTEGER AS mo
    FROM auctions
), budgets AS (
    SELECT yr, mo, max(budget_unit_sales) AS budget_unit_sales
    FROM finance_calendar WHERE sheet = 'budget' GROUP BY ALL
), months AS (
    SELECT yr, mo, count(id) AS listed, count(id) FILTER (sold) AS sold_units,
           count(id) FILTER (sold AND unwound) AS unwound_units,
           sold_units - unwound_units AS net_units, budget_unit_sales
    FROM dated FULL JOIN budgets USING (yr, mo)
    WHERE yr IS NOT NULL AND mo IS NOT NULL GROUP BY yr, mo, budget_unit_sales
)
SELECT *, net_units / nullif(budget_unit_sales, 0) AS attainment,
       (sum(net_units) OVER (PARTITION BY yr ORDER BY mo))::BIGINT AS ytd_net_units
FROM months
