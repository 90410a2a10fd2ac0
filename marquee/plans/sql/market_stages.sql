-- Stages of the market runs over the two sheets, as common table expressions.
measures AS (
    SELECT business_measure AS measure, row_seq FROM store_measures ORDER BY row_seq LIMIT 3
),
store_long AS (
    SELECT city, measure, value FROM (
        SELECT city, business_measure AS measure, value,
               row_number() OVER (PARTITION BY city, business_measure ORDER BY row_seq) AS k
        FROM store_measures
        WHERE business_measure IN (SELECT measure FROM measures)
    ) WHERE k = 1
),
city_long AS (
    SELECT city, statistic, value FROM (
        SELECT city, city_statistic AS statistic, value,
               row_number() OVER (PARTITION BY city, city_statistic ORDER BY row_seq DESC) AS k
        FROM city_statistics
    ) WHERE k = 1
),
pairs AS (
    SELECT st.statistic, m.measure, count(p.x) AS cities,
           CASE WHEN count(p.x) >= 2 AND max(p.x) > min(p.x) AND max(p.y) > min(p.y)
                THEN covar_pop(p.x, p.y) / sqrt(var_pop(p.x) * var_pop(p.y)) END AS r
    FROM (SELECT DISTINCT statistic FROM city_long) st
    CROSS JOIN (SELECT DISTINCT measure FROM measures) m
    LEFT JOIN (
        SELECT c.statistic, s.measure, c.value AS x, s.value AS y
        FROM city_long c JOIN store_long s ON c.city = s.city
        WHERE c.value IS NOT NULL AND s.value IS NOT NULL
    ) p ON p.statistic = st.statistic AND p.measure = m.measure
    GROUP BY st.statistic, m.measure
),
incomplete AS (
    SELECT statistic FROM city_long GROUP BY statistic
    HAVING count(value) < (SELECT count(DISTINCT city) FROM city_statistics)
),
complete AS (
    SELECT city, statistic, value FROM city_long
    WHERE statistic NOT IN (SELECT statistic FROM incomplete)
),
normalized AS (
    SELECT c.city, c.statistic,
           CASE WHEN s.hi > s.lo THEN (c.value - s.mean) / (s.hi - s.lo) END AS value
    FROM complete c
    JOIN (SELECT statistic, avg(value) AS mean, max(value) AS hi, min(value) AS lo
          FROM complete GROUP BY statistic) s ON c.statistic = s.statistic
)
