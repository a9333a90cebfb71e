WITH RECURSIVE kept AS (
    SELECT station_sk, parameter, (value * 10000)::HUGEINT AS steps, 0 AS pass FROM fact_air_quality_measurement
    UNION ALL
    SELECT station_sk, parameter, steps, pass + 1
    FROM (SELECT *, count(*) OVER series AS n, sum(steps) OVER series AS total,
                 sum(steps * steps) OVER series AS squares
          FROM kept WHERE pass < 10 WINDOW series AS (PARTITION BY station_sk, parameter))
    WHERE (n * steps - total) * (n * steps - total) * (n - 1) <= 9 * n * (n * squares - total * total)
), passes AS (
    SELECT station_sk, parameter, pass, count(*) AS n, sum(steps) AS total FROM kept GROUP BY ALL
)
SELECT station_sk, parameter, (count(DISTINCT n) - 1)::INTEGER AS rounds, min(n) AS kept_count,
       max(n) - min(n) AS dropped_count, (round(arg_max(total, pass) / min(n)) / 10000)::DECIMAL(10, 4) AS baseline
FROM passes
GROUP BY ALL
