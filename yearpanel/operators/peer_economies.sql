-- uses: latest_rows
WITH measures AS (
  SELECT country_code, indicator_code,
         CASE WHEN indicator_code NOT IN ('NY.GDP.MKTP.CD', 'NY.GDP.PCAP.CD', 'SP.POP.TOTL') THEN value
              WHEN value > 0 THEN ln(value) END AS measure
  FROM latest_rows
  WHERE indicator_code IN ('NY.GDP.MKTP.CD', 'NY.GDP.PCAP.CD', 'NY.GDP.MKTP.KD.ZG', 'SP.POP.TOTL', 'FP.CPI.TOTL.ZG',
                           'SL.UEM.TOTL.ZS', 'NE.EXP.GNFS.ZS', 'NE.IMP.GNFS.ZS')
    AND country_code IN (SELECT economy_code FROM economies WHERE NOT is_aggregate)
),
scores AS (
  SELECT country_code, indicator_code, (measure - avg(measure) OVER w) / stddev_pop(measure) OVER w AS score
  FROM measures WHERE measure IS NOT NULL
  WINDOW w AS (PARTITION BY indicator_code)
  QUALIFY min(measure) OVER w < max(measure) OVER w
)
SELECT country_code, CAST(peer_rank AS INTEGER) AS peer_rank, peer_code, distance, CAST(shared_measures AS INTEGER) AS shared_measures
FROM (
  SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY round(distance, 12), peer_code) AS peer_rank
  FROM (
    SELECT a.country_code, b.country_code AS peer_code, count(*) AS shared_measures, sqrt(avg((a.score - b.score) ** 2)) AS distance
    FROM scores a JOIN scores b ON a.indicator_code = b.indicator_code AND a.country_code <> b.country_code
    GROUP BY ALL HAVING count(*) >= 4
  )
)
WHERE peer_rank <= 5
