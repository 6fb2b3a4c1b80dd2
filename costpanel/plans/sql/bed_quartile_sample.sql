WITH s AS (SELECT * FROM price_screen_panel WHERE year = 2012),
q AS (
  SELECT year, quantile_cont(beds, 0.25) AS beds_q1, quantile_cont(beds, 0.5) AS beds_q2,
         quantile_cont(beds, 0.75) AS beds_q3, max(beds) AS beds_q4
  FROM s GROUP BY year
), b AS (
  SELECT s.*, q.beds_q1, q.beds_q2, q.beds_q3, q.beds_q4,
         CASE WHEN s.beds < q.beds_q1 THEN 1
              WHEN s.beds >= q.beds_q1 AND s.beds < q.beds_q2 THEN 2
              WHEN s.beds >= q.beds_q2 AND s.beds < q.beds_q3 THEN 3
              WHEN s.beds > q.beds_q3 THEN 4 END AS bed_quart
  FROM s JOIN q ON s.year = q.year
)
SELECT * EXCLUDE (bed_quart),
       CAST(bed_quart = 1 AS INTEGER) AS bed_size1, CAST(bed_quart = 2 AS INTEGER) AS bed_size2,
       CAST(bed_quart = 3 AS INTEGER) AS bed_size3, CAST(bed_quart = 4 AS INTEGER) AS bed_size4,
       CAST(bed_quart AS INTEGER) AS bed_quart
FROM b WHERE bed_quart IS NOT NULL
