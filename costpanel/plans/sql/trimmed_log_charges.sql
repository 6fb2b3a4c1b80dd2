WITH p AS (SELECT * FROM hospital_panel WHERE year BETWEEN 2008 AND 2015),
bounds AS (
  SELECT year, quantile_cont(tot_charges, 0.01) AS p01, quantile_cont(tot_charges, 0.99) AS p99
  FROM p WHERE tot_charges IS NOT NULL GROUP BY year
)
SELECT p.provider_number, p.year, p.tot_charges, CASE WHEN p.tot_charges > 0 THEN ln(p.tot_charges) END AS log_charge
FROM p JOIN bounds b ON p.year = b.year
WHERE p.tot_charges > b.p01 AND p.tot_charges < b.p99
