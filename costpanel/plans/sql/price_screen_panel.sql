WITH p AS (
  SELECT *, 1 - CASE WHEN tot_charges <> 0 THEN tot_discounts / tot_charges END AS discount_factor
  FROM hospital_panel WHERE year BETWEEN 2008 AND 2015
), q AS (
  SELECT *, (ip_charges + icu_charges + ancillary_charges) * discount_factor - tot_mcare_payment AS price_num,
         tot_discharges - mcare_discharges AS price_denom
  FROM p
), r AS (
  SELECT *, CASE WHEN price_denom <> 0 THEN price_num / price_denom END AS price FROM q
), kept AS (
  SELECT * REPLACE (COALESCE(hvbp_payment, 0) AS hvbp_payment, abs(COALESCE(hrrp_payment, 0)) AS hrrp_payment)
  FROM r WHERE price_denom > 100 AND price_num > 0 AND price < 100000 AND beds > 30
)
SELECT *, CAST(CASE WHEN hrrp_payment > 0 THEN 1 ELSE 0 END AS INTEGER) AS hrrp_penalty,
       CAST(CASE WHEN hvbp_payment - hrrp_payment < 0 THEN 1 ELSE 0 END AS INTEGER) AS penalty
FROM kept
