WITH m AS (
  SELECT DISTINCT fk_customer, (fk_date // 10000) * 12 + (fk_date // 100 % 100) - 1 AS mi FROM f_line
), c AS (
  SELECT fk_customer, min(mi) AS cohort FROM m GROUP BY 1
), sz AS (
  SELECT cohort, count(*) AS cohort_size FROM c GROUP BY 1
)
SELECT (c.cohort // 12)::INTEGER AS cohort_year, (c.cohort % 12 + 1)::INTEGER AS cohort_month,
       (m.mi - c.cohort)::INTEGER AS months_since, sz.cohort_size::BIGINT AS cohort_size,
       count(*)::BIGINT AS active_customers, (count(*) / sz.cohort_size)::DOUBLE AS retention
FROM m JOIN c USING (fk_customer) JOIN sz USING (cohort)
GROUP BY c.cohort, m.mi, sz.cohort_size
