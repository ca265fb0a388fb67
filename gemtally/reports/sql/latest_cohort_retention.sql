SELECT cohort_date, cohort_size, d1_retention_pct, d7_retention_pct, d30_retention_pct
FROM gold_retention_cohorts
WHERE cohort_date = (SELECT max(cohort_date) FROM gold_retention_cohorts)
