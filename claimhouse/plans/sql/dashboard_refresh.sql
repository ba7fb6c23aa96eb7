SELECT 'report_charges_by_region' AS report, count(*) AS row_count,
    sum(total_charges) AS measure_total
FROM ${report_charges_by_region}
UNION ALL SELECT 'report_claims_by_admission_type', count(*), sum(num_claims)::DECIMAL(38, 2)
FROM ${report_claims_by_admission_type}
UNION ALL SELECT 'report_units_by_quarter', count(*), sum(total_units)::DECIMAL(38, 2)
FROM ${report_units_by_quarter}
UNION ALL SELECT 'report_top_payers_by_claims', count(*), sum(num_claims)::DECIMAL(38, 2)
FROM ${report_top_payers_by_claims}
UNION ALL SELECT 'report_top_payers_by_paid', count(*), sum(total_paid)
FROM ${report_top_payers_by_paid}
UNION ALL SELECT 'report_paid_vs_charges', count(*), sum(total_paid_amount)
FROM ${report_paid_vs_charges}
