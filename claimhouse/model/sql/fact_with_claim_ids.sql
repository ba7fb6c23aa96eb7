WITH days AS ${dim_date}, hospitals AS ${dim_facility}, patients AS ${dim_patient}
SELECT * FROM ${fact_rows}
