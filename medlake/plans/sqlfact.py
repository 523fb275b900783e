"""DuckDB SQL fragments shared by the cross-checks of the reports."""

# The fact table: every medical cost x insurance x treatment row combination
# of one non-null patient, with the treatment date cleaned.
FACT_CTE = """
fact AS (
  SELECT m.patient_id, m.age, m.sex, m.bmi, m.children, m.smoker, m.region, m.medical_cost,
         i.insurance_company, i.policy_number, i.coverage_amount, i.insurance_cost,
         t.treatment, t.treatment_cost, t.hospital,
         CASE WHEN regexp_matches(regexp_replace(t.date_of_treatment, '\\s', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN CAST(try_strptime(regexp_replace(t.date_of_treatment, '\\s', '', 'g'), '%Y-%m-%d') AS DATE) END
           AS date_of_treatment
  FROM medical_cost m
  JOIN insurance i ON i.patient_id = m.patient_id
  JOIN treatment t ON t.patient_id = m.patient_id
)"""


def half_away_mean(col: str) -> str:
    """Exact mean of a two-place decimal column, rounded half away from zero."""
    s = f"sum({col})"
    n = f"count({col})"
    return (f"CASE WHEN {n} > 0 THEN sign({s}) * CAST((CAST(abs({s}) * 100 AS HUGEINT) * 2 + {n}) "
            f"// (2 * {n}) AS DOUBLE) / 100.0 END")
