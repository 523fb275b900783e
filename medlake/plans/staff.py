"""Salary ranking and staff questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from medlake.operators.hierarchy import hierarchy
from medlake.operators.skew import hot_keys, salted_join
from medlake.sources.tables import read_table


def _employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct rows of staff (repeated rows are copies of one employee)."""
    return read_table(spark, data_dir, "staff").distinct()


def salary_ranks(emp: DataFrame, descending: bool, group: str = "department") -> DataFrame:
    """Per (group, distinct salary): ``salary_rank`` (1 + employees paid
    before it) and ``dense_salary_rank`` (1 + distinct salaries before it).

    Ranking runs over the distinct salaries of a group, not its employees,
    so a department holding a third of all staff still ranks a short list;
    the ranks are joined back on (department, salary), which spreads a big
    department over its salaries.  Null salaries sort last and are equal.
    """
    per_salary = emp.groupBy(group, "salary").agg(F.count(F.lit(1)).alias("_n"))
    order = F.col("salary").desc_nulls_last() if descending else F.col("salary").asc_nulls_last()
    w = Window.partitionBy(group).orderBy(order)
    before = F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1))
    return per_salary.select(group, "salary",
                             (F.coalesce(before, F.lit(0)) + 1).cast("int").alias("salary_rank"),
                             F.row_number().over(w).cast("int").alias("dense_salary_rank"))


def _join_ranks(emp, ranks, group="department"):
    # Null department and null salary are values here: match them null-safely.
    return emp.join(ranks, (emp[group].eqNullSafe(ranks[group])) & (emp["salary"].eqNullSafe(ranks["salary"]))
                    ).drop(ranks[group]).drop(ranks["salary"])


def rank_equals_third(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Employees whose ascending salary rank in their department is exactly n."""
    emp = _employees(spark, data_dir).where(F.col("salary").isNotNull())
    ranks = salary_ranks(emp, descending=False).where(F.col("salary_rank") == n)
    return _join_ranks(emp, ranks).select("emp_id", "name", "department", "salary", "salary_rank")


def nth_highest_salary_per_department(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Per department, employees on the n-th highest distinct salary."""
    emp = _employees(spark, data_dir).where(F.col("salary").isNotNull())
    ranks = salary_ranks(emp, descending=True).where(F.col("dense_salary_rank") == n)
    return _join_ranks(emp, ranks).select("department", "emp_id", "name", "salary")


def nth_highest_salary(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Employees on the n-th highest distinct salary of the whole company.

    The distinct salaries are reduced to the top n by a bounded top-k, so the
    one-row threshold can be broadcast to the employees.
    """
    emp = _employees(spark, data_dir).where(F.col("salary").isNotNull())
    top = emp.select("salary").distinct().orderBy(F.col("salary").desc()).limit(n)
    nth = (top.agg(F.min("salary").alias("salary"), F.count(F.lit(1)).alias("_k"))
           .where(F.col("_k") == n).select("salary"))
    return emp.join(F.broadcast(nth), "salary").select("emp_id", "name", "department", "salary")


def rank_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """rank, dense_rank and row_number by salary (descending) per department.

    rank and dense rank come from :func:`salary_ranks`; the row number is the
    rank plus the position among equal salaries by emp_id, numbered within
    (department, salary) groups only.
    """
    emp = _employees(spark, data_dir)
    ranked = _join_ranks(emp, salary_ranks(emp, descending=True))
    ties = Window.partitionBy("department", "salary").orderBy(F.col("emp_id").asc())
    return ranked.select("emp_id", "department", "salary", "salary_rank", "dense_salary_rank",
                         (F.col("salary_rank") + F.row_number().over(ties) - 1).cast("int").alias("row_number"))


def above_department_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees paid more than their department's mean salary.

    The mean is a grouped aggregate joined back (one row per department), and
    the comparison ``salary * count > sum`` is exact in decimals.
    """
    emp = _employees(spark, data_dir)
    dept = (emp.where(F.col("department").isNotNull())
            .groupBy("department")
            .agg(F.sum("salary").alias("_sum"), F.count("salary").alias("_cnt")))
    return (emp.where(F.col("department").isNotNull() & F.col("salary").isNotNull())
            .join(dept, "department")
            .where(F.col("salary") * F.col("_cnt") > F.col("_sum"))
            .select("emp_id", "name", "department", "salary",
                    (F.col("_sum").cast("double") / F.col("_cnt")).alias("department_avg")))


def employee_manager_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every employee beside the manager's name (self join on manager_id)."""
    emp = _employees(spark, data_dir)
    mgr = emp.select(F.col("emp_id").alias("manager_id"), F.col("name").alias("manager_name"))
    reports = emp.select("emp_id", "name", "manager_id")
    # A manager with a large share of all employees is salted.
    pairs = salted_join(reports, mgr, "manager_id", hot_keys(reports, "manager_id"), how="left")
    return pairs.select("emp_id", "name", "manager_id", "manager_name")


def staff_reporting_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every employee's level, head of the reporting line, and headcount and payroll below."""
    emp = _employees(spark, data_dir)
    placed = hierarchy(emp.select(F.col("emp_id").alias("id"), F.col("manager_id").alias("parent"), F.col("salary").alias("amount")))
    return placed.withColumnRenamed("id", "emp_id").join(emp.select("emp_id", "name"), "emp_id").select(
        "emp_id", "name", "level", F.col("head").alias("head_id"), F.col("n_below").alias("reports"), F.col("total_below").alias("payroll"))


def staff_filter_compare(spark: SparkSession, data_dir: str, min_salary: float = 2000,
                         max_months: int = 10) -> DataFrame:
    """Staff paid above a bar with fewer months than another, by emp_id."""
    return (read_table(spark, data_dir, "staff")
            .where((F.col("salary") > min_salary) & (F.col("months") < max_months))
            .select("emp_id", "name", "salary", "months").orderBy("emp_id"))


def check_staff_constraints(spark: SparkSession, data_dir: str, max_len: int = 100) -> DataFrame:
    """Violations of the declared key, not-null and length rules, per rule."""
    s = read_table(spark, data_dir, "staff")
    counts = s.agg(
        F.count_if(F.col("emp_id").isNull()).alias("key_null"),
        (F.count("emp_id") - F.count_distinct("emp_id")).alias("key_duplicate"),
        F.count_if(F.col("name").isNull()).alias("name_null"),
        F.count_if(F.length("name") > max_len).alias("name_too_long"),
        F.count_if(F.length("position") > max_len).alias("position_too_long"),
    )
    rules = ["key_null", "key_duplicate", "name_null", "name_too_long", "position_too_long"]
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("violations")) for r in rules
    ])).alias("r")).select("r.rule", "r.violations")


RANK_EQUALS_THIRD_SQL = """WITH e AS (SELECT DISTINCT * FROM staff WHERE salary IS NOT NULL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY department ORDER BY salary) AS INT) AS salary_rank FROM e)
SELECT emp_id, name, department, salary, salary_rank FROM r WHERE salary_rank = 3"""
NTH_HIGHEST_SALARY_PER_DEPARTMENT_SQL = """WITH e AS (SELECT DISTINCT * FROM staff WHERE salary IS NOT NULL),
r AS (SELECT *, dense_rank() OVER (PARTITION BY department ORDER BY salary DESC) AS r FROM e)
SELECT department, emp_id, name, salary FROM r WHERE r = 3"""
NTH_HIGHEST_SALARY_SQL = """WITH e AS (SELECT DISTINCT * FROM staff WHERE salary IS NOT NULL),
s AS (SELECT DISTINCT salary FROM e ORDER BY salary DESC LIMIT 1 OFFSET 2)
SELECT emp_id, name, department, e.salary FROM e JOIN s ON e.salary = s.salary"""
RANK_SALARIES_SQL = """WITH e AS (SELECT DISTINCT * FROM staff)
SELECT emp_id, department, salary,
  CAST(rank() OVER (PARTITION BY department ORDER BY salary DESC NULLS LAST) AS INT) AS salary_rank,
  CAST(dense_rank() OVER (PARTITION BY department ORDER BY salary DESC NULLS LAST) AS INT) AS dense_salary_rank,
  CAST(row_number() OVER (PARTITION BY department ORDER BY salary DESC NULLS LAST, emp_id) AS INT) AS row_number
FROM e"""
ABOVE_DEPARTMENT_AVERAGE_SQL = """WITH e AS (SELECT DISTINCT * FROM staff),
d AS (SELECT department, avg(salary::DOUBLE) AS department_avg, sum(salary) s, count(salary) c
      FROM e WHERE department IS NOT NULL GROUP BY department)
SELECT emp_id, name, e.department, salary, department_avg FROM e JOIN d ON e.department = d.department
WHERE salary * c > s"""
EMPLOYEE_MANAGER_PAIRS_SQL = """WITH e AS (SELECT DISTINCT * FROM staff)
SELECT e.emp_id, e.name, e.manager_id, m.name AS manager_name FROM e LEFT JOIN e m ON e.manager_id = m.emp_id"""
# Every pair of an employee and someone above; on a circle, everybody is above themselves too.
STAFF_REPORTING_TREE_SQL = """WITH RECURSIVE e AS (SELECT DISTINCT * FROM staff),
p AS (SELECT e.emp_id, m.emp_id AS boss FROM e JOIN e m ON e.manager_id = m.emp_id),
up AS (SELECT * FROM p UNION SELECT up.emp_id, p.boss FROM up JOIN p ON p.emp_id = up.boss),
above AS (SELECT emp_id, count(*) AS level, max(boss) FILTER (boss NOT IN (SELECT emp_id FROM p)) AS head FROM up GROUP BY emp_id),
below AS (SELECT boss, count(*) AS reports, sum(salary) AS payroll FROM up JOIN e USING (emp_id) WHERE emp_id <> boss GROUP BY boss)
SELECT e.emp_id, e.name, CAST(CASE WHEN above.level IS NULL THEN 0 WHEN head IS NOT NULL THEN above.level END AS INT) AS level,
  CASE WHEN above.level IS NULL THEN e.emp_id ELSE head END AS head_id,
  coalesce(reports, 0) AS reports, CAST(coalesce(payroll, 0) AS DECIMAL(22,2)) AS payroll
FROM e LEFT JOIN above ON above.emp_id = e.emp_id LEFT JOIN below ON below.boss = e.emp_id"""
STAFF_FILTER_COMPARE_SQL = """SELECT emp_id, name, salary, months FROM staff
WHERE salary > 2000 AND months < 10 ORDER BY emp_id"""
CHECK_STAFF_CONSTRAINTS_SQL = """SELECT * FROM (VALUES
  ('key_null', (SELECT CAST(count(*) AS BIGINT) FROM staff WHERE emp_id IS NULL)),
  ('key_duplicate', (SELECT CAST(count(emp_id) - count(DISTINCT emp_id) AS BIGINT) FROM staff)),
  ('name_null', (SELECT CAST(count(*) AS BIGINT) FROM staff WHERE name IS NULL)),
  ('name_too_long', (SELECT CAST(count(*) AS BIGINT) FROM staff WHERE length(name) > 100)),
  ('position_too_long', (SELECT CAST(count(*) AS BIGINT) FROM staff WHERE length(position) > 100))
) AS t(rule, violations)"""
